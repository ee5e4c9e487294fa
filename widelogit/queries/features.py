"""Queries for feature indexing, deduplication, drift and interaction screening."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.operators import drift
from widelogit.operators.dictionary import build_feature_dictionary, remap_feature_ids
from widelogit.operators.identical import merge_identical
from widelogit.operators.interactions import screen_pairs
from widelogit.operators.samples import deduplicate_feed
from widelogit.plans.layout import union_all
from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import read_live_weights, read_training_samples
from widelogit.sources.tables import read_table, write_table
from widelogit.storage import files
from widelogit.storage.scratch import new_output_path


def compact_feature_space(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the training features from 0 and remap the training and holdout samples to match.

    Overwrites the ``dictionary`` and ``samples`` tables under ``output`` and returns ``samples``.
    Features that appear only in the holdout set are not indexed, to avoid leakage into training.
    """
    output = output or new_output_path(spark, "compact_feature_space")
    # Fail early to avoid pairing a new dictionary with stale samples that cannot be overwritten.
    files.check_safe_to_overwrite(spark, f"{output}/samples")
    splits = {
        name: read_table(spark, data_dir, f"{name}_samples")
        for name in ("train", "holdout")
    }
    dictionary = write_table(
        build_feature_dictionary(splits["train"]), f"{output}/dictionary"
    )
    num_features = dictionary.count()
    samples = union_all(
        df.select(F.lit(name).alias("split"), "sample_id", "label", "features")
        for name, df in splits.items()
    )
    remapped = remap_feature_ids(samples, dictionary, num_features)
    remapped = remapped.withColumn("num_features", F.lit(num_features).cast("bigint"))
    return write_table(remapped, f"{output}/samples", partition_by=["split"])


COMPACT_FEATURE_SPACE_SQL = """
WITH samples AS (
    SELECT 'train' AS split, * FROM train_samples
    UNION ALL SELECT 'holdout', * FROM holdout_samples),
entries AS (
    SELECT split, sample_id, entry_no, e.feature_id, e.value
    FROM (SELECT split, sample_id, unnest(features) AS e,
              generate_subscripts(features, 1) AS entry_no FROM samples)
    WHERE e.feature_id IS NOT NULL AND isfinite(e.value)),
dictionary AS (
    SELECT feature_id, row_number() OVER (ORDER BY feature_id) - 1 AS compact_id
    FROM entries WHERE split = 'train' GROUP BY feature_id)
SELECT split, sample_id, label,
    coalesce(list(compact_id ORDER BY entry_no) FILTER (compact_id >= 0), []) AS feature_ids,
    coalesce(list(value ORDER BY entry_no) FILTER (compact_id >= 0), []) AS feature_values,
    (count(feature_id) - count(compact_id))::INT AS unknown_entries,
    (SELECT count(*) FROM dictionary) AS num_features
FROM samples LEFT JOIN entries USING (split, sample_id) LEFT JOIN dictionary USING (feature_id)
GROUP BY split, sample_id, label
"""


def merge_identical_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the live weights of features that are identical across all training samples.

    Overwrites the ``representatives`` and ``model`` tables under ``output`` and returns the former.
    The merged model contains only representative features but preserves every training margin.
    """
    output = output or new_output_path(spark, "merge_identical_features")
    files.check_safe_to_overwrite(spark, f"{output}/model")
    samples = read_table(spark, data_dir, "train_samples")
    merged = merge_identical(samples, read_live_weights(spark, data_dir))
    merged = write_table(merged, f"{output}/representatives")
    deduped = merged.filter(F.col("feature_id") == F.col("representative_id"))
    model = deduped.selectExpr(
        "'merged' AS model_name", "feature_id", "merged_weight AS weight"
    )
    write_table(model, f"{output}/model")
    return merged


MERGE_IDENTICAL_FEATURES_SQL = f"""
WITH {sql.samples("train_samples", "true")}, {sql.WEIGHTS},
columns AS (
    SELECT feature_id, count(*) AS entries, list_sort(list((sample_id, value + 0))) AS cells
    FROM entries GROUP BY feature_id)
SELECT feature_id, entries, min(feature_id) OVER same AS representative_id,
    count(*) OVER same AS group_size,
    if(feature_id = representative_id, coalesce(sum(weight) OVER same, 0), 0) AS merged_weight
FROM columns LEFT JOIN live USING (feature_id) WINDOW same AS (PARTITION BY cells)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's frequency drift between the training samples and the feed.

    Each dataset's contributions sum to its mean margin under the live model, so their differences
    show which features shifted the predictions. Labels and timestamps are ignored.
    """
    feed = read_table(spark, data_dir, "sample_feed").select("sample_id", "features")
    train = read_table(spark, data_dir, "train_samples")
    return drift.feature_drift(
        train, deduplicate_feed(feed), read_live_weights(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"""
WITH {sql.WEIGHTS},
samples AS (
    SELECT true AS old, sample_id, features FROM train_samples
    UNION ALL SELECT DISTINCT ON (sample_id) false, sample_id, features FROM sample_feed),
entries AS (
    SELECT old, sample_id, e.feature_id, e.value
    FROM (SELECT old, sample_id, unnest(features) AS e FROM samples)
    WHERE e.feature_id IS NOT NULL AND isfinite(e.value)),
sums AS (
    SELECT feature_id, count(DISTINCT sample_id) FILTER (old) AS a,
        count(DISTINCT sample_id) FILTER (NOT old) AS b,
        sum(value * weight) FILTER (old) AS train_sum,
        sum(value * weight) FILTER (NOT old) AS feed_sum,
        (SELECT nullif(count(*), 0) FROM samples WHERE old) AS n,
        (SELECT nullif(count(*), 0) FROM samples WHERE NOT old) AS m
    FROM entries LEFT JOIN live USING (feature_id) GROUP BY feature_id)
SELECT feature_id, a AS train_count, b AS feed_count,
    (b / m - a / n) / sqrt(q * (1 - q) * (1 / n + 1 / m)) AS drift_score,
    coalesce(train_sum / n, 0) AS train_contribution, coalesce(feed_sum / m, 0) AS feed_contribution
FROM (SELECT *, nullif((a + b) / (n + m), 1) AS q FROM sums)
"""


def screen_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the loss reduction from adding each pairwise interaction to the live model.

    Covers pairs that co-occur in at least 0.1% of the labelled training samples (minimum five).
    """
    samples = read_training_samples(spark, data_dir)
    min_samples = max(5, math.ceil(samples.count() / 1000))
    return screen_pairs(samples, read_live_weights(spark, data_dir), min_samples)


SCREEN_FEATURE_PAIRS_SQL = f"""
WITH {sql.samples("train_samples")}, {sql.SCORED_BY_LIVE},
support AS (SELECT greatest(5, count(*) / 1000) FROM samples),
held AS (
    SELECT sample_id, feature_id, sum(value) AS value FROM entries GROUP BY sample_id, feature_id
    QUALIFY count(*) OVER (PARTITION BY feature_id) >= (FROM support)),
pairs AS (
    SELECT sample_id, a.feature_id AS feature_a, b.feature_id AS feature_b, a.value * b.value AS x
    FROM held a JOIN held b USING (sample_id) WHERE a.feature_id < b.feature_id)
SELECT feature_a, feature_b, count(*) AS samples, sum((y - p) * x) AS gradient,
    sum(p * (1 - p) * x * x) + 1e-2 * count(*) AS curvature,
    gradient * gradient / (2 * curvature) AS gain
FROM pairs JOIN scored USING (sample_id)
GROUP BY feature_a, feature_b HAVING count(*) >= (FROM support)
"""
