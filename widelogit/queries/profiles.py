"""Queries for profiling datasets and features, exactly or with sketches."""

from pyspark.sql import DataFrame, SparkSession

from widelogit.operators import estimates, profiles
from widelogit.operators.samples import deduplicate_feed, with_event_day
from widelogit.plans.layout import repartition_small_scan
from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import (
    read_daily_samples,
    read_stored_models,
    read_text_lines,
    read_training_samples,
)
from widelogit.sources.libsvm import classify_lines
from widelogit.sources.tables import read_table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the text dataset's size and required ``num_features``, per file and in total."""
    return profiles.dataset_profile(classify_lines(read_text_lines(spark, data_dir)))


DATASET_PROFILE_SQL = f"""
WITH {sql.TEXT_SAMPLES},
slots AS (
    SELECT checked.file_name, line_id, y, len(features) AS length, feature_id
    FROM checked LEFT JOIN samples ON line_id = sample_id LEFT JOIN entries USING (sample_id))
SELECT grouping(slots.file_name) = 1 AS is_total, coalesce(slots.file_name, '*') AS file_name,
    count(DISTINCT line_id) AS lines, count(DISTINCT line_id) FILTER (y IS NOT NULL) AS samples,
    count(DISTINCT line_id) FILTER (y = 1) AS positives, count(feature_id) AS entries,
    count(DISTINCT feature_id) AS distinct_features, max(length)::INT AS max_entries,
    max(feature_id) + 1 AS num_features
FROM slots GROUP BY ROLLUP (slots.file_name)
"""


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training feature's frequency, coverage, class balance and value range."""
    samples = read_training_samples(spark, data_dir, "source_id")
    repartitioned = repartition_small_scan(samples, "sample_id")
    # Rescanning samples that were repartitioned would repeat the shuffle.
    return profiles.feature_statistics(repartitioned, rescan=repartitioned is samples)


FEATURE_STATISTICS_SQL = f"""
WITH {sql.samples("train_samples")}
SELECT feature_id, count(*) AS entries, count(DISTINCT sample_id) AS samples,
    count(DISTINCT sample_id) FILTER (y = 1) AS positive_samples,
    count(DISTINCT source_id) AS sources, min(value) AS value_min, max(value) AS value_max,
    sqrt(avg(value * value)) AS value_rms
FROM entries JOIN samples USING (sample_id) GROUP BY feature_id
"""


def unseen_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed features with no weight and the samples affected, per stored model and day."""
    feed = with_event_day(read_table(spark, data_dir, "sample_feed"))
    samples = deduplicate_feed(feed.select("sample_id", "features", "event_day"))
    return profiles.unseen_feature_coverage(
        samples, read_stored_models(spark, data_dir), ["event_day"]
    )


UNSEEN_FEATURE_COVERAGE_SQL = f"""
WITH {sql.samples("sample_feed", sql.HAS_EVENT_TIME)}, {sql.SCORED_BY_ALL},
slots AS (
    SELECT model_name, {sql.EVENT_DAY} AS event_day, sample_id, feature_id,
        feature_id IS NOT NULL AND weight IS NULL AS unseen
    FROM scored LEFT JOIN entries USING (sample_id)
    LEFT JOIN weights USING (model_name, feature_id))
SELECT model_name, event_day, count(DISTINCT sample_id) AS samples, count(feature_id) AS entries,
    count(*) FILTER (unseen) AS unseen_entries,
    count(DISTINCT feature_id) FILTER (unseen) AS unseen_features,
    count(DISTINCT sample_id) FILTER (unseen) AS affected_samples
FROM slots GROUP BY ALL
"""


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct features per source and overall (reported as source 0)."""
    entries = read_table(spark, data_dir, "feature_entries")
    return estimates.vocabulary_sizes(entries, "source_id").fillna(0, "source_id")


def approx_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features with at least 0.2% of all entries; they dominate gradients and cause skew."""
    return estimates.hot_features(
        read_table(spark, data_dir, "feature_entries"), share=0.002
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate training margin quantiles per stored model and class, to show class separation."""
    scored = read_stored_models(spark, data_dir).margins(
        read_training_samples(spark, data_dir)
    )
    return estimates.margin_quantiles(
        scored, ["model_name", "label"], [1, 5, 25, 50, 75, 95, 99]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's daily ROC AUC on the feed samples, to within 0.0025."""
    scored = read_stored_models(spark, data_dir).margins(
        read_daily_samples(spark, data_dir)
    )
    return estimates.roc_auc(scored, ["model_name", "event_day"])


def sampled_loss_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's training loss from a random 10% of the samples."""
    samples = read_training_samples(spark, data_dir)
    return estimates.estimate_loss(
        samples, read_stored_models(spark, data_dir), fraction=0.1
    )
