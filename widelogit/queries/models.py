"""Queries for creating, updating and inspecting stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.operators import attribution, weights
from widelogit.operators.models import filter_finite_weights, get_model_weights
from widelogit.operators.samples import deduplicate_feed, labelled
from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import (
    CANDIDATE_MODEL,
    LIVE_MODEL,
    holdout_samples,
    read_live_weights,
    read_stored_models,
)
from widelogit.sources.tables import read_table, write_table
from widelogit.storage import files
from widelogit.storage.scratch import new_output_path
from widelogit.training.blending import fit_blend

PRUNING_CUTOFFS = [0.0, 0.01, 0.05, 0.1, 0.25, 0.5, 1.0]


def init_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial weight and entry count for each feature in the entry table."""
    return weights.init_weights(read_table(spark, data_dir, "feature_entries"))


INIT_WEIGHTS_SQL = f"""
WITH {sql.CELLS}
SELECT feature_id, 1e-3 AS weight, count(*) AS entries FROM cells GROUP BY feature_id
"""


def apply_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the update log to the stored models and write the result.

    The result is written to a separate table and the inputs are not modified, so reruns are
    idempotent.
    """
    stored_weights = filter_finite_weights(read_table(spark, data_dir, "model_weights"))
    update_log = read_table(spark, data_dir, "weight_updates").drop("emitted_at")
    updated_weights = weights.apply_updates(
        stored_weights, weights.get_valid_updates(update_log)
    )
    return write_table(
        updated_weights, output or new_output_path(spark, "apply_updates")
    )


APPLY_UPDATES_SQL = f"""
WITH {sql.WEIGHTS}, {sql.UPDATES}
SELECT model_name, feature_id, count(delta) AS updates,
    any_value(weight) + coalesce(sum(delta), 0) AS weight
FROM weights LEFT JOIN updates USING (model_name, feature_id) GROUP BY model_name, feature_id
"""


def weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored weight's end-of-day value for every UTC day on which it was updated."""
    stored_weights = filter_finite_weights(read_table(spark, data_dir, "model_weights"))
    updates = weights.get_valid_updates(read_table(spark, data_dir, "weight_updates"))
    return weights.weight_history(stored_weights, updates)


WEIGHT_HISTORY_SQL = f"""
WITH {sql.WEIGHTS}, {sql.UPDATES},
daily AS (
    SELECT model_name, feature_id, weight, (emitted_at AT TIME ZONE 'UTC')::DATE AS update_day,
        count(*) AS updates, sum(delta) AS delta
    FROM weights JOIN updates USING (model_name, feature_id)
    WHERE emitted_at IS NOT NULL GROUP BY ALL)
SELECT model_name, feature_id, update_day, updates,
    weight + sum(delta) OVER (PARTITION BY model_name, feature_id ORDER BY update_day)
        AS closing_weight
FROM daily
"""


def model_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight changes from the live model to the candidate, for incremental rollout."""
    stored_weights = read_table(spark, data_dir, "model_weights")
    return weights.model_diff(
        get_model_weights(stored_weights, LIVE_MODEL),
        get_model_weights(stored_weights, CANDIDATE_MODEL),
    )


MODEL_DIFF_SQL = f"""
WITH {sql.WEIGHTS},
pairs AS (
    SELECT feature_id, max(weight) FILTER (model_name = 'live') AS old_weight,
        max(weight) FILTER (model_name = 'candidate') AS new_weight
    FROM weights GROUP BY feature_id)
SELECT feature_id,
    CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    old_weight, new_weight, coalesce(new_weight, 0) - coalesce(old_weight, 0) AS delta
FROM pairs WHERE old_weight IS DISTINCT FROM new_weight
"""


def top_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 100 weights by magnitude per sign, for features in 5+ samples."""
    stored_weights = read_table(spark, data_dir, "model_weights")
    samples = read_table(spark, data_dir, "train_samples")
    return attribution.top_weights(stored_weights, samples, k=100, min_support=5)


TOP_WEIGHTS_SQL = f"""
WITH {sql.samples("train_samples", "true")}, {sql.WEIGHTS},
reach AS (SELECT feature_id, count(DISTINCT sample_id) AS support FROM entries GROUP BY ALL)
SELECT model_name, if(weight > 0, 'positive', 'negative') AS direction,
    row_number() OVER (PARTITION BY model_name, weight > 0 ORDER BY abs(weight) DESC, feature_id)
        ::INT AS place,
    feature_id, weight, support
FROM weights JOIN reach USING (feature_id) WHERE support >= 5 AND weight <> 0
QUALIFY place <= 100
"""


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout loss of each live feature's samples with and without its weight."""
    samples = holdout_samples(spark, data_dir)
    return attribution.feature_ablation(samples, read_live_weights(spark, data_dir))


FEATURE_ABLATION_SQL = f"""
WITH {sql.samples("holdout_samples")}, {sql.SCORED_BY_LIVE},
parts AS (
    SELECT sample_id, feature_id, sum(value * weight) AS part
    FROM entries JOIN live USING (feature_id) WHERE weight <> 0 GROUP BY ALL),
remainders AS (
    SELECT sample_id, feature_id, sum(part) OVER (PARTITION BY sample_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rest
    FROM parts)
SELECT feature_id, count(*) AS samples, sum(loss) AS loss_with,
    sum({sql.loss("coalesce(rest, 0)")}) AS loss_without
FROM remainders JOIN scored USING (sample_id) GROUP BY feature_id
"""


def prune_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the smallest pruned live model that increases holdout loss by at most 1%.

    Returns the model size and loss for each evaluated cutoff.
    """
    pruned = attribution.prune_model(
        holdout_samples(spark, data_dir),
        read_live_weights(spark, data_dir),
        PRUNING_CUTOFFS,
        0.01,
    )
    write_table(pruned.weights, output or new_output_path(spark, "prune_model"))
    return pruned.report


PRUNE_MODEL_SQL = f"""
WITH {sql.samples("holdout_samples")}, {sql.WEIGHTS},
cutoffs AS (SELECT unnest({PRUNING_CUTOFFS})::DOUBLE AS cutoff),
kept AS (FROM live JOIN cutoffs ON abs(weight) >= cutoff),
products AS (
    SELECT cutoff, sample_id, sum(value * weight) AS z
    FROM entries JOIN kept USING (feature_id) GROUP BY ALL),
losses AS (
    SELECT cutoff, sum({sql.loss("coalesce(z, 0)")}) AS total
    FROM (SELECT *, unnest((SELECT list(cutoff) FROM cutoffs)) AS cutoff FROM samples)
    LEFT JOIN products USING (cutoff, sample_id) GROUP BY cutoff),
report AS (
    SELECT cutoff, (SELECT count(*) FROM live WHERE abs(weight) >= cutoff) AS weights_kept,
        coalesce(total, 0) AS loss
    FROM cutoffs LEFT JOIN losses USING (cutoff))
SELECT *, cutoff = (
    SELECT max(cutoff) FROM report WHERE loss <= 1.01 * (SELECT loss FROM report WHERE cutoff = 0)
) AS is_chosen
FROM report
"""


def blend_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the best blend of all stored models on the labelled feed samples.

    Overwrites the ``coefficients`` and ``model`` tables under ``output``. For each feature with a
    finite weight in any model, returns the blended weight and the number of such models.
    """
    output = output or new_output_path(spark, "blend_models")
    files.check_safe_to_overwrite(spark, f"{output}/model")
    feed = labelled(read_table(spark, data_dir, "sample_feed"))
    samples = deduplicate_feed(feed.select("sample_id", "label", "features"))
    blend = fit_blend(samples, read_stored_models(spark, data_dir))
    write_table(blend.coefficients, f"{output}/coefficients")
    blended_model = blend.weights.select(F.lit("blend").alias("model_name"), "*")
    return write_table(blended_model, f"{output}/model").drop("model_name")
