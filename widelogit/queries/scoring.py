"""Queries for margins, probabilities, losses and explanations under stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.functions.logistic import sigmoid
from widelogit.functions.values import binary_label
from widelogit.operators import attribution, scoring
from widelogit.operators.samples import deduplicate_feed
from widelogit.operators.weights import get_valid_updates
from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import (
    LIVE_MODEL,
    holdout_samples,
    read_live_weights,
    read_stored_models,
    read_training_samples,
)
from widelogit.sources.tables import read_table


def attach_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the entry table to the live model's weights on ``feature_id``."""
    entries = read_table(spark, data_dir, "feature_entries")
    weighted = scoring.attach_weights(entries, read_live_weights(spark, data_dir))
    return weighted.select("sample_id", "feature_id", "value", "weight")


ATTACH_WEIGHTS_SQL = f"""
WITH {sql.CELLS}, {sql.WEIGHTS}
SELECT sample_id, feature_id, value, weight FROM cells JOIN live USING (feature_id)
"""


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins by multiplying the entry table, as a sparse matrix, by the live weights."""
    entries = read_table(spark, data_dir, "feature_entries")
    return scoring.entry_margins(entries, read_live_weights(spark, data_dir))


MARGINS_SQL = f"""
WITH {sql.WEIGHTS}
SELECT sample_id, count(weight) AS matched_entries, coalesce(sum(value * weight), 0) AS margin
FROM feature_entries AS e LEFT JOIN live ON e.feature_id = live.feature_id AND isfinite(value)
GROUP BY sample_id
"""


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holdout sample's margin, probability and residual under the live model."""
    samples = read_table(spark, data_dir, "holdout_samples").select(
        "sample_id", binary_label(F.col("label")).alias("label"), "features"
    )
    return scoring.score(samples, read_live_weights(spark, data_dir))


SCORE_SQL = f"""
WITH {sql.samples("holdout_samples", "true")}, {sql.SCORED_BY_LIVE}
SELECT sample_id, y AS label, z AS margin, p AS probability, y - p AS residual FROM scored
"""


def sample_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-entropy of each labelled holdout sample under each stored model."""
    scored = read_stored_models(spark, data_dir).margins(
        holdout_samples(spark, data_dir)
    )
    return scoring.sample_loss(scored).select("model_name", "sample_id", "loss")


SAMPLE_LOSS_SQL = f"""
WITH {sql.samples("holdout_samples")}, {sql.SCORED_BY_ALL}
SELECT model_name, sample_id, loss FROM scored
"""


def total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each stored model's loss over the labelled training samples."""
    models = read_stored_models(spark, data_dir)
    totals = scoring.total_loss(
        models.margins(read_training_samples(spark, data_dir)), "model_name"
    )
    return models.complete(totals, ["samples", "loss"])


TOTAL_LOSS_SQL = f"""
WITH {sql.samples("train_samples")}, {sql.SCORED_BY_ALL}
SELECT model_name, count(sample_id) AS samples, coalesce(sum(loss), 0) AS loss
FROM models LEFT JOIN scored USING (model_name) GROUP BY model_name
"""


def score_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed sample with the live model's weights as of the sample's event time."""
    feed = read_table(spark, data_dir, "sample_feed").filter(F.isnotnull("event_time"))
    samples = deduplicate_feed(feed.select("sample_id", "event_time", "features"))
    updates = read_table(spark, data_dir, "weight_updates").filter(
        F.col("model_name") == LIVE_MODEL
    )
    scored = scoring.margins_as_of(
        samples, read_live_weights(spark, data_dir), get_valid_updates(updates)
    )
    return scored.withColumn("probability", sigmoid(F.col("margin")))


SCORE_AS_OF_SQL = f"""
WITH {sql.samples("sample_feed", sql.HAS_EVENT_TIME)}, {sql.WEIGHTS}, {sql.UPDATES},
drifts AS (
    SELECT feature_id, emitted_at,
        sum(sum(delta)) OVER (PARTITION BY feature_id ORDER BY emitted_at) AS drift
    FROM updates WHERE model_name = 'live' AND emitted_at IS NOT NULL
    GROUP BY feature_id, emitted_at),
reads AS (FROM entries JOIN samples USING (sample_id) JOIN live USING (feature_id)),
products AS (
    SELECT sample_id, sum(value * (weight + coalesce(drift, 0))) AS z
    FROM reads ASOF LEFT JOIN drifts
        ON reads.feature_id = drifts.feature_id AND event_time >= emitted_at
    GROUP BY sample_id)
SELECT sample_id, event_time, coalesce(z, 0) AS margin, 1 / (1 + exp(-margin)) AS probability
FROM samples LEFT JOIN products USING (sample_id)
"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout sample's top 3 features by absolute contribution to its live margin."""
    samples = read_table(spark, data_dir, "holdout_samples")
    return attribution.explain_predictions(
        samples, read_live_weights(spark, data_dir), k=3
    )


EXPLAIN_PREDICTIONS_SQL = f"""
WITH {sql.samples("holdout_samples", "true")}, {sql.WEIGHTS},
parts AS (
    SELECT sample_id, feature_id, any_value(weight) * sum(value) AS contribution,
        round(abs(contribution), 9) AS strength
    FROM entries JOIN live USING (feature_id) GROUP BY sample_id, feature_id)
SELECT sample_id,
    row_number() OVER (PARTITION BY sample_id ORDER BY strength DESC, feature_id)::INT AS place,
    feature_id, contribution
FROM parts WHERE strength > 0 QUALIFY place <= 3
"""
