"""Queries for the gradient of the training objective at stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.operators import gradients
from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import (
    read_live_weights,
    read_stored_models,
    read_training_samples,
    training_step_size,
)


def entry_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training entry's regularized gradient contribution at the live model."""
    samples = read_training_samples(spark, data_dir)
    return gradients.entry_gradients(samples, read_live_weights(spark, data_dir))


ENTRY_GRADIENTS_SQL = f"""
WITH {sql.samples("train_samples")}, {sql.GRADIENTS}
SELECT sample_id, entry_no::INT AS entry_no, feature_id, gradient FROM gradients
"""


def feature_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature updates to the live weights for one pass at step size 2e-6."""
    samples = read_training_samples(spark, data_dir)
    feature_gradients = gradients.feature_gradients(
        samples, read_live_weights(spark, data_dir)
    )
    return gradients.feature_updates(feature_gradients, 2e-6)


FEATURE_UPDATES_SQL = f"""
WITH {sql.samples("train_samples")}, {sql.GRADIENTS}
SELECT feature_id, count(*) AS entries, 2e-6 * sum(gradient) AS delta
FROM gradients GROUP BY feature_id
"""


def gd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live weights after one full-batch step, with the pre-step training loss."""
    samples = read_training_samples(spark, data_dir)
    step = gradients.gd_step(
        samples, read_live_weights(spark, data_dir), training_step_size(spark, data_dir)
    )
    return step.weights.withColumn("loss_before", F.lit(step.loss))


GD_STEP_SQL = f"""
WITH {sql.samples("train_samples")}, {sql.GRADIENTS},
summed AS (SELECT feature_id, sum(gradient) AS gradient FROM gradients GROUP BY feature_id)
SELECT feature_id, weight + coalesce(gradient / {sql.TRAIN_ROW_COUNT}, 0) AS weight,
    (SELECT coalesce(sum(loss), 0) FROM scored) AS loss_before
FROM live LEFT JOIN summed USING (feature_id)
"""


def convergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored model's objective and gradient norms to assess convergence."""
    samples = read_training_samples(spark, data_dir)
    return gradients.convergence_check(samples, read_stored_models(spark, data_dir))


CONVERGENCE_CHECK_SQL = f"""
WITH {sql.samples("train_samples")}, {sql.SCORED_BY_ALL},
per_feature AS (
    SELECT model_name, feature_id, sum(5e-3 * weight * weight) AS charge,
        sum((y - p) * value - 1e-2 * coalesce(weight, 0)) AS gradient
    FROM entries JOIN scored USING (sample_id) LEFT JOIN weights USING (model_name, feature_id)
    GROUP BY ALL),
losses AS (SELECT model_name, sum(loss) AS loss FROM scored GROUP BY model_name)
SELECT model_name, coalesce(sum(charge), 0) AS penalty,
    coalesce(any_value(loss), 0) + penalty AS objective,
    coalesce(sqrt(sum(gradient * gradient)), 0) AS gradient_norm,
    coalesce(max(abs(gradient)), 0) AS gradient_max
FROM models LEFT JOIN per_feature USING (model_name) LEFT JOIN losses USING (model_name)
GROUP BY model_name
"""
