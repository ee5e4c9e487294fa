"""Initialize, update and compare weight tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.defaults import INITIAL_WEIGHT
from widelogit.functions.times import utc_day
from widelogit.functions.values import is_finite
from widelogit.operators.samples import filter_valid_entries


def init_weights(
    entries: DataFrame, initial_weight: float = INITIAL_WEIGHT
) -> DataFrame:
    """Return each observed feature with its initial ``weight`` and number of ``entries``."""
    counts = (
        filter_valid_entries(entries)
        .groupBy("feature_id")
        .agg(F.count("*").alias("entries"))
    )
    return counts.select(
        "feature_id", F.lit(float(initial_weight)).alias("weight"), "entries"
    )


def update_rejection_reason() -> Column:
    """Return the rejection reason for an update log row, or null if the row is valid."""
    return (
        F.when(F.isnull("model_name"), "no_model")
        .when(F.isnull("feature_id"), "no_feature")
        .when(F.isnull("delta") | ~is_finite("delta"), "bad_delta")
    )


def get_valid_updates(update_log: DataFrame) -> DataFrame:
    """Return the valid rows of an update log, with exact duplicates removed."""
    return update_log.filter(update_rejection_reason().isNull()).distinct()


def aggregate_updates(updates: DataFrame, *key_cols: str) -> DataFrame:
    """Count the ``updates`` and sum their ``delta`` for each key."""
    return updates.groupBy(*key_cols).agg(
        F.count("*").alias("updates"), F.sum("delta").alias("delta")
    )


def apply_updates(weights: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each ``delta`` to its weight and count the ``updates``; no rows are inserted or deleted.

    The join key is ``feature_id``, plus ``model_name`` if the weights have that column. Updates are
    pre-aggregated, so both sides of the join have one row per key regardless of skew in the log.
    """
    key_cols = _weight_key_columns(weights)
    joined = weights.join(aggregate_updates(updates, *key_cols), key_cols, "left")
    return joined.select(
        *key_cols,
        F.coalesce("updates", F.lit(0)).alias("updates"),
        (F.col("weight") + F.coalesce("delta", F.lit(0.0))).alias("weight"),
    )


def weight_history(weights: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each weight's end-of-day ``closing_weight`` for every UTC day it was updated."""
    key_cols = _weight_key_columns(weights)
    dated_updates = updates.filter(F.isnotnull("emitted_at")).withColumn(
        "update_day", utc_day("emitted_at")
    )
    daily_updates = aggregate_updates(dated_updates, *key_cols, "update_day").join(
        weights, key_cols
    )
    # After aggregation, each window partition has one row per day regardless of update volume.
    cumulative_delta = F.sum("delta").over(
        Window.partitionBy(key_cols).orderBy("update_day")
    )
    closing_weight = (F.col("weight") + cumulative_delta).alias("closing_weight")
    return daily_updates.select(*key_cols, "update_day", "updates", closing_weight)


def model_diff(old_model: DataFrame, new_model: DataFrame) -> DataFrame:
    """Return the weights that were ``added``, ``removed`` or ``changed`` between two models."""
    old_weight = F.col("old_weight")
    new_weight = F.col("new_weight")
    joined = old_model.select("feature_id", F.col("weight").alias("old_weight")).join(
        new_model.select("feature_id", F.col("weight").alias("new_weight")),
        "feature_id",
        "full",
    )
    change_type = (
        F.when(old_weight.isNull(), "added")
        .when(new_weight.isNull(), "removed")
        .otherwise("changed")
    )
    delta = F.zeroifnull(new_weight) - F.zeroifnull(old_weight)
    return joined.filter(~old_weight.eqNullSafe(new_weight)).select(
        "feature_id",
        change_type.alias("change"),
        old_weight,
        new_weight,
        delta.alias("delta"),
    )


def _weight_key_columns(weights: DataFrame) -> list[str]:
    return [name for name in ("model_name", "feature_id") if name in weights.columns]
