"""Index feature usage by sample group and distribute per-feature values to those groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.operators.samples import pack_vectors, filter_valid_entries
from widelogit.plans.lookup import lookup_join
from widelogit.plans.windows import running_totals


def feature_usage(entries: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct (group, feature) pairs of valid entries, excluding null groups."""
    return (
        filter_valid_entries(entries)
        .filter(F.isnotnull(group_col))
        .select(group_col, "feature_id")
        .distinct()
    )


def group_vocabulary(entries: DataFrame, group_col: str) -> DataFrame:
    """Return each group's features with a dense ``slot`` in id order and ``vocabulary_size``."""
    return _assign_slots(feature_usage(entries, group_col), group_col)


def inverted_index(entries: DataFrame, group_col: str) -> DataFrame:
    """Map each feature to the sorted list of distinct ``groups`` that use it.

    List length is bounded by the number of groups, regardless of the number of entries. If there
    are too many groups to fit in one row, ``feature_usage`` returns the same pairs as rows.
    """
    groups = F.sort_array(F.collect_list(group_col)).alias("groups")
    return feature_usage(entries, group_col).groupBy("feature_id").agg(groups)


def fan_out(values: DataFrame, usage: DataFrame) -> DataFrame:
    """Join ``values`` (one row per feature) to every group that uses the feature."""
    return lookup_join(usage, values).select(
        *usage.columns, *values.drop("feature_id").columns
    )


def model_slices(
    entries: DataFrame, weights: DataFrame, group_col: str, block_size: int
) -> DataFrame:
    """Return the weights each group uses, in id order, as blocks of at most ``block_size``."""
    values = weights.select("feature_id", F.col("weight").alias("value"))
    indexed = _assign_slots(
        fan_out(values, feature_usage(entries, group_col)), group_col
    )
    blocks = indexed.withColumn(
        "block_no", F.floor(F.col("slot") / block_size).cast("int")
    )
    return pack_vectors(blocks, group_col, "block_no").select(
        group_col,
        "block_no",
        F.col("features.feature_id").alias("feature_ids"),
        F.col("features.value").alias("weights"),
    )


def _assign_slots(usage: DataFrame, group_col: str) -> DataFrame:
    running_counts = running_totals(
        usage, [group_col], ["feature_id"], {"features": F.lit(1)}
    )
    return running_counts.select(
        *usage.columns,
        (F.col("running_features") - 1).alias("slot"),
        F.col("total_features").alias("vocabulary_size"),
    )
