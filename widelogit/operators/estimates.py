"""Approximate statistics with documented error, using mergeable sketches or deterministic sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelogit.operators.metrics import RANKING_DECIMALS
from widelogit.operators.models import ModelSet
from widelogit.operators.samples import filter_valid_entries
from widelogit.operators.scoring import total_loss

# 2**14 registers give a standard error of 0.8%; small sets are counted exactly.
HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000
# Frequent-item sketches are merged in this many tasks before the final merge.
MERGE_TASKS = 64


def vocabulary_sizes(entries: DataFrame, group_column: str) -> DataFrame:
    """Count ``entries`` and estimate ``distinct_features`` per non-null group and in total."""
    entries = filter_valid_entries(entries)
    sketch = F.hll_sketch_agg("feature_id", HLL_LOG_REGISTERS)
    aggregations = F.count("*").alias("entries"), F.hll_sketch_estimate(sketch).alias(
        "distinct_features"
    )
    per_group = entries.filter(F.isnotnull(group_column)).groupBy(
        F.lit(False).alias("is_total"), group_column
    )
    total = entries.agg(F.lit(True).alias("is_total"), *aggregations)
    return per_group.agg(*aggregations).unionByName(total, allowMissingColumns=True)


def hot_features(entries: DataFrame, share: float) -> DataFrame:
    """Return all features with at least ``share`` of the entries, and none below ``share / 2``.

    A single scan builds frequent-item sketches, so the vocabulary is never shuffled. With ``n``
    counters, the count error is at most ``3.5 / n`` of the entries, kept below ``share / 4``.
    """
    num_counters = math.ceil(14 / share)
    max_items = math.ceil(2 / share)
    partial_sketches = (
        filter_valid_entries(entries)
        .groupBy((F.spark_partition_id() % MERGE_TASKS).alias("merge_task"))
        .agg(
            F.count("*").alias("entries"),
            F.expr(f"approx_top_k_accumulate(feature_id, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    )
    # Combining sketches fails on zero rows; a constant grouping key skips it on empty partitions.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("entries").alias("total_entries"), top_items.alias("top")
    )
    features = merged.select(
        F.inline("top").alias("feature_id", "entries"), "total_entries"
    )
    return features.filter(F.col("entries") >= 0.75 * share * F.col("total_entries"))


def margin_quantiles(
    scored: DataFrame, group_columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the ``margin`` at each percentile per group, with the group's ``samples`` count."""
    quantiles = _quantile_points(scored, group_columns, [p / 100 for p in percentiles])
    percentile = F.get(F.lit(list(percentiles)), "point_no").alias("percentile")
    return quantiles.select(
        *group_columns, percentile, "samples", F.col("point").alias("margin")
    )


def roc_auc(
    scored: DataFrame, group_columns: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Return each group's class counts and approximate ``auc``.

    Each class is approximated by evenly spaced quantiles of its margins. The error is at most
    ``1 / num_quantiles + 2 / QUANTILE_ACCURACY``. The estimate is rank-based, so the bound holds
    for margins of any magnitude. Only the quantiles are sorted.
    """
    midpoints = [(index + 0.5) / num_quantiles for index in range(num_quantiles)]
    quantiles = _quantile_points(scored, [*group_columns, "label"], midpoints)
    quantiles = quantiles.withColumn("point", F.round("point", RANKING_DECIMALS))

    is_positive = F.col("label") == 1
    cumulative_window = Window.partitionBy(*group_columns).orderBy("point")
    tie_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    negatives_below = (
        F.count_if(~is_positive).over(cumulative_window)
        - F.count_if(~is_positive).over(tie_window) / 2
    )
    positives = F.max(F.when(is_positive, F.col("samples")).otherwise(0))
    negatives = F.max(F.when(~is_positive, F.col("samples")).otherwise(0))
    auc = F.avg(F.when(is_positive, F.col("beaten"))) / num_quantiles
    return (
        quantiles.withColumn("beaten", negatives_below)
        .groupBy(*group_columns)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.when(negatives > 0, auc).alias("auc"),
        )
    )


def estimate_loss(
    samples: DataFrame, models: ModelSet, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate each model's total loss on labelled samples by scoring a random fraction.

    Sampling hashes the sample id, so it is deterministic across models, reruns and partitionings.
    """
    uniform_hash = F.xxhash64(F.lit(seed), "sample_id") / 2.0**64 + 0.5
    subsample = samples.filter(uniform_hash < fraction).select(
        "sample_id", "label", "features"
    )
    totals = models.complete(
        total_loss(models.margins(subsample), "model_name"), ["samples", "loss"]
    )
    return totals.select(
        "model_name",
        F.lit(samples.count()).cast("bigint").alias("samples"),
        F.col("samples").alias("drawn"),
        (F.col("loss") / fraction).alias("estimated_loss"),
    )


def _quantile_points(
    scored: DataFrame, group_columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    probability_array = F.expr(
        f"array({', '.join(f'{probability}d' for probability in probabilities)})"
    )
    quantiles = scored.groupBy(*group_columns).agg(
        F.count("*").alias("samples"),
        F.percentile_approx("margin", probability_array, QUANTILE_ACCURACY).alias(
            "points"
        ),
    )
    return quantiles.select(
        *group_columns, "samples", F.posexplode("points").alias("point_no", "point")
    )
