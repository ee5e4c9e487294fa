"""Probability calibration tables and isotonic regression."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.functions.logistic import sigmoid

BUCKETS_PER_UNIT = 100
MAX_BUCKET = 100_000


def calibration_table(
    scored: DataFrame, group_columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare mean predicted probability with the positive rate in equal-width probability bins."""
    probability = sigmoid(F.col("margin"))
    bin_index = F.least(F.floor(num_bins * probability), F.lit(num_bins - 1)).cast(
        "int"
    )
    return scored.groupBy(*group_columns, bin_index.alias("bin")).agg(
        F.count("*").alias("samples"),
        F.sum("label").alias("positives"),
        F.avg(probability).alias("mean_probability"),
        F.avg("label").alias("positive_rate"),
    )


def isotonic_map(scored: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Fit a least-squares isotonic mapping from margin ``bucket`` to ``probability`` per group.

    Spark aggregates the samples into bucket counts. Margins are clamped, so the sequential fit
    processes at most ``2 * MAX_BUCKET + 1`` rows per group, regardless of the sample count.
    """
    scaled_margin = BUCKETS_PER_UNIT * F.col("margin")
    bucket = F.floor(
        F.greatest(F.least(scaled_margin, F.lit(MAX_BUCKET)), F.lit(-MAX_BUCKET))
    )
    counts = scored.groupBy(*group_columns, bucket.cast("int").alias("bucket")).agg(
        F.count("*").alias("samples"), F.sum("label").alias("positives")
    )
    schema = counts.withColumn("probability", F.lit(0.0)).schema
    return counts.groupBy(*group_columns).applyInPandas(
        _pool_adjacent_violators, schema
    )


def _pool_adjacent_violators(buckets: pd.DataFrame) -> pd.DataFrame:
    buckets = buckets.sort_values("bucket")
    pools: list[tuple[int, int, int]] = []
    for positives, samples in zip(
        buckets["positives"].tolist(), buckets["samples"].tolist()
    ):
        width = 1
        while pools and pools[-1][0] * samples >= positives * pools[-1][1]:
            prev_positives, prev_samples, prev_width = pools.pop()
            positives += prev_positives
            samples += prev_samples
            width += prev_width
        pools.append((positives, samples, width))
    positives, samples, widths = np.array(pools).T
    return buckets.assign(probability=np.repeat(positives / samples, widths))
