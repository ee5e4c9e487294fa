"""Window computations for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.storage.scratch import materialize


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark optimizes this pattern into a map-side group limit (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``k`` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` per expression.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    into roughly equal partitions that are summed independently, and groups that span partitions
    are adjusted with the sums from their other partitions. Expressions must be non-null, and
    ``order_by`` must not produce large ties, since tied rows cannot be split across partitions.
    """
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are randomly sampled, so materialize to keep both reads below consistent.
    ranges = materialize(ranges)
    num_partitions = max(len(ranges.inputFiles()), 1)
    ranges = ranges.withColumn("_group", F.struct(*keys))

    window = Window.partitionBy(*keys, "_range")
    cumulative = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = []
    for name, expr in exprs.items():
        offset = F.coalesce(f"_before_{name}", F.lit(0))
        sums.append((offset + F.sum(expr).over(cumulative)).alias(f"running_{name}"))
        sums.append(
            F.coalesce(f"_total_{name}", F.sum(expr).over(window)).alias(
                f"total_{name}"
            )
        )
    return (
        ranges.repartitionById(num_partitions, "_range")
        .join(
            F.broadcast(_boundary_group_sums(ranges, keys, exprs)),
            ["_range", "_group"],
            "left",
        )
        .select(*df.columns, *sums)
    )


def _boundary_group_sums(
    ranges: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Return offsets and totals for groups that span partitions, at most two rows per partition."""
    partial_sums = ranges.groupBy("_range", *keys).agg(
        *(F.sum(expr).alias(f"_part_{name}") for name, expr in exprs.items())
    )
    window = Window.partitionBy(*keys)
    preceding = window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    group_sums = partial_sums.select(
        "_range",
        F.struct(*keys).alias("_group"),
        F.count("*").over(window).alias("_ranges"),
        *(
            F.sum(f"_part_{name}").over(preceding).alias(f"_before_{name}")
            for name in exprs
        ),
        *(
            F.sum(f"_part_{name}").over(window).alias(f"_total_{name}")
            for name in exprs
        ),
    )
    return group_sums.filter(F.col("_ranges") > 1)
