"""Helpers for partition sizing, small DataFrames and concurrent Spark actions."""

import functools
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widelogit.storage import files

# Target input size per task.
TASK_BYTES = 128 << 20
MAX_CONCURRENT_JOBS = 8


def task_count(spark: SparkSession, amount: int, per_task: int = TASK_BYTES) -> int:
    """Return the number of tasks for an input size (bytes by default), at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(amount / per_task))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A table with at least one file or a full task of input per core already has enough
    parallelism and is not shuffled. ``key`` must be nearly unique.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(paths) >= cores:
        return df
    total_bytes = sum(files.get_total_bytes(spark, unquote(path)) for path in paths)
    return df if total_bytes > cores * TASK_BYTES else df.repartition(cores, key)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few summary rows. Scanning it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, description: str, limit: int = 10_000) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent Spark actions concurrently so that stragglers do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
