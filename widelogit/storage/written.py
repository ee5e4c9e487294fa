"""Materialized tables that are read back immediately, e.g. by the next iteration of a loop."""

import time
import uuid
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

# How long to wait for a write's observed metrics before recomputing them from the output.
OBSERVATION_TIMEOUT_SECONDS = 5


class MaterializedTable:
    """A DataFrame saved in overwrite mode; ``rows`` reads it back without its lineage.

    The rows use the DataFrame's session unless another is given. The named aggregates in
    ``measures`` are observed during the write and stored in ``measured``. With ``bucket_by``, the
    rows are read back bucketed by those columns, so joins on them avoid a shuffle. ``buckets``
    defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        spark: SparkSession | None = None,
        *,
        measures: Sequence[Column] = (),
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        spark = spark or df.sparkSession
        observation = Observation()
        observed_df = df.observe(observation, *measures) if measures else df
        writer = observed_df.write.format("parquet").mode("overwrite")
        # IDs and weights rarely repeat, so dictionary encoding would only add overhead.
        writer.option("parquet.enable.dictionary", False)
        if bucket_by:
            # Bucketing requires a catalog table, which is only needed until the scan is planned.
            table_name = f"widelogit_{uuid.uuid4().hex}"
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer.bucketBy(buckets, *bucket_by)
            writer.saveAsTable(table_name, path=path)
            self.rows = spark.table(table_name)
            spark.sql(f"DROP TABLE {table_name}")
        else:
            writer.save(path)
            self.rows = spark.read.schema(df.schema).parquet(path)
        self.measured = Row()
        if measures:
            self.measured = (
                observed_row(observation) or self.rows.agg(*measures).first()
            )


class Checkpoints(Protocol):
    """Checkpoint storage for the successive states of an iterative algorithm."""

    measured: Row

    def save(self, state: DataFrame, **options) -> DataFrame:
        """Write the next state with the given ``MaterializedTable`` options and return its rows."""


def observed_row(observation: Observation) -> Row | None:
    """Return the metrics, or None if the plan was known to be empty or Spark dropped the event."""
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_TIMEOUT_SECONDS
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.002)
    return Row(**observation.get) if future.value().get().get().size() else None
