"""Shared helpers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from widelogit.storage.scratch import ScratchTable, scratch_scope


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit each non-null ``key`` once, no matter how late its exact duplicates arrive.

    No watermark is set because late rows must not be dropped, so the state store retains every
    key, but none of the other columns.
    """
    return stream.dropDuplicates([key])


def for_each_batch(
    stream: DataFrame, output: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``handler``, which must be idempotent.

    The batch is first materialized to scratch storage, so stateful operators run exactly once no
    matter how often ``handler`` reads it. This also lets ``handler`` use the stream's original
    session instead of the running query's, where adaptive query execution is disabled.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(ScratchTable(batch, stream.sparkSession).rows, batch_id)

    return create_checkpointed_writer(stream, output).foreachBatch(process_batch)


def create_checkpointed_writer(stream: DataFrame, output: str) -> DataStreamWriter:
    """Create a writer that checkpoints to the job's output directory."""
    return stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append rows to a table partitioned by batch ID; a retry overwrites the same partition."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
