"""Helpers to limit the size of Arrow batches exchanged between Spark and its Python workers."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit unless it is already configured. Does not affect results.

    Spark's default suits narrow rows. With documents, each task would hold several off-heap copies
    of a 64 MiB batch. The setting is not restored because DataFrames are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until they reach ``target_bytes`` to amortize per-batch work."""
    buffer = []
    for batch in batches:
        for chunk in split_batch(batch):
            buffer.append(chunk)
            if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
                merged, buffer = pa.concat_batches(buffer), []
                yield merged
    if buffer:
        yield pa.concat_batches(buffer)


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of approximately ``BATCH_BYTES``."""
    rows_per_slice = len(batch) * BATCH_BYTES // max(batch.nbytes, 1) + 1
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )
