"""Streaming ingestion of text files and archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from widelogit.functions.values import sum_or_zero
from widelogit.schemas import FEATURES_TYPE
from widelogit.sources import archives
from widelogit.sources.libsvm import KIND_REJECT, KIND_SAMPLE, classify_lines
from widelogit.storage.scratch import materialize
from widelogit.storage.segments import SEGMENT_BYTES, SegmentedTable
from widelogit.streaming.batches import (
    append_batch,
    create_checkpointed_writer,
    for_each_batch,
)


def ingest_lines(lines: DataFrame, output: str) -> DataStreamWriter:
    """Append valid lines to ``lines/kind=sample`` and invalid lines to ``lines/kind=reject``.

    A single file sink commits both partitions, so readers of ``lines`` see each line exactly once.
    """
    writer = (
        create_checkpointed_writer(classify_lines(lines), output)
        .format("parquet")
        .partitionBy("kind")
    )
    return writer.option("path", f"{output}/lines")


def read_ingest_summary(spark: SparkSession, output: str) -> DataFrame:
    """Summarize the output of ``ingest_lines`` by ``file_name``."""
    schema = f"file_name string, label int, features {FEATURES_TYPE}, kind string"
    ingested_df = spark.read.schema(schema).parquet(f"{output}/lines")
    return ingested_df.groupBy("file_name").agg(
        F.count_if(F.col("kind") == KIND_SAMPLE).alias("samples"),
        F.count_if(F.col("label") == 1).alias("positives"),
        sum_or_zero(F.array_size("features.feature_id")).alias("entries"),
        F.count_if(F.col("kind") == KIND_REJECT).alias("rejected"),
        F.max(F.array_max("features.feature_id")).alias("max_feature_id"),
    )


def get_staged_lines_table(
    spark: SparkSession, output: str, segment_bytes: int = SEGMENT_BYTES
) -> SegmentedTable:
    """Return the table of each file's current archive lines, plus one null-line row per file."""
    schema = (
        "archive_id bigint, dataset string, file_name string, member_no int, member_name string,"
        " line_no bigint, line string, fetched_at timestamp"
    )
    version_columns = ["fetched_at", "archive_id"]
    return SegmentedTable(
        spark,
        f"{output}/lines",
        schema,
        archives.FILE_KEY,
        version_columns,
        segment_bytes,
    )


def stage_archives(
    stream: DataFrame,
    catalog: archives.DatasetCatalog,
    output: str,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataStreamWriter:
    """Upsert archives into the staged lines table and write rejected archives to ``refused``.

    By the end of each batch, the lines of superseded archives have been physically deleted. An
    archive older than the stored version is audited but not unpacked.
    """
    table = get_staged_lines_table(stream.sparkSession, output, segment_bytes)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        audit = materialize(archives.audit_archives(batch, catalog))
        append_batch(
            archives.get_rejected_archives(batch, audit), f"{output}/refused", batch_id
        )
        latest_df = audit.filter(F.col("status") == archives.CURRENT)
        candidates = latest_df.withColumn("unit_bytes", F.col("text_bytes"))
        table.upsert(
            batch_id,
            candidates,
            lambda selected_df: archives.unpack_archives(batch, selected_df),
        )

    return for_each_batch(stream, output, process_batch)
