"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from widelogit.plans.layout import repartition_small_scan

# Key column of each table whose rows are expensive to process.
KEY_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, with enough partitions for heavy work."""
    scan = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        repartition_small_scan(scan, KEY_COLUMNS[name]) if name in KEY_COLUMNS else scan
    )
