"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from widelogit.schemas import TABLE_SCHEMAS
from widelogit.storage import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write or overwrite a table and return a DataFrame that reads it back."""
    files.check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # Spark puts partition columns last on read, so restore the original column order.
    return stored.select(rows.columns) if partition_by else stored
