"""Queries that validate and extract downloaded archives and train on their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.jobs import staging
from widelogit.plans.layout import repartition_small_scan
from widelogit.sources import archives
from widelogit.sources.libsvm import load_lines
from widelogit.sources.tables import read_table
from widelogit.sources.unpacking import GZIP, TAR_GZIP
from widelogit.storage.scratch import new_output_path, new_scratch_folder


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's status (unknown, missing, corrupt, superseded or current) and size."""
    audit = archives.audit_archives(
        _read_downloads(spark, data_dir), _read_catalog(spark, data_dir)
    )
    return audit.select("archive_id", "status", "files", "text_bytes")


def stage_gzip_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the gzip datasets and return their lines."""
    lines = _stage_datasets(
        spark, data_dir, [GZIP], output or new_output_path(spark, "stage_gzip_dataset")
    )
    return lines.select("dataset", "file_name", "line_no", "line")


def stage_tar_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the tar.gz datasets and return the lines of their archive members."""
    lines = _stage_datasets(
        spark,
        data_dir,
        [TAR_GZIP],
        output or new_output_path(spark, "stage_tar_dataset"),
    )
    return lines.drop("archive_id")


def stage_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage all datasets and parse valid lines into typed samples with their source location."""
    output_dir = output or new_output_path(spark, "stage_dataset")
    loaded = load_lines(
        _stage_datasets(spark, data_dir, [GZIP, TAR_GZIP], output_dir),
        f"{output_dir}/parsed",
    )
    return loaded.samples.select(
        "dataset",
        "file_name",
        "member_no",
        "line_no",
        "label",
        F.col("features.feature_id").alias("feature_ids"),
        F.col("features.value").alias("feature_values"),
    )


def stage_and_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage each dataset in the catalog, train for ten iterations and return the loss curves."""
    catalog = _read_catalog(spark, data_dir)
    return staging.stage_and_train(
        _write_archive_files(spark, data_dir, list(catalog)),
        catalog,
        output or new_output_path(spark, "stage_and_train"),
        iterations=10,
        step_size=F.least(F.lit(2e-6), 1 / F.col("samples")),
    )


def _stage_datasets(
    spark: SparkSession, data_dir: str, formats: list[str], output_dir: str
) -> DataFrame:
    catalog = _read_catalog(spark, data_dir)
    datasets = [
        name for name, archive_format in catalog.items() if archive_format in formats
    ]
    downloads = _write_archive_files(spark, data_dir, datasets)
    return staging.stage_datasets(downloads, catalog, datasets, output_dir)


def _write_archive_files(
    spark: SparkSession, data_dir: str, datasets: list[str]
) -> DataFrame:
    """Write the datasets' archives to a scratch directory and return a DataFrame of the files."""
    downloads = _read_downloads(spark, data_dir).filter(F.col("dataset").isin(datasets))
    return archives.write_archive_files(
        downloads, new_scratch_folder(spark, "downloads").path
    )


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "dataset_archives"), "archive_id"
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> archives.DatasetCatalog:
    return archives.read_catalog(read_table(spark, data_dir, "dataset_catalog"))
