"""Queries that load, validate, export, score and train on LIBSVM text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.jobs import scoring, training
from widelogit.plans.layout import repartition_small_scan
from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import (
    LIVE_MODEL,
    step_size_for,
    read_text_lines,
    read_training_samples,
)
from widelogit.sources import libsvm
from widelogit.sources.tables import read_table, write_table
from widelogit.storage.scratch import new_output_path, new_scratch_folder


def read_libsvm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load LIBSVM text files into a typed table and quarantine invalid lines."""
    output_dir = output or new_output_path(spark, "read_libsvm")
    loaded = libsvm.read_libsvm(spark, _write_text_files(spark, data_dir), output_dir)
    return loaded.samples.select(
        "label",
        F.col("features.feature_id").alias("feature_ids"),
        F.col("features.value").alias("feature_values"),
    )


READ_LIBSVM_SQL = f"""
WITH {sql.TEXT_SAMPLES}
SELECT y AS label, [e.feature_id FOR e IN features] AS feature_ids,
    [e.value FOR e IN features] AS feature_values
FROM samples
"""


def validate_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid lines with their source location and rejection reason.

    If ``strict`` is set, any invalid line raises ``InvalidLineError``.
    """
    invalid_lines = libsvm.get_invalid_lines(
        read_table(spark, data_dir, "sample_lines")
    )
    quarantine = write_table(
        invalid_lines.select(
            "line_id", "file_name", "line_no", "reason", "token_no", "line"
        ),
        output or new_output_path(spark, "validate_lines"),
    )
    if strict:
        libsvm.fail_on_rejects(quarantine)
    return quarantine


VALIDATE_LINES_SQL = f"""
WITH {sql.TEXT_SAMPLES}
SELECT line_id, file_name, line_no, reason,
    CASE reason WHEN 'blank' THEN NULL WHEN 'bad_entry' THEN bad_entry + 1 ELSE 1 END AS token_no,
    line
FROM checked WHERE reason IS NOT NULL
"""


def export_libsvm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the labelled training samples as LIBSVM files and return the formatted lines."""
    lines = libsvm.format_lines(
        repartition_small_scan(read_training_samples(spark, data_dir), "sample_id")
    )
    libsvm.write_lines(lines, output or new_output_path(spark, "export_libsvm"))
    return lines


def scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the live model's prediction for every valid line of the sample text."""
    return scoring.scoring_job(
        read_text_lines(spark, data_dir).select("line_id", "line"),
        read_table(spark, data_dir, "model_weights"),
        LIVE_MODEL,
        output or new_output_path(spark, "scoring_job"),
    )


SCORING_JOB_SQL = f"""
WITH {sql.TEXT_SAMPLES}, {sql.SCORED_BY_LIVE}
SELECT sample_id AS line_id, y AS label, z AS margin, p AS probability, (z >= 0)::INT AS prediction
FROM scored
"""


def training_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train for ten iterations on LIBSVM text files and write the loss file."""
    output = output or new_output_path(spark, "training_job")
    fit_result = training.training_job(
        spark,
        _write_text_files(spark, data_dir),
        num_features=0,
        iterations=10,
        step_size=min(2e-6, step_size_for(read_table(spark, data_dir, "sample_lines"))),
        loss_path=f"{output}/loss.txt",
        rejects_path=f"{output}/rejects",
    )
    return fit_result.curve


TRAINING_JOB_SQL = f"""
WITH {sql.TEXT_SAMPLES}, {sql.single_run_cte("least(2e-6, 1 / (SELECT count(*) FROM sample_lines))")},
{sql.gradient_descent_ctes(9)}
{sql.LOSS_CURVE}
"""


def _write_text_files(spark: SparkSession, data_dir: str) -> str:
    """Write the sample lines as text files in a scratch directory and return its path."""
    text_dir = new_scratch_folder(spark, "text").path
    libsvm.write_lines(read_text_lines(spark, data_dir), text_dir)
    return text_dir
