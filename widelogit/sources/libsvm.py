"""Read, validate and write samples in LIBSVM text format."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.functions import libsvm
from widelogit.functions.values import filter_valid_features
from widelogit.storage import files
from widelogit.storage.scratch import new_scratch_folder

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Values of the ``kind`` column, which routes a line to the sample table or to quarantine.
KIND_SAMPLE = "sample"
KIND_REJECT = "reject"


class InvalidLineError(ValueError):
    """Raised in strict mode when the input contains a line that cannot be used for training."""


class ParsedDataset(NamedTuple):
    """Typed samples parsed from a text dataset, and the rejected lines with their reasons."""

    samples: DataFrame
    rejects: DataFrame


def read_libsvm(
    spark: SparkSession,
    path: str | list[str],
    dest: str | None = None,
    *,
    strict: bool = False,
) -> ParsedDataset:
    """Load LIBSVM text from a file, folder or glob pattern; see ``load_lines`` for the options."""
    return load_lines(read_lines(spark, path), dest, strict=strict)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every line under the path as ``(file_name, line)``, decompressing files as needed."""
    file_name = F.col("_metadata.file_path").alias("file_name")
    lines = spark.read.text(path).select(file_name, F.col("value").alias("line"))
    # Gzip is not splittable, so rebalance to parallelize parsing if cores would otherwise be idle.
    gzip_files = [name for name in lines.inputFiles() if name.endswith(".gz")]
    needs_rebalance = 0 < len(gzip_files) < spark.sparkContext.defaultParallelism
    return lines.hint("rebalance") if needs_rebalance else lines


def load_lines(
    lines: DataFrame, dest: str | None = None, *, strict: bool = False
) -> ParsedDataset:
    """Parse lines in one pass into ``<dest>/kind=sample`` and ``<dest>/kind=reject``.

    A previous load in ``dest`` is overwritten; without ``dest`` the tables go to scratch space.
    If ``sample_id`` is missing, it is generated and the write makes it stable. With ``strict``,
    an invalid line raises ``InvalidLineError`` before anything is written.
    """
    spark = lines.sparkSession
    dest = dest or new_scratch_folder(spark, "samples").path
    files.check_safe_to_overwrite(spark, dest)
    if strict:
        fail_on_rejects(get_invalid_lines(lines))
    if "sample_id" not in lines.columns:
        lines = lines.withColumn("sample_id", F.monotonically_increasing_id())
    classified = classify_lines(lines)
    writer = classified.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("kind").parquet(dest)

    stored = spark.read.schema(classified.schema).parquet(dest)
    samples = stored.filter(F.col("kind") == KIND_SAMPLE).drop(
        "kind", "line", "reason", "token_no"
    )
    rejects = stored.filter(F.col("kind") == KIND_REJECT).drop(
        "kind", "label", "features"
    )
    return ParsedDataset(samples, rejects)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse or reject every ``line``, in a batch or a stream, keeping the other columns.

    A valid line gets ``label`` and ``features`` in place of its text. An invalid one keeps its
    text and gets ``reason`` and ``token_no``. ``kind`` distinguishes the two.
    """
    line, is_valid = F.col("line"), F.isnull("reason")
    return lines.withColumn("reason", libsvm.rejection_reason(line)).withColumns(
        {
            "token_no": libsvm.rejected_token_no(line, F.col("reason")),
            "label": F.when(is_valid, libsvm.parse_label(line)),
            "features": F.when(is_valid, libsvm.parse_features(line)),
            "line": F.when(~is_valid, line),
            "kind": F.when(is_valid, KIND_SAMPLE).otherwise(KIND_REJECT),
        }
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be used for training, with ``reason`` and ``token_no``."""
    line = F.col("line")
    return (
        lines.withColumn("reason", libsvm.rejection_reason(line))
        .filter(F.isnotnull("reason"))
        .withColumn("token_no", libsvm.rejected_token_no(line, F.col("reason")))
    )


def fail_on_rejects(rejects: DataFrame) -> None:
    """Raise ``InvalidLineError`` with an example line if there are any rejects."""
    reject = rejects.first()
    if reject is not None:
        location = f" in {reject.file_name}" if "file_name" in rejects.columns else ""
        raise InvalidLineError(
            f"invalid line{location} ({reject.reason}): {reject.line!r}"
        )


def format_lines(samples: DataFrame) -> DataFrame:
    """Replace ``features`` with the sample's LIBSVM ``line`` and its number of ``entries``."""
    features = F.col("features")
    line = libsvm.format_line(F.col("label"), features)
    cleaned = samples.withColumn("features", filter_valid_features())
    return cleaned.withColumns({"entries": F.size(features), "line": line}).drop(
        "features"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as a folder of text files, overwriting any previous output."""
    files.check_safe_to_overwrite(lines.sparkSession, path)
    # Text readers strip a byte order mark (BOM) at the start of a file, so add a second one if the
    # first line starts with a BOM. The low 33 bits of the id are the row index within a task, but
    # only if evaluated in that task; explode() keeps Spark from folding it into a local relation.
    df = lines.select(F.explode(F.array("line")).alias("line"))
    line = F.col("line")
    is_first_line = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    bom = F.when(is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    writer = df.select(F.concat_ws("", bom, line)).write.option("maxRecordsPerFile", 0)
    writer.mode("overwrite").text(path)


def write_libsvm(samples: DataFrame, path: str) -> None:
    """Write labelled samples as LIBSVM text that round-trips to exactly the same values."""
    write_lines(format_lines(samples), path)
