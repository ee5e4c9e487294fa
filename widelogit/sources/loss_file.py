"""Read and write the loss file: one loss per line in iteration order, without a header."""

from pyspark.sql import DataFrame, SparkSession

from widelogit.plans.layout import create_local_table
from widelogit.storage import files

# Losses are written with twelve significant digits.
LOSS_FORMAT = ".12g"


def write_loss_curve(curve: DataFrame, path: str) -> None:
    """Write a loss curve (one row per iteration) to a single file, overwriting it if it exists."""
    points = sorted(curve.select("iteration", "loss").collect())
    text = "".join(f"{loss:{LOSS_FORMAT}}\n" for _, loss in points)
    files.write_text(curve.sparkSession, path, text)


def read_loss_curve(spark: SparkSession, path: str) -> DataFrame:
    """Read a loss file as ``(iteration, loss)`` rows."""
    losses = map(float, files.read_text(spark, path).split())
    return create_local_table(spark, enumerate(losses), "iteration int, loss double")
