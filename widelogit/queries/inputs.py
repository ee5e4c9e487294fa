"""Shared readers for query inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from widelogit.operators.models import ModelSet, get_model_weights
from widelogit.operators.samples import deduplicate_feed, labelled, with_event_day
from widelogit.plans.layout import repartition_small_scan
from widelogit.sources.tables import read_table

LIVE_MODEL = "live"
CANDIDATE_MODEL = "candidate"


def read_live_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite weights of the live (production) model."""
    return get_model_weights(read_table(spark, data_dir, "model_weights"), LIVE_MODEL)


def read_stored_models(spark: SparkSession, data_dir: str) -> ModelSet:
    """Read all stored models."""
    return ModelSet(read_table(spark, data_dir, "model_weights"))


def read_training_samples(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the labelled training samples, including any ``extra_cols``."""
    samples = labelled(read_table(spark, data_dir, "train_samples"))
    return samples.select("sample_id", "label", "features", *extra_cols)


def holdout_samples(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the labelled holdout samples, including any ``extra_cols``."""
    samples = labelled(read_table(spark, data_dir, "holdout_samples"))
    return samples.select("sample_id", "label", "features", *extra_cols)


def read_daily_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the labelled, timestamped feed samples, adding ``event_day``."""
    feed = with_event_day(labelled(read_table(spark, data_dir, "sample_feed")))
    return deduplicate_feed(feed.select("sample_id", "label", "features", "event_day"))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sample lines, repartitioning if needed for parallel parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "sample_lines"), "line_id"
    )


def training_step_size(spark: SparkSession, data_dir: str) -> float:
    """Return the step size for the training table; see ``step_size_for``."""
    return step_size_for(read_table(spark, data_dir, "train_samples"))


def step_size_for(samples: DataFrame) -> float:
    """Return 1 / row count. Gradients are sums, so the step size must shrink as the data grows."""
    return 1 / max(samples.count(), 1)
