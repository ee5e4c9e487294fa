"""Training jobs that read stored samples and write a model and its loss curve."""

import logging

from pyspark.sql import DataFrame, SparkSession

from widelogit.operators.samples import labelled, filter_unlabelled
from widelogit.sources.libsvm import read_libsvm
from widelogit.sources.loss_file import write_loss_curve
from widelogit.sources.tables import write_table
from widelogit.training.fitting import FitResult, train

logger = logging.getLogger(__name__)


def training_job(
    spark: SparkSession,
    data_path: str,
    num_features: int,
    iterations: int,
    step_size: float,
    loss_path: str,
    *,
    strict: bool = False,
    model_path: str | None = None,
    rejects_path: str | None = None,
) -> FitResult:
    """Train on a LIBSVM file, directory or glob pattern and write the per-iteration loss.

    ``num_features`` is the declared feature count and is only logged; features are inferred from
    the data. Invalid lines are skipped, counted in a warning and written to ``rejects_path`` if
    set. With ``strict``, any invalid line fails the job before training starts.
    """
    samples, rejects = read_libsvm(spark, data_path, strict=strict)
    if rejects_path:
        write_table(rejects.drop("sample_id"), rejects_path)
    if rejected_count := rejects.count():
        logger.warning("left out %d invalid lines of %s", rejected_count, data_path)
    logger.info("training on %s, declared to have %d features", data_path, num_features)

    fit = train(samples, iterations, step_size)
    write_loss_curve(fit.curve, loss_path)
    return (
        FitResult(write_table(fit.weights, model_path), fit.curve)
        if model_path
        else fit
    )


def table_training_job(
    samples: DataFrame, iterations: int, step_size: float, output_dir: str
) -> FitResult:
    """Train on typed samples and write ``model``, ``loss.txt`` and the ``unlabelled`` samples."""
    write_table(filter_unlabelled(samples), f"{output_dir}/unlabelled")
    fit = train(labelled(samples), iterations, step_size)
    write_loss_curve(fit.curve, f"{output_dir}/loss.txt")
    return FitResult(write_table(fit.weights, f"{output_dir}/model"), fit.curve)
