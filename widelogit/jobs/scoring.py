"""Batch scoring jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import REGULARIZATION
from widelogit.functions.logistic import sigmoid
from widelogit.operators.models import get_model_weights
from widelogit.operators.samples import labelled
from widelogit.operators.scoring import margins, predict
from widelogit.sources.libsvm import load_lines
from widelogit.sources.tables import write_table
from widelogit.training.optimum import Penalty, minimize

# Per-entry regularization alone lets rare features overfit; the per-weight penalty targets
# those features.
GENERALIZING_PENALTY = Penalty(l2=10.0, l2_per_entry=REGULARIZATION)


def scoring_job(
    lines: DataFrame, models: DataFrame, model_name: str, output_dir: str
) -> DataFrame:
    """Score the LIBSVM text in the ``line`` column with a stored model, preserving other columns.

    Writes results to ``predictions`` and invalid lines to ``rejects``, overwriting previous output.
    """
    samples, rejects = load_lines(lines)
    write_table(rejects.drop("sample_id"), f"{output_dir}/rejects")
    predictions = predict(samples, get_model_weights(models, model_name)).drop(
        "sample_id"
    )
    return write_table(predictions, f"{output_dir}/predictions")


def fit_and_predict(
    train_samples: DataFrame,
    test_samples: DataFrame,
    model_path: str,
    penalty: Penalty = GENERALIZING_PENALTY,
    tolerance: float = 0.05,
) -> DataFrame:
    """Fit and save a model, then return the predicted ``probability`` for each test sample."""
    fit = minimize(labelled(train_samples), penalty, tolerance)
    scored = margins(
        test_samples.select("sample_id", "features"),
        write_table(fit.weights, model_path),
    )
    # Round so identical samples get identical probabilities regardless of summation order.
    return scored.select(
        "sample_id", sigmoid(F.round("margin", 10)).alias("probability")
    )
