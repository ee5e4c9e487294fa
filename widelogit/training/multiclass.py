"""One-vs-rest multiclass classification, using one binary model per class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import REGULARIZATION
from widelogit.operators.models import split_into_panels
from widelogit.operators.products import sample_sums
from widelogit.plans.layout import collect_bounded, union_all
from widelogit.training.descent import GradientDescent, LearnerConfig
from widelogit.training.fitting import TRAINING_COLUMNS
from widelogit.training.matrix import SampleMatrix

# Margins are compared at this precision so that summation order does not affect tie-breaking.
MARGIN_DECIMALS = 9


def fit_predict_one_vs_rest(
    samples: DataFrame, updates: int, step_size: float, reg: float = REGULARIZATION
) -> DataFrame:
    """Train on the labelled samples and predict the highest-scoring class for every sample.

    Returns ``sample_id``, ``predicted_label`` and its ``margin``; ties go to the smaller label.
    Classes are trained and scored together, up to ``PANEL_WIDTH`` per pass.
    """
    training_samples = samples.filter(F.isnotnull("label")).select(TRAINING_COLUMNS)
    label_rows = collect_bounded(training_samples.select("label").distinct(), "classes")
    classes = sorted(row.label for row in label_rows)
    if not classes:
        return samples.selectExpr(
            "sample_id", "int(NULL) predicted_label", "double(NULL) margin"
        )

    panel_predictions = []
    with SampleMatrix(training_samples) as matrix:
        for panel in split_into_panels(classes):
            learners = [
                LearnerConfig(step_size, reg, label=f"int(label = {label})")
                for label in panel
            ]
            optimizer = GradientDescent(matrix, learners)
            optimizer.advance(updates)
            panel_predictions.append(
                _predict_best_class(samples, optimizer.state, panel)
            )
    predictions = (
        union_all(panel_predictions)
        .groupBy("sample_id")
        .agg(F.max("best").alias("best"))
    )
    return predictions.select("sample_id", "best.predicted_label", "best.margin")


def _predict_best_class(
    samples: DataFrame, state: DataFrame, classes: Sequence[int]
) -> DataFrame:
    terms = {
        f"margin_{i}": F.col("value") * F.col(f"weight_{i}")
        for i in range(len(classes))
    }
    candidates = [
        F.struct(
            F.round(margin_column, MARGIN_DECIMALS).alias("strength"),
            F.lit(-label).cast("bigint").alias("precedence"),
            F.lit(label).alias("predicted_label"),
            F.col(margin_column).alias("margin"),
        )
        for label, margin_column in zip(classes, terms)
    ]
    scored = sample_sums(samples.select("sample_id", "features"), state, terms)
    return scored.select("sample_id", F.array_max(F.array(*candidates)).alias("best"))
