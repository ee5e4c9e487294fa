"""Column expressions for logistic regression probabilities, losses and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from widelogit.defaults import PROBABILITY_FLOOR


def sigmoid(margin: Column) -> Column:
    """Return the probability of class 1; extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-margin))


def cross_entropy(
    label: Column, probability: Column, floor: float = PROBABILITY_FLOOR
) -> Column:
    """Return the reported per-sample loss, clipping the true-class probability at ``floor``."""
    likelihood = F.when(label == 1, probability).otherwise(1.0 - probability)
    return 0.0 - F.log(F.greatest(likelihood, F.lit(floor)))


def margin_loss(margin: Column) -> Column:
    """Return the clipped cross-entropy loss for the ``label`` column at the given margin."""
    return cross_entropy(F.col("label"), sigmoid(margin))


def uncapped_loss(label: Column, margin: Column) -> Column:
    """Return the exact, convex logistic loss in a numerically stable form that cannot overflow."""
    neg_signed_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def predict_class(margin: Column) -> Column:
    """Return the predicted class: 1 if the probability is at least 0.5, otherwise 0."""
    return (margin >= 0).cast("int")
