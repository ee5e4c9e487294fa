"""Fit the linear combination of stored models that minimizes the training objective.

A blend's margin is the same linear combination of the models' margins, and its penalty is a
quadratic form in the coefficients, so the feature vectors are scanned only twice. Newton's method
then runs on a table with one value per sample and model, and only Hessian-sized aggregates are
collected to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import REGULARIZATION
from widelogit.functions.logistic import sigmoid, uncapped_loss
from widelogit.operators.models import ModelSet
from widelogit.operators.products import sample_sums
from widelogit.operators.samples import explode_features
from widelogit.plans.layout import create_local_table
from widelogit.storage.scratch import ScratchTable, materialize
from widelogit.training.fitting import TRAINING_COLUMNS
from widelogit.training.optimum import (
    RESOLUTION,
    SUFFICIENT_DECREASE,
    NoConvergenceError,
)

# A model within this relative distance of a linear combination of the others is redundant.
INDEPENDENCE_TOLERANCE = 1e-9
# Gram matrix eigenvalues below this fraction of the largest one are just rounding error.
_GRAM_NOISE_FLOOR = 1e-14


class BlendResult(NamedTuple):
    """Each model's ``coefficient``, and each feature's blended ``weight`` and ``models`` count."""

    coefficients: DataFrame
    weights: DataFrame


def fit_blend(
    samples: DataFrame,
    models: ModelSet,
    reg: float = REGULARIZATION,
    tolerance: float = 1e-7,
) -> BlendResult:
    """Fit a blend whose objective is provably within ``tolerance`` of the optimal blend's.

    The objective is the loss on the labelled samples plus ``reg / 2`` times the squared weight of
    every entry. Models may differ arbitrarily in scale and may be duplicates. A model with no
    nonzero weight for any feature in the samples gets a coefficient of 0.
    """
    if reg <= 0:
        raise ValueError("without a penalty the loss need not have a minimum")
    panel = models.panel(models.names or [""])
    columns = list(panel.names)
    model_weights = materialize(panel.weights)
    samples = samples.select(TRAINING_COLUMNS)
    filled_weights = model_weights.fillna(0.0)

    entry_counts = (
        explode_features(samples)
        .groupBy("feature_id")
        .agg(F.count("*").alias("entries"))
    )
    scales = [F.zeroifnull(F.max(F.abs(column))).alias(column) for column in columns]
    active_weights = ScratchTable(
        filled_weights.join(entry_counts, "feature_id"), measures=scales
    )
    coefficients = np.zeros(len(columns))
    if any(active_weights.measured):
        basis = _compute_orthonormal_basis(
            active_weights.rows, columns, np.array(active_weights.measured)
        )
        axes = {
            f"axis{i}": _combine_linearly(columns, axis)
            for i, axis in enumerate(basis.T)
        }
        basis_weights = active_weights.rows.withColumns(axes).select(
            "feature_id", *axes
        )
        products = {axis: F.col("value") * F.col(axis) for axis in axes}
        margins = materialize(
            sample_sums(samples, basis_weights, products, panel.max_rows)
        )
        coefficients = basis @ _minimize_objective(margins, list(axes), reg, tolerance)

    model_count = (
        F.array_size(F.array_compact(F.array(*columns))).cast("bigint").alias("models")
    )
    weight = _combine_linearly(
        [f"coalesce({column}, 0d)" for column in columns], coefficients
    )
    coefficient_rows = zip(models.names, coefficients.tolist())
    return BlendResult(
        create_local_table(
            samples.sparkSession,
            coefficient_rows,
            "model_name string, coefficient double",
        ),
        model_weights.select("feature_id", model_count, weight.alias("weight")),
    )


def _compute_orthonormal_basis(
    weights: DataFrame, columns: Sequence[str], scales: np.ndarray
) -> np.ndarray:
    """Return a basis of blends, one per column, in which the penalty is a sum of squares.

    A Gram matrix squares the differences between similar models, losing half their significant
    digits. The first one is therefore used only for preconditioning; a second determines the basis.
    """

    def decompose_gram(basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        blends = F.array(*(_combine_linearly(columns, axis) for axis in basis.T)).alias(
            "blends"
        )
        gram = _sum_elementwise(
            weights.select("entries", blends),
            _compute_outer_product(F.col("blends"), F.col("entries")),
        )
        return np.linalg.eigh(gram.reshape(basis.shape[1], -1))

    scaled = np.eye(len(columns))[:, scales > 0] / scales[scales > 0]
    eigvals, eigvecs = decompose_gram(scaled)
    preconditioned = (
        scaled @ eigvecs / np.sqrt(np.maximum(eigvals, _GRAM_NOISE_FLOOR * eigvals[-1]))
    )
    eigvals, eigvecs = decompose_gram(preconditioned)
    is_independent = eigvals > INDEPENDENCE_TOLERANCE**2 / _GRAM_NOISE_FLOOR
    return (
        preconditioned @ eigvecs[:, is_independent] / np.sqrt(eigvals[is_independent])
    )


def _minimize_objective(
    margins: DataFrame, axes: Sequence[str], reg: float, tolerance: float
) -> np.ndarray:
    """Find the optimal coordinates along ``axes`` using the damped Newton method."""
    label = F.col("label")
    margin = F.col("margin")
    num_axes = len(axes)
    sample_columns = [
        F.array(*axes).alias("axes"),
        uncapped_loss(label, margin).alias("loss"),
        (sigmoid(margin) - label).alias("slope"),
        (sigmoid(margin) * sigmoid(-margin)).alias("bend"),
    ]
    gradient_terms = F.transform("axes", lambda x: F.col("slope") * x)
    terms = F.concat(
        F.array("loss"),
        gradient_terms,
        _compute_outer_product(F.col("axes"), F.col("bend")),
    )

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored_df = margins.withColumn("margin", _combine_linearly(axes, point)).select(
            sample_columns
        )
        (loss,), gradient, hessian = np.split(
            _sum_elementwise(scored_df, terms), [1, 1 + num_axes]
        )
        hessian = hessian.reshape(num_axes, num_axes) + reg * np.eye(num_axes)
        return loss + reg / 2 * point @ point, gradient + reg * point, hessian

    point, step_size = np.zeros(num_axes), 1.0
    objective, gradient, hessian = evaluate(point)
    # The penalty makes the objective strongly convex, so the gradient bounds the optimality gap.
    while not objective <= (1 + tolerance) * (
        objective - gradient @ gradient / (2 * reg)
    ):
        if step_size < RESOLUTION:
            raise NoConvergenceError(f"the blend is stuck at the objective {objective}")
        step = -step_size * np.linalg.solve(hessian, gradient)
        trial = evaluate(point + step)
        if trial[0] < objective + SUFFICIENT_DECREASE * gradient @ step:
            point, step_size, (objective, gradient, hessian) = point + step, 1.0, trial
        else:
            step_size /= 2
    return point


def _combine_linearly(columns: Sequence[str], factors: np.ndarray) -> Column:
    terms = (
        f"double('{factor!r}') * {name}"
        for factor, name in zip(factors.tolist(), columns)
    )
    return F.expr(" + ".join(["0d", *terms]))


def _compute_outer_product(vector: Column, factor: Column) -> Column:
    return F.flatten(
        F.transform(vector, lambda a: F.transform(vector, lambda b: factor * a * b))
    )


def _sum_elementwise(df: DataFrame, terms: Column) -> np.ndarray:
    """Return the element-wise sum of an array column across all rows."""
    sums = df.select(F.posexplode(terms)).groupBy("pos").sum("col").collect()
    return np.array([total for _, total in sorted(sums)])
