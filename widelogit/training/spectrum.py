"""Use the top eigenvalue of X'X to estimate a step size that does not increase the objective."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import REGULARIZATION
from widelogit.functions.values import sum_or_zero
from widelogit.operators.products import filter_feature_rows
from widelogit.plans.layout import create_local_table
from widelogit.storage.scratch import RollingCheckpoints
from widelogit.training.matrix import SampleMatrix


def estimate_safe_step_size(
    samples: DataFrame, reg: float = REGULARIZATION
) -> DataFrame:
    """Return one row with ``top_eigenvalue``, ``max_entries`` and the derived ``step_size``.

    The objective's curvature is at most a quarter of the top eigenvalue of X'X plus ``reg`` times
    the maximum entry count of any feature. The inverse of that bound is a safe step size.
    """
    with SampleMatrix(samples.select("sample_id", "features")) as matrix:
        max_entries = matrix.features.agg(F.max("entries")).first()[0] or 0
        eigenvalue = top_eigenvalue(matrix)
    curvature = eigenvalue / 4 + reg * max_entries
    return create_local_table(
        matrix.spark,
        [(eigenvalue, max_entries, 1 / curvature if curvature else None)],
        "top_eigenvalue double, max_entries bigint, step_size double",
    )


def top_eigenvalue(
    matrix: SampleMatrix, tolerance: float = 1e-3, max_passes: int = 100
) -> float:
    """Estimate the largest eigenvalue of X'X with the Lanczos method, using one pass per iteration.

    X'X is never materialized, and the Lanczos vectors are stored as columns of the feature table.
    Iteration stops when the relative residual of the estimate is at most ``tolerance``.
    """
    squared_norms = matrix.feature_table({"squares": F.col("value") * F.col("value")})
    # Column norms tend to align with the top eigenvector; the jitter keeps the initial vector from
    # being orthogonal to it.
    initial_vector = F.sqrt("squares") * (1 + F.xxhash64("feature_id") / 2.0**63)
    norm = math.sqrt(
        squared_norms.agg(sum_or_zero(initial_vector * initial_vector)).first()[0]
    )
    if norm == 0:
        return 0.0
    state = squared_norms.withColumns(
        {"current": initial_vector / norm, "previous": F.lit(0.0)}
    ).drop("squares")

    current = F.col("current")
    previous = F.col("previous")
    gram_product = F.col("image")
    checkpoints = RollingCheckpoints()
    diagonal, off_diagonal, beta = [], [], 0.0
    for _ in range(max_passes):
        projected = matrix.margins(state, {"projection": current})
        aggregated = matrix.accumulate(
            state, projected, {"image": F.expr("projection * value")}
        )
        checkpointed = checkpoints.save(filter_feature_rows(aggregated))
        residual = gram_product - beta * previous
        alpha, residual_norm_sq = checkpointed.agg(
            F.sum(residual * current), F.sum(residual * residual)
        ).first()
        beta = math.sqrt(max(residual_norm_sq - alpha * alpha, 0.0))

        diagonal.append(alpha)
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.diag(diagonal) + np.diag(off_diagonal, -1)
        )
        if beta * abs(eigenvectors[-1, -1]) <= tolerance * abs(eigenvalues[-1]):
            return float(eigenvalues[-1])
        off_diagonal.append(beta)
        next_vector = (residual - alpha * current) / beta
        state = checkpointed.withColumns(
            {"current": next_vector, "previous": current}
        ).drop("image")
    raise RuntimeError(f"the top eigenvalue did not settle in {max_passes} passes")
