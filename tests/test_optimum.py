"""Tests for convergence to the optimum, generalization and eigenvalue-based safe step sizes."""

import os

import numpy as np
import pytest
from tests.comparing import assert_rows_equal
from tests.frames import make_samples_df
from widelogit.sources.tables import read_table
from widelogit.training.spectrum import estimate_safe_step_size


@pytest.fixture(params=["odd", "smallest"])
def small_tables(request, odd_dir):
    smallest_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return odd_dir if request.param == "odd" else smallest_dir


@pytest.mark.parametrize(
    "values",
    [
        pytest.param(
            np.array([[3.0, -3.0], [1.0, 1.0]]), id="top direction of mixed sign"
        ),
        pytest.param(np.array([[2.0]]), id="one feature"),
        pytest.param(
            np.random.default_rng(0).normal(size=(60, 25)), id="no dominant direction"
        ),
    ],
)
def test_top_eigenvalue_matches_numpy_on_edge_cases(spark, values):
    samples = make_samples_df(
        spark, [(1, list(enumerate(row))) for row in values.tolist()]
    )
    top_eigenvalue = estimate_safe_step_size(samples).first().top_eigenvalue
    assert top_eigenvalue == pytest.approx(np.linalg.norm(values, 2) ** 2, rel=1e-3)


def test_step_size_is_null_without_feature_entries(spark):
    assert_rows_equal(
        estimate_safe_step_size(make_samples_df(spark, [(1, [])])), [(0.0, 0, None)]
    )
