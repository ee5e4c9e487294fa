"""Tests that step size probing reads the model once and applies the same update as regular training."""

import math

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from widelogit.plans.layout import create_local_table
from widelogit.schemas import FEATURES_TYPE
from widelogit.training.descent import GradientDescent, LearnerConfig
from widelogit.training.matrix import SampleMatrix

EDGE_CASE_SAMPLES = [
    (1, 1, [(7, 2.0), (7, 2.0), (8, 0.0), (-(2**40), -1.5)]),
    (2, 0, [None, (None, 1.0), (7, None), (8, math.nan), (9, math.inf), (10, 3.0)]),
    (3, 1, None),
    (4, 0, []),
    (5, 1, [(7, 300.0), (11, 1.0)]),
    (5, 1, [(7, 300.0), (11, 1.0)]),
    (5, 0, [(12, 50.0)]),
    (None, 1, [(7, 4.0), (13, 1.0)]),
]


@pytest.fixture
def odd_samples(spark):
    return create_local_table(
        spark,
        EDGE_CASE_SAMPLES,
        f"sample_id bigint, label int, features {FEATURES_TYPE}",
    )


def test_advance_matches_update_on_edge_case_samples(odd_samples):
    learners = [LearnerConfig(0.1), LearnerConfig(0.01, reg=0.5, label="1 - label")]
    with SampleMatrix(odd_samples) as matrix:
        reference = GradientDescent(matrix, learners, init=0.002)
        reference.update()
        expected_features = collect_rows(matrix.features)
    with SampleMatrix(odd_samples) as matrix:
        optimizer = GradientDescent(matrix, learners, init=0.002)
        optimizer.advance(1)
        assert_rows_equal(
            optimizer.state, collect_rows(reference.state), tolerance=1e-14
        )
        # The feature table must survive later checkpoint rotation so the next optimizer can reuse it.
        optimizer.advance(3)
        assert_rows_equal(matrix.features, expected_features)
        next_optimizer = GradientDescent(matrix, learners, init=0.002)
        next_optimizer.advance(1)
        assert_rows_equal(
            next_optimizer.state, collect_rows(reference.state), tolerance=1e-14
        )
