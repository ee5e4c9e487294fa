"""Tests that the single-step operators are mutually consistent and mathematically correct."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import widelogit as wl
from tests import plain
from tests.comparing import assert_rows_equal, collect_rows
from tests.frames import make_samples_df, make_weights_df
from widelogit.operators.attribution import feature_ablation
from widelogit.operators.models import PANEL_WIDTH, ModelSet
from widelogit.plans.layout import create_local_table
from widelogit.queries.inputs import read_live_weights, read_training_samples
from widelogit.schemas import TABLE_SCHEMAS


def test_strict_normalization_rejects_non_binary_labels(spark):
    samples = make_samples_df(spark, [(1, []), (-1, []), (2, [])])
    assert_rows_equal(
        wl.normalize_labels(samples, strict=False).select("label"), [(1,), (0,), (2,)]
    )
    with pytest.raises(PySparkException, match="label 2 is not binary"):
        wl.normalize_labels(samples).collect()


def test_explode_and_pack_round_trip(spark):
    samples = make_samples_df(
        spark, [(1, [(2, 0.0), (2, 1.0), (2, 1.0)]), (0, [(2**40, -1.0)])]
    )
    packed = wl.pack_vectors(wl.explode_features(samples), "sample_id", "label")
    assert_rows_equal(packed, collect_rows(samples))


def test_extreme_and_empty_samples_score_without_error(spark):
    samples = make_samples_df(
        spark, [(1, [(0, -1e6)]), (1, [(0, 1e6)]), (0, []), (0, [(9, 1.0)])]
    )
    scored = wl.sample_loss(wl.score(samples, make_weights_df(spark, {0: 1.0})))
    zero_margin_scores = 0.5, -0.5, math.log(2)
    assert_rows_equal(
        scored.select("sample_id", "probability", "residual", "loss"),
        [
            (0, 0.0, 1.0, -math.log(1e-15)),
            (1, 1.0, 0.0, 0.0),
            (2, *zero_margin_scores),
            (3, *zero_margin_scores),
        ],
    )


def test_gd_step_matches_composed_operators(spark, odd_dir):
    samples = read_training_samples(spark, odd_dir)
    weights = read_live_weights(spark, odd_dir)
    updates = wl.feature_updates(wl.entry_gradients(samples, weights), 0.01)
    step = wl.gd_step(samples, weights, 0.01)
    assert_rows_equal(
        step.weights, collect_rows(wl.apply_updates(weights, updates).drop("updates"))
    )
    assert step.loss == pytest.approx(
        wl.total_loss(wl.score(samples, weights)).first().loss
    )


def test_updates_match_negative_finite_difference_gradient(spark, odd_dir):
    dense = plain.Dense.of(plain.read_rows(odd_dir, "train_samples"))
    weights = read_live_weights(spark, odd_dir)
    weight_vector = dense.vector(dict(weights.collect()))
    negative_gradient = [
        (
            dense.objective(weight_vector - delta)
            - dense.objective(weight_vector + delta)
        )
        / 2e-5
        for delta in 1e-5 * np.eye(len(weight_vector))
    ]
    updates = wl.feature_updates(
        wl.entry_gradients(read_training_samples(spark, odd_dir), weights), 1.0
    )
    assert_rows_equal(updates.drop("entries"), zip(dense.ids, negative_gradient), 1e-6)


def test_duplicating_samples_doubles_loss_and_update(spark, odd_dir):
    samples = read_training_samples(spark, odd_dir)
    weights = read_live_weights(spark, odd_dir)
    duplicated = samples.union(
        samples.withColumn("sample_id", F.col("sample_id") + 1000)
    )
    original_step = wl.gd_step(samples, weights, 0.02)
    duplicated_step = wl.gd_step(duplicated, weights, 0.01)
    assert duplicated_step.loss == pytest.approx(2 * original_step.loss)
    assert_rows_equal(duplicated_step.weights, collect_rows(original_step.weights))


@pytest.mark.parametrize("count", [0, PANEL_WIDTH + 2])
def test_model_set_scores_any_number_of_models(spark, count):
    weight_rows = [(f"it's `{i}`", 4, float(i)) for i in range(count)]
    models = ModelSet(
        create_local_table(spark, weight_rows, TABLE_SCHEMAS["model_weights"])
    )
    scored = models.margins(make_samples_df(spark, [(1, [(4, 2.0)])]))
    assert_rows_equal(
        scored, [(0, 1, name, 2 * weight) for name, _, weight in weight_rows]
    )


def test_ablating_dominant_feature_preserves_other_terms(spark):
    samples = make_samples_df(spark, [(1, [(0, 1e17), (1, 2.0)])])
    ablated = feature_ablation(samples, make_weights_df(spark, {0: 1.0, 1: 1.0}))
    assert_rows_equal(
        ablated, [(0, 1, 0.0, math.log1p(math.exp(-2))), (1, 1, 0.0, 0.0)]
    )
