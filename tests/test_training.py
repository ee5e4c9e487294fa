"""Test gradient descent and the training workflows against a dense reference implementation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import widelogit as wl
from tests import plain
from tests.comparing import assert_rows_equal
from tests.frames import simulate_executor_loss, make_samples_df
from widelogit.queries import training
from widelogit.queries.inputs import read_training_samples
from widelogit.training import multiclass
from widelogit.training.descent import GradientDescent, LearnerConfig, select_weights
from widelogit.training.matrix import SampleMatrix

TINY = "+1 1:1 3:2\n-1 1:1 2:0.5\n1 3:1 2:0 3:1\n0\n"
TINY_LOSSES = [2.770840628, 1.609888227, 1.435826258]
TINY_WEIGHTS = [(0, -0.173134481466), (1, -0.238016974595), (2, 1.212037427578)]


@pytest.fixture(scope="module")
def rows(odd_dir):
    return plain.read_rows(odd_dir, "train_samples")


def test_training_job_writes_expected_outputs(spark, tmp_path):
    data_file = tmp_path / "tiny.svm"
    loss_file = tmp_path / "loss"
    data_file.write_text(TINY + "broken\n")
    loss_file.write_text("an earlier run\n" * 9)
    paths = {
        "model_path": str(tmp_path / "model"),
        "rejects_path": str(tmp_path / "rejects"),
    }
    fit = wl.training_job(spark, str(data_file), 1, 3, 0.5, str(loss_file), **paths)

    assert_rows_equal(fit.curve, zip(range(3), [0.5, 0.475, 0.45125], TINY_LOSSES))
    assert_rows_equal(spark.read.parquet(paths["model_path"]), TINY_WEIGHTS)
    assert spark.read.parquet(paths["rejects_path"]).first().line == "broken"
    assert loss_file.read_text() == "".join(
        f"{row.loss:.12g}\n" for row in fit.curve.collect()
    )


def test_zero_iterations_writes_empty_loss_file(spark, tmp_path):
    (tmp_path / "tiny.svm").write_text(TINY)
    fit = wl.training_job(
        spark, str(tmp_path / "tiny.svm"), 3, 0, 0.5, str(tmp_path / "loss")
    )
    assert (tmp_path / "loss").read_text() == ""
    assert_rows_equal(fit.weights, [(feature_id, 0.001) for feature_id in range(3)])


@pytest.mark.parametrize(
    "samples", [[], [(1, []), (0, None)]], ids=["no samples", "no entries"]
)
def test_training_without_features_returns_empty_weights(spark, samples):
    fit = wl.train(make_samples_df(spark, samples), 2, 0.1)
    assert fit.weights.isEmpty()
    assert_rows_equal(fit.curve.select("loss"), [(len(samples) * math.log(2),)] * 2)


def test_non_binary_label_is_used_as_is_in_gradient_and_as_class_0_in_loss(spark):
    fit = wl.train(make_samples_df(spark, [(2, [(0, 1.0)])]), 2, 1.0, reg=0.0, init=0.0)
    assert_rows_equal(fit.weights, [(0, 1.5)])
    assert_rows_equal(
        fit.curve.select("loss"), [(math.log(2),), (math.log(1 + math.exp(1.5)),)]
    )


def test_training_recovers_from_executor_loss(spark, odd_dir, rows, as_if_huge):
    with SampleMatrix(read_training_samples(spark, odd_dir)) as matrix:
        optimizer = GradientDescent(matrix, [LearnerConfig(0.01)])
        optimizer.advance(2)
        simulate_executor_loss(spark)
        optimizer.advance(1)
    dense = plain.Dense.of(rows)
    assert_rows_equal(
        select_weights(optimizer.state),
        zip(dense.ids, dense.descend(4, 0.01)[-1].tolist()),
    )


def test_training_unpersists_cached_data(spark, odd_dir, as_if_huge):
    spark.catalog.clearCache()
    wl.train(read_training_samples(spark, odd_dir), 2, 0.01)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_table_job_writes_model_losses_and_unlabelled_samples(
    spark, odd_dir, rows, tmp_path
):
    training.train(spark, odd_dir, str(tmp_path))
    dense = plain.Dense.of(rows)
    weight_history = dense.descend(10, 1 / len(rows))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/model"),
        zip(dense.ids, weight_history[-1].tolist()),
    )
    assert np.loadtxt(tmp_path / "loss.txt") == pytest.approx(
        [dense.loss(w) for w in weight_history]
    )
    assert spark.read.parquet(f"{tmp_path}/unlabelled").count() == len(rows) - len(
        dense.labels
    )


def test_training_stops_at_first_converged_iteration(spark, odd_dir, rows, tmp_path):
    dense = plain.Dense.of(rows)
    weight_history = dense.descend(30, 1 / len(rows))
    losses = [dense.loss(weights) for weights in weight_history]
    converged_at = next(t for t in range(1, 30) if losses[t] >= 0.995 * losses[t - 1])
    curve = training.train_until_converged(spark, odd_dir, str(tmp_path))
    assert_rows_equal(
        curve, [(t, losses[t], t == converged_at) for t in range(converged_at + 1)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)),
        zip(dense.ids, weight_history[converged_at].tolist()),
    )


def test_one_vs_rest_selects_best_class_across_panels(spark, monkeypatch):
    monkeypatch.setattr("widelogit.operators.models.PANEL_WIDTH", 2)
    samples = make_samples_df(
        spark, [(label, [(label, 1.0)]) for label in (4, 5, 6)] + [(None, [])]
    )
    predictions = multiclass.fit_predict_one_vs_rest(samples, 1, 0.1)
    assert_rows_equal(predictions.drop("margin"), [(0, 4), (1, 5), (2, 6), (3, 4)])
    assert_rows_equal(
        multiclass.fit_predict_one_vs_rest(samples.filter(F.isnull("label")), 1, 0.1),
        [(3, None, None)],
    )
