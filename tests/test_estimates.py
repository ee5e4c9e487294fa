"""Tests that approximate results stay within their stated error bounds."""

import math

import numpy as np
import pytest

from tests import plain
from tests.comparing import collect_rows, run_sql
from widelogit.operators import estimates
from widelogit.queries import profiles
from widelogit.queries import sql_parts as sql


def load_scored_samples(tables, table):
    statement = f"WITH {sql.samples(table)}, {sql.SCORED_BY_ALL} FROM scored"
    return run_sql(tables, statement).drop_columns("features").to_pandas()


def cells(tables):
    return run_sql(tables, f"WITH {sql.CELLS} FROM cells").to_pandas(
        integer_object_nulls=True
    )


def test_approx_vocabulary_sizes_within_error_bounds(spark, tables):
    entries_pdf = cells(tables)
    groups = {
        (False, source): rows for source, rows in entries_pdf.groupby("source_id")
    }
    groups[True, 0] = entries_pdf
    sizes = profiles.approx_vocabulary_sizes(spark, tables).collect()
    assert sorted((row.is_total, row.source_id) for row in sizes) == sorted(groups)
    for row in sizes:
        feature_ids = groups[row.is_total, row.source_id].feature_id
        assert row.entries == len(feature_ids)
        assert row.distinct_features == pytest.approx(
            feature_ids.nunique(), rel=0.05, abs=2
        )


def test_approx_hot_features_within_error_bounds(spark, tables, as_if_huge):
    assert_heavy_hitters(
        profiles.approx_hot_features(spark, tables),
        cells(tables).feature_id.value_counts(),
    )


def test_hot_features_when_cardinality_exceeds_sketch_capacity(spark):
    feature_expr = "if(id % 2 = 0, -id, bigint(sqrt(id % 150000)))"
    entries_df = spark.range(600_000).selectExpr(
        f"{feature_expr} AS feature_id", "1d AS value"
    )
    assert_heavy_hitters(
        estimates.hot_features(entries_df, 0.002),
        entries_df.toPandas().feature_id.value_counts(),
    )


def test_hot_features_is_empty_without_valid_entries(spark):
    entries_df = spark.range(9).selectExpr("id AS feature_id", "double('nan') AS value")
    assert estimates.hot_features(entries_df, 0.002).isEmpty()


def assert_heavy_hitters(actual, exact_counts):
    actual, total = actual.collect(), exact_counts.sum()
    reported_ids = {row.feature_id for row in actual}
    assert (
        set() < set(exact_counts.index[exact_counts >= 0.002 * total]) <= reported_ids
    )
    assert reported_ids <= set(exact_counts.index[exact_counts >= 0.001 * total])
    for row in actual:
        assert row.total_entries == total
        assert abs(row.entries - exact_counts[row.feature_id]) <= 0.001 * total


def test_approx_margin_quantiles_within_error_bounds(spark, tables):
    groups = load_scored_samples(tables, "train_samples").groupby(["model_name", "y"]).z
    quantiles = profiles.approx_margin_quantiles(spark, tables).collect()
    assert len(quantiles) == 7 * groups.ngroups
    for row in quantiles:
        margins = groups.get_group((row.model_name, row.label)).sort_values().to_numpy()
        ranks = 1 + np.flatnonzero(
            np.isclose(margins, row.margin, rtol=1e-9, atol=1e-12)
        )
        assert row.samples == len(margins)
        assert (
            np.abs(ranks - row.percentile * row.samples / 100).min()
            <= 0.005 * row.samples + 1
        )


def test_approx_roc_auc_within_error_bounds(spark, tables):
    feed_pdf = load_scored_samples(tables, "sample_feed")
    groups = feed_pdf.groupby(["model_name", feed_pdf.event_time.dt.date])
    daily_aucs = profiles.approx_roc_auc(spark, tables).collect()
    assert len(daily_aucs) == groups.ngroups
    for row in daily_aucs:
        day_pdf = groups.get_group((row.model_name, row.event_day))
        assert (row.positives, row.negatives) == (
            day_pdf.y.sum(),
            (1 - day_pdf.y).sum(),
        )
        exact_auc = plain.pairwise_auc(
            day_pdf.z.round(6).to_numpy(), day_pdf.y.to_numpy()
        )
        assert row.auc == pytest.approx(exact_auc, abs=0.0025)


def test_roc_auc_handles_large_tied_and_single_class_groups(spark):
    margin_expr = "CASE id % 3 WHEN 0 THEN 1e9 * (hash(id) / 2e9 + label) WHEN 1 THEN 0 ELSE id END"
    scored_df = spark.range(300_000).selectExpr(
        "id % 3 AS day",
        "int(id % 2 = 0 OR id % 3 = 2) AS label",
        f"{margin_expr} AS margin",
    )
    wide_range_pdf = scored_df.where("day = 0").toPandas()
    exact_auc = (
        wide_range_pdf.margin.rank()[wide_range_pdf.label == 1].mean() - 25_000.5
    ) / 50_000
    assert sorted(collect_rows(estimates.roc_auc(scored_df, ["day"]))) == [
        (0, 50_000, 50_000, pytest.approx(exact_auc, abs=0.0025)),
        (1, 50_000, 50_000, 0.5),
        (2, 100_000, 0, None),
    ]


def test_sampled_loss_within_error_bounds(spark, tables):
    losses_by_model = (
        load_scored_samples(tables, "train_samples").groupby("model_name").loss
    )
    actual = profiles.sampled_loss_estimate(spark, tables).collect()
    assert len(actual) == losses_by_model.ngroups
    assert len({row.drawn for row in actual}) == 1
    for row in actual:
        exact_losses = losses_by_model.get_group(row.model_name)
        assert row.samples == len(exact_losses)
        assert abs(row.drawn - row.samples / 10) <= 1.5 * math.sqrt(row.samples) + 1
        assert abs(row.estimated_loss - exact_losses.sum()) <= 15 * math.sqrt(
            (exact_losses**2).sum()
        )
