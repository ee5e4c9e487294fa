"""Tests that exact profiles count edge-case rows correctly and keep shuffle volume low."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.frames import get_executed_plan_nodes, get_shuffle_write_bytes
from widelogit.operators.profiles import dataset_profile, feature_statistics
from widelogit.plans.layout import create_local_table
from widelogit.queries import profiles
from widelogit.queries.inputs import read_training_samples
from widelogit.schemas import FEATURES_TYPE
from widelogit.sources.libsvm import classify_lines


def profile_lines(spark, lines):
    df = create_local_table(spark, lines, "file_name string, line string")
    return dataset_profile(classify_lines(df))


def make_multi_source_samples(spark):
    entry_expr = (
        "struct(bigint(pmod(hash(id, i), 2000)) AS feature_id, sqrt(id + i) AS value)"
    )
    return spark.range(0, 4000, 1, 4).selectExpr(
        "id AS sample_id",
        "id % 97 AS source_id",
        "int(id % 2) AS label",
        f"transform(sequence(0, id % 40), i -> {entry_expr}) AS features",
    )


def measure_shuffle_bytes(df):
    bytes_before = get_shuffle_write_bytes(df.sparkSession)
    df.collect()
    return get_shuffle_write_bytes(df.sparkSession) - bytes_before


def test_profile_handles_edge_case_lines(spark):
    # The malformed lines are synthetic test data.
    lines = [
        *[("a", "1 3:1 3:0 +03:2 1:1")] * 2,
        ("a", "-1 2:1"),
        ("a", "2 99:1"),
        ("A", "0"),
        ("*", "1 0:1 -4:1"),
        (None, "0 3:1 5000000000:1"),
        (None, None),
        ("broken", "1 77:nan"),
        ("broken", ""),
    ]
    expected = [
        (False, "a", 4, 3, 2, 9, 3, 4, 3),
        (False, "A", 1, 1, 0, 0, 0, 0, None),
        (False, "*", 1, 1, 1, 2, 2, 2, 0),
        (False, None, 2, 1, 0, 2, 2, 2, 5_000_000_000),
        (False, "broken", 2, 0, 0, 0, 0, None, None),
        (True, "*", 10, 6, 3, 13, 6, 4, 5_000_000_000),
    ]
    assert_rows_equal(profile_lines(spark, lines), expected)


def test_profile_returns_zero_totals_for_empty_input(spark):
    assert_rows_equal(
        profile_lines(spark, []), [(True, "*", 0, 0, 0, 0, 0, None, None)]
    )


def test_entries_with_null_id_count_only_toward_line_length(spark):
    rows = [("a", 1, [None, (None, 1.0), (4, None)]), ("a", None, [(6, 1.0)])]
    classified = create_local_table(
        spark, rows, f"file_name string, label int, features {FEATURES_TYPE}"
    )
    counts = 2, 1, 1, 2, 2, 3, 7
    assert_rows_equal(
        dataset_profile(classified), [(False, "a", *counts), (True, "*", *counts)]
    )


def test_profile_limits_shuffle_overhead_and_scans_input_once(spark):
    tokens_expr = (
        "transform(sequence(0, id % 40), i -> concat(pmod(hash(id, i), 3000), ':1'))"
    )
    lines = spark.range(0, 8000, 1, 4).selectExpr(
        "string(id div 200) AS file_name",
        f"concat_ws(' ', id % 2, {tokens_expr}) AS line",
    )
    classified = classify_lines(lines)
    distinct_keys = classified.select(
        "file_name", F.explode("features.feature_id")
    ).distinct()
    profile = dataset_profile(classified)
    assert measure_shuffle_bytes(profile) < 1.6 * measure_shuffle_bytes(
        distinct_keys.groupBy().count()
    )
    nodes = get_executed_plan_nodes(profile)
    assert not any(node.startswith("ReusedExchange") for node in nodes)
    assert sum(node.startswith("Range") for node in nodes) == 1


def test_duplicate_detection_does_not_rebuild_id_array_per_entry(spark):
    nodes = get_executed_plan_nodes(
        feature_statistics(make_multi_source_samples(spark))
    )
    assert not any(".feature_id[" in node for node in nodes)


@pytest.mark.parametrize("rescan", [False, True])
def test_feature_statistics_handles_edge_case_samples(spark, rescan):
    rows = [
        *[(1, 10, 1, [(7, 2.0), (8, 0.0), (7, -2.0), (7, math.nan)])] * 2,
        (2, 11, 0, [(7, 2.0), (-(2**40), 3.0)]),
        (3, 12, 1, [None, (None, 1.0), (7, None), (8, -math.inf), (6, math.nan)]),
        (None, None, 1, [(7, 2.0), (9, -4.0)]),
        (4, 10, None, [(5, 1.0)]),
        (5, 13, 1, None),
        (6, 14, 0, []),
    ]
    schema = f"sample_id bigint, source_id bigint, label int, features {FEATURES_TYPE}"
    expected = [
        (7, 6, 4, 3, 2, -2.0, 2.0, 2.0),
        (8, 2, 2, 2, 1, 0.0, 0.0, 0.0),
        (-(2**40), 1, 1, 0, 1, 3.0, 3.0, 3.0),
        (9, 1, 1, 1, 0, -4.0, -4.0, 4.0),
        (5, 1, 1, 0, 1, 1.0, 1.0, 1.0),
    ]
    assert_rows_equal(
        feature_statistics(create_local_table(spark, rows, schema), rescan=rescan),
        expected,
    )
    assert_rows_equal(
        feature_statistics(create_local_table(spark, [], schema), rescan=rescan), []
    )


def test_feature_statistics_on_many_files_shuffles_less_than_single_pass(
    spark, tmp_path
):
    make_multi_source_samples(spark).write.parquet(f"{tmp_path}/train_samples.parquet")
    stats = profiles.feature_statistics(spark, str(tmp_path))
    single_pass_stats = feature_statistics(
        read_training_samples(spark, str(tmp_path), "source_id")
    )
    assert measure_shuffle_bytes(stats) < 0.7 * measure_shuffle_bytes(single_pass_stats)
    assert stats.dtypes == single_pass_stats.dtypes
    assert_rows_equal(stats, collect_rows(single_pass_stats))


def test_feature_statistics_scans_single_small_file_once(spark, odd_dir):
    nodes = get_executed_plan_nodes(profiles.feature_statistics(spark, odd_dir))
    assert sum("FileScan" in node for node in nodes) == 1
