"""Tests that skew-safe joins and windows match Spark's built-ins and use the expected query plans."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.frames import get_executed_plan_nodes, make_samples_df
from widelogit.functions.parameters import runtime_parameter
from widelogit.plans.layout import create_local_table
from widelogit.plans.lookup import (
    BROADCAST_BUDGET_SETTING,
    frequency_cutoff,
    lookup_join,
    skew_join,
)
from widelogit.plans.windows import running_totals, top_k
from widelogit.queries import scoring
from widelogit.queries.inputs import read_training_samples
from widelogit.training.descent import GradientDescent, LearnerConfig
from widelogit.training.fitting import train
from widelogit.training.matrix import SampleMatrix, compute_matrix_size


@pytest.fixture
def skewed(spark):
    """Return rows with a skewed join key: a third have key 0, a sixth key 1 and a sixth a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 WHEN id % 6 > 2 THEN id % 997 END"
    return spark.range(30_000).selectExpr("id", f"{key_expr} AS feature_id")


@pytest.fixture
def even_keys(spark):
    return spark.range(0, 1000, 2).selectExpr("id AS feature_id", "id / 10 AS weight")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_over_broadcast_budget_matches_builtin_join(
    skewed, even_keys, as_if_huge, how
):
    assert_rows_equal(
        lookup_join(skewed, even_keys, how),
        collect_rows(skewed.join(even_keys, "feature_id", how)),
    )


def test_lookup_avoids_partition_skew_on_hot_and_null_keys(
    skewed, even_keys, as_if_huge
):
    joined = lookup_join(skewed.repartition(8, "id"), even_keys, "left")
    max_partition_rows = (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 30_000 / 8


def test_lookup_of_few_keys_does_not_shuffle_large_table(spark, even_keys, as_if_huge):
    spark.conf.set(BROADCAST_BUDGET_SETTING, "8000")
    batch = spark.range(1000).selectExpr("id % 5 AS feature_id")
    joined = lookup_join(batch, even_keys, "left")
    assert_rows_equal(joined, collect_rows(batch.join(even_keys, "feature_id", "left")))
    assert not [node for node in get_executed_plan_nodes(joined) if is_shuffle(node)]


def test_lookup_within_broadcast_budget_does_not_shuffle(skewed, even_keys):
    assert not [
        node
        for node in get_executed_plan_nodes(lookup_join(skewed, even_keys))
        if is_shuffle(node)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(skewed, even_keys, as_if_huge, how):
    right = even_keys.union(even_keys).withColumn(
        "feature_id", F.col("feature_id").cast("int")
    )
    joined = skew_join(skewed, right, "feature_id", how)
    assert_rows_equal(joined, collect_rows(skewed.join(right, "feature_id", how)))


def test_salted_join_avoids_partition_skew_on_hot_and_null_keys(
    skewed, even_keys, as_if_huge
):
    wide_table = even_keys.withColumn("payload", F.repeat(F.lit("x"), 1000))
    joined = skew_join(skewed, wide_table, "feature_id", "left")
    row_counts = joined.groupBy("feature_id", F.spark_partition_id()).count()
    partitions_per_key = dict(row_counts.groupBy("feature_id").count().collect())
    assert (
        min(partitions_per_key[0], partitions_per_key[1], partitions_per_key[None]) > 2
    )
    assert row_counts.agg(F.max("count")).first()[0] < 30_000 / 8


@pytest.mark.parametrize(
    "limit, cutoff", [(0, 128), (1, 16), (2, 16), (3, 8), (5, 2), (6, 1)]
)
def test_frequency_cutoff_keeps_key_count_within_limit(spark, limit, cutoff):
    counts = create_local_table(spark, zip([1, 2, 7, 8, 8, 100]), "n bigint")
    assert frequency_cutoff(counts, "n", limit) == cutoff


def test_running_totals_match_builtin_window_and_split_large_groups(skewed, as_if_huge):
    term = F.col("id") % 7
    totals = running_totals(skewed, ["feature_id"], [F.desc("id")], {"x": term})
    window = Window.partitionBy("feature_id")
    running_sum = F.sum(term).over(window.orderBy(F.desc("id")))
    assert_rows_equal(
        totals, collect_rows(skewed.select("*", running_sum, F.sum(term).over(window)))
    )

    rows_per_partition = totals.groupBy(F.spark_partition_id()).agg(
        F.count("running_x").alias("rows")
    )
    assert rows_per_partition.agg(F.max("rows")).first()[0] < 30_000 / 5


def test_top_k_limits_groups_before_shuffle(skewed):
    nodes = get_executed_plan_nodes(top_k(skewed, ["feature_id"], ["id"], 3))
    assert any(
        node.startswith("WindowGroupLimit") and "Partial" in node for node in nodes
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    scans = [
        n
        for n in get_executed_plan_nodes(scoring.margins(spark, data_dir))
        if "FileScan" in n
    ]
    assert len(scans) == 2
    assert not any("source_id" in scan for scan in scans)
    assert any("EqualTo(model_name,live)" in scan for scan in scans)


def test_matrix_size_counts_all_entries_without_reading_ids(spark, data_dir):
    edge_cases = [(1, None), (0, []), (1, [None, (None, 1.0), (2, None), (2, 0.0)])]
    assert_rows_equal(compute_matrix_size(make_samples_df(spark, edge_cases)), [(3, 4)])
    assert_rows_equal(compute_matrix_size(make_samples_df(spark, [])), [(0, 0)])

    plan = (
        compute_matrix_size(read_training_samples(spark, data_dir))
        ._jdf.queryExecution()
        .sparkPlan()
    )
    read_schema = plan.collectLeaves().head().requiredSchema().catalogString()
    assert read_schema == "struct<label:int,features:array<struct<value:double>>>"


def test_training_pass_shuffles_only_by_feature(spark, data_dir):
    nodes = get_training_pass_plan_nodes(spark, data_dir)
    assert [shuffle_key(node) for node in nodes if is_shuffle(node)] == [
        "feature_id"
    ] * 2
    assert not any("Python" in node or "Arrow" in node for node in nodes)


def test_large_model_pass_adds_shuffles_only_for_rare_features(
    spark, data_dir, as_if_huge
):
    keys = [
        shuffle_key(node)
        for node in get_training_pass_plan_nodes(spark, data_dir)
        if is_shuffle(node)
    ]
    assert sorted(keys) == ["feature_id"] * 3 + ["sample_id"]


def test_checkpointed_large_model_is_not_shuffled(spark, data_dir, as_if_huge):
    with SampleMatrix(read_training_samples(spark, data_dir)) as matrix:
        optimizer = GradientDescent(matrix, [LearnerConfig(0.01)])
        optimizer.update()
        scored = matrix.margins(optimizer.state, {"margin": F.col("weight_0")})
        nodes = get_executed_plan_nodes(
            matrix.accumulate(optimizer.state, scored, {"pull": F.col("margin")})
        )
    # Only partial sums are shuffled: rare-feature entries by sample, and the gradient by feature.
    assert sorted(map(shuffle_key, filter(is_shuffle, nodes))) == [
        "feature_id",
        "sample_id",
    ]


def test_iteration_runs_at_most_four_jobs_and_logs_loss(spark, data_dir, caplog):
    caplog.set_level("INFO", "widelogit")
    job_counts = []
    tracker = spark.sparkContext.statusTracker()
    for iterations in (2, 3):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"train {iterations}")
        train(read_training_samples(spark, data_dir), iterations, 1e-4)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(tracker.getJobIdsForGroup(f"train {iterations}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[1] - job_counts[0] <= 4
    assert [line[:17] for line in caplog.messages[2:]] == [
        f"iteration {t}: loss" for t in range(3)
    ]


def test_plan_size_is_constant_across_iterations(spark, odd_dir):
    plan_sizes = set()
    with SampleMatrix(read_training_samples(spark, odd_dir)) as matrix:
        optimizer = GradientDescent(matrix, [LearnerConfig(0.01)])
        for _ in range(3):
            optimizer.update()
            plan_sizes.add(len(get_executed_plan_nodes(optimizer.losses())))
    assert len(plan_sizes) == 1


def test_changing_runtime_parameter_does_not_recompile(spark):
    metrics = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics
    compilation_counts = []
    for value in (0.125, 0.375):
        scaled = (
            spark.range(2)
            .toDF("feature_id")
            .select(runtime_parameter(value) * F.col("feature_id"))
        )
        assert_rows_equal(scaled, [(0.0,), (value,)])
        compilation_counts.append(metrics.METRIC_COMPILATION_TIME().getCount())
    assert compilation_counts[0] == compilation_counts[1]


def get_training_pass_plan_nodes(spark, data_dir):
    with SampleMatrix(read_training_samples(spark, data_dir)) as matrix:
        scored = matrix.margins(matrix.features, {"margin": 1 / F.col("entries")})
        terms = {"pull": F.col("margin") * F.col("value")}
        return get_executed_plan_nodes(
            matrix.accumulate(matrix.features, scored, terms)
        )


def is_shuffle(node):
    return node.startswith("Exchange")


def shuffle_key(node):
    return node.removeprefix("Exchange hashpartitioning(").partition("#")[0]
