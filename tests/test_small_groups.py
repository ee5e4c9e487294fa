"""Tests that training small groups within a partition gives the same weights as distributed training."""

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.frames import make_samples_df
from widelogit.training import fitting


def grouped_samples(spark):
    edge_cases = [
        (1, None),
        (0, []),
        (1, [None, (None, 1.0), (1, float("nan")), (9, 0.0)]),
    ]
    regular_samples = [
        (i % 2, [(i % 5, 1.0), (1 << 40, i / 7), (i % 5, -0.25)]) for i in range(40)
    ]
    site_expr = """CASE WHEN sample_id = 0 THEN 'empty' WHEN sample_id = 3 THEN 'lone'
        WHEN sample_id < 8 THEN 'small' WHEN sample_id > 9 THEN 'large' END"""
    return make_samples_df(spark, edge_cases + regular_samples).withColumn(
        "site", F.expr(site_expr)
    )


def test_small_group_threshold_does_not_affect_weights(spark, monkeypatch):
    def train_with_threshold(threshold):
        monkeypatch.setattr(fitting, "SMALL_GROUP_SLOTS", threshold)
        return fitting.train_groups(
            grouped_samples(spark), "site", 2, 1 / F.col("samples")
        )

    distributed_weights = collect_rows(train_with_threshold(1))
    assert_rows_equal(train_with_threshold(50), distributed_weights)
    assert_rows_equal(train_with_threshold(1000), distributed_weights)


def test_small_group_job_count_is_independent_of_iterations(spark):
    job_counts, sc = [], spark.sparkContext
    for iterations in (1, 4):
        sc.setLocalProperty("spark.jobGroup.id", f"groups {iterations}")
        fitting.train_groups(
            grouped_samples(spark), "site", iterations, F.lit(0.1)
        ).collect()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"groups {iterations}"))
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] == job_counts[1]
