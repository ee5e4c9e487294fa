"""Helpers for building small DataFrames and inspecting executed plans."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from widelogit.plans.layout import create_local_table
from widelogit.plans.lookup import BROADCAST_BUDGET_SETTING
from widelogit.schemas import FEATURES_TYPE, WEIGHTS_SCHEMA


def make_samples_df(spark: SparkSession, samples: Sequence[tuple]) -> DataFrame:
    """Build a samples DataFrame from ``(label, [(feature_id, value), ...])``, with IDs from 0."""
    rows = [(sample_id, *sample) for sample_id, sample in enumerate(samples)]
    return create_local_table(
        spark, rows, f"sample_id bigint, label int, features {FEATURES_TYPE}"
    )


def make_weights_df(spark: SparkSession, weights: dict[int, float]) -> DataFrame:
    return create_local_table(spark, weights.items(), WEIGHTS_SCHEMA)


def make_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    return create_local_table(spark, enumerate(lines), "line_id bigint, line string")


@contextmanager
def huge_table_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans on small tables: no full-table broadcasts or partition coalescing."""
    settings = {
        BROADCAST_BUDGET_SETTING: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all cached blocks and shuffle output to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def get_executed_plan_nodes(df: DataFrame) -> list[str]:
    """Execute a DataFrame and describe each node of its final plan, excluding cached subplans."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        nodes.append(node.simpleString(100))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return nodes


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    executors = sc.statusStore().executorList(False)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))
