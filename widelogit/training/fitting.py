"""Training routines built on full-batch gradient descent. Samples must have labels 0 and 1."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import INITIAL_WEIGHT, REGULARIZATION, STEP_DECAY
from widelogit.functions.values import sum_or_zero
from widelogit.plans.layout import create_local_table, task_count
from widelogit.plans.lookup import lookup_join
from widelogit.schemas import LOSS_CURVE_SCHEMA
from widelogit.storage import files
from widelogit.storage.scratch import materialize, new_scratch_folder
from widelogit.training.descent import (
    GradientDescent,
    LearnerConfig,
    report_loss,
    select_weights,
)
from widelogit.training.matrix import SampleMatrix
from widelogit.training.small_groups import train_small_groups

TRAINING_COLUMNS = ["sample_id", "label", "features"]
# A group with at most this many slots (samples plus entries) is trained in a single task.
SMALL_GROUP_SLOTS = 1_000_000


class FitResult(NamedTuple):
    """Trained weights and the loss curve, which has one row per iteration."""

    weights: DataFrame
    curve: DataFrame


def train(
    samples: DataFrame,
    iterations: int,
    step_size: float,
    *,
    decay: float = STEP_DECAY,
    reg: float = REGULARIZATION,
    init: float = INITIAL_WEIGHT,
) -> FitResult:
    """Train for a fixed number of iterations.

    Each iteration computes the total loss and then updates the weights. The last iteration skips
    the update, so the returned weights correspond to the final loss.
    """
    with SampleMatrix(samples.select(TRAINING_COLUMNS)) as matrix:
        optimizer = GradientDescent(
            matrix, [LearnerConfig(step_size, reg)], decay=decay, init=init
        )
        curve_points = [
            (iteration, step_size * decay**iteration, report_loss(iteration, losses))
            for iteration, _, losses in optimizer.run(iterations)
        ]
    return FitResult(
        select_weights(optimizer.state),
        create_local_table(matrix.spark, curve_points, LOSS_CURVE_SCHEMA),
    )


def train_until_converged(
    samples: DataFrame,
    max_iterations: int,
    step_size: float,
    tolerance: float,
    reg: float = REGULARIZATION,
) -> FitResult:
    """Train until the relative loss improvement is at most ``tolerance``, up to ``max_iterations``."""
    curve_points = []
    with SampleMatrix(samples.select(TRAINING_COLUMNS)) as matrix:
        optimizer = GradientDescent(matrix, [LearnerConfig(step_size, reg)])
        state, previous_loss = optimizer.state, float("inf")
        for iteration, state, losses in optimizer.run(max_iterations):
            loss = report_loss(iteration, losses)
            converged = loss >= (1 - tolerance) * previous_loss
            curve_points.append((iteration, loss, converged))
            if converged:
                break
            previous_loss = loss
    curve = create_local_table(
        matrix.spark, curve_points, "iteration int, loss double, converged boolean"
    )
    return FitResult(select_weights(state), curve)


def warm_start(
    samples: DataFrame,
    weights: DataFrame,
    updates: int,
    step_size: float,
    reg: float = REGULARIZATION,
) -> DataFrame:
    """Resume training from existing weights. Unseen features are added and flagged ``is_new``."""
    with SampleMatrix(samples.select(TRAINING_COLUMNS)) as matrix:
        initial_state = matrix.features.join(
            weights.select("feature_id", "weight"), "feature_id", "full"
        )
        initial_state = initial_state.withColumn("is_new", F.isnull("weight"))
        optimizer = GradientDescent(
            matrix, [LearnerConfig(step_size, reg)], start=initial_state
        )
        optimizer.advance(updates)
    return select_weights(optimizer.state, "is_new").select(
        "feature_id", "weight", "is_new"
    )


def train_groups(
    samples: DataFrame,
    group: str,
    updates: int,
    step_size: Column,
    reg: float = REGULARIZATION,
) -> DataFrame:
    """Train one model per non-null group for ``updates`` steps and return the weights.

    ``step_size`` is an expression over the ``samples`` column, which holds the group size. Small
    groups are shuffled once and each trained within a single task. Large groups are trained
    together, with each pass distributed across all tasks.
    """
    samples = samples.filter(F.isnotnull(group)).select(group, *TRAINING_COLUMNS)
    slot_count = (F.count("*") + sum_or_zero(F.array_size("features.value"))).alias(
        "slots"
    )
    group_sizes = materialize(
        samples.groupBy(group).agg(F.count("*").alias("samples"), slot_count)
    )
    is_small = F.col("slots") <= SMALL_GROUP_SLOTS
    group_count, large_group_count, small_slot_count = group_sizes.agg(
        F.count("*"),
        F.count_if(~is_small),
        sum_or_zero(F.when(is_small, F.col("slots"))),
    ).first()

    def join_samples(selected_groups: DataFrame) -> DataFrame:
        return lookup_join(
            samples, selected_groups, key=group, max_table_rows=group_count
        )

    step_sizes = group_sizes.filter(is_small).select(
        group, F.lit(step_size).cast("double").alias("step_size")
    )
    num_tasks = task_count(samples.sparkSession, small_slot_count, SMALL_GROUP_SLOTS)
    small_group_weights = train_small_groups(
        join_samples(step_sizes), group, updates, reg, num_tasks
    )
    if not large_group_count:
        return small_group_weights
    large_groups = group_sizes.filter(~is_small).drop("slots")
    with SampleMatrix(
        join_samples(large_groups.select(group)), group=[group]
    ) as matrix:
        optimizer = _build_group_optimizer(
            matrix, large_groups, LearnerConfig(step_size, reg)
        )
        optimizer.advance(updates)
    return small_group_weights.unionByName(select_weights(optimizer.state, group))


def compute_group_loss_curves(
    samples: DataFrame,
    group: str,
    iterations: int,
    step_size: Column,
    reg: float = REGULARIZATION,
) -> DataFrame:
    """Train as ``train_groups`` does, and return ``(group, iteration, samples, loss)``."""
    samples = samples.filter(F.isnotnull(group)).select(group, *TRAINING_COLUMNS)
    group_sizes = _compute_group_sizes(samples, group)
    path = new_scratch_folder(samples.sparkSession, "curves").path
    with SampleMatrix(samples, group=[group]) as matrix:
        optimizer = _build_group_optimizer(
            matrix, group_sizes, LearnerConfig(step_size, reg)
        )
        schema = _to_curve_points(0, optimizer.losses()).schema
        for iteration, _, losses in optimizer.run(iterations):
            _to_curve_points(iteration, losses).write.mode("append").parquet(path)
    curves = matrix.spark.read.schema(schema).parquet(
        files.make_folder(matrix.spark, path)
    )
    return curves.join(group_sizes, group).select(group, "iteration", "samples", "loss")


def _compute_group_sizes(samples: DataFrame, group: str) -> DataFrame:
    return materialize(samples.groupBy(group).agg(F.count("*").alias("samples")))


def _build_group_optimizer(
    matrix: SampleMatrix, group_sizes: DataFrame, learner: LearnerConfig
) -> GradientDescent:
    return GradientDescent(
        matrix,
        [learner],
        start=lookup_join(matrix.features, group_sizes, key=matrix.group[0]),
    )


def _to_curve_points(iteration: int, losses: DataFrame) -> DataFrame:
    return losses.withColumn("iteration", F.lit(iteration)).withColumnRenamed(
        "loss_0", "loss"
    )
