"""Training jobs that checkpoint their state and resume from it on restart."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import STEP_DECAY
from widelogit.schemas import LOSS_CURVE_SCHEMA
from widelogit.sources.loss_file import write_loss_curve
from widelogit.sources.tables import write_table
from widelogit.storage.files import check_safe_to_overwrite
from widelogit.storage.snapshots import SnapshotCheckpoints, SnapshotStore
from widelogit.training.descent import (
    GradientDescent,
    LearnerConfig,
    read_losses,
    report_loss,
)
from widelogit.training.fitting import TRAINING_COLUMNS
from widelogit.training.matrix import SampleMatrix
from widelogit.training.minibatch import MinibatchGradientDescent

logger = logging.getLogger(__name__)


def resumable_training(
    samples: DataFrame,
    iterations: int,
    step_size: float,
    output_dir: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Train on labelled samples, or resume from ``output_dir``, and return the loss curve so far.

    Each iteration checkpoints the updated weights, step size and loss. A resumed run restores all
    three, so it ignores ``step_size``, and increments ``run_no``. If ``stop_after`` is set, the run
    stops after that iteration. ``loss.txt`` is written only once all iterations are complete.
    """
    snapshots = SnapshotStore(
        samples.sparkSession, f"{output_dir}/state", weight="weight_0"
    )
    latest = snapshots.latest()
    start_iteration = latest.step + 1 if latest else 0
    end_iteration = (
        iterations if stop_after is None else min(iterations, stop_after + 1)
    )
    run_no = latest.facts["run_no"] + 1 if latest else 1
    initial_step_size = latest.facts["first_step"] if latest else step_size

    if start_iteration < end_iteration:
        with SampleMatrix(samples.select(TRAINING_COLUMNS)) as matrix:
            initial_state = (
                matrix.features.join(latest.weights, "feature_id", "full")
                if latest
                else None
            )
            optimizer = GradientDescent(
                matrix,
                [LearnerConfig(initial_step_size)],
                start=initial_state,
                first_iteration=start_iteration,
                checkpoints=SnapshotCheckpoints(snapshots, start_iteration),
            )
            for iteration in range(start_iteration, end_iteration):
                loss = report_loss(iteration, optimizer.update().losses)
                snapshots.commit(
                    iteration,
                    iteration=iteration,
                    run_no=run_no,
                    first_step=initial_step_size,
                    step_size=initial_step_size * STEP_DECAY**iteration,
                    loss=loss,
                )

    curve = snapshots.history(f"{LOSS_CURVE_SCHEMA}, run_no int").filter(
        F.col("iteration") < iterations
    )
    if max(start_iteration, end_iteration) >= iterations:
        write_loss_curve(curve, f"{output_dir}/loss.txt")
    return curve.select("iteration", "run_no", "step_size", "loss")


def daily_training(
    samples: DataFrame, output_dir: str, end_date: date | None = None
) -> DataFrame:
    """Incrementally train the model in ``output_dir`` on each unprocessed ``event_day``, in order.

    The current model is evaluated on each day's labelled samples and then updated once. The step
    size is the inverse of that day's sample count, with daily decay. The model is checkpointed
    after each day. Returns ``(event_day, samples, loss)`` for all days processed so far.

    If data is still arriving, set ``end_date`` to the last complete day to defer later days.
    Late-arriving samples for processed days are written to ``late`` and their count is logged.
    """
    snapshots = SnapshotStore(samples.sparkSession, output_dir)
    latest = snapshots.latest()
    if end_date:
        samples = samples.filter(F.col("event_day") <= end_date)
    # Unlike dates, string literals are not inlined by codegen, so all days reuse the same code.
    samples = samples.select(F.col("event_day").cast("string"), *TRAINING_COLUMNS)
    if latest:
        processed_days = [
            row.event_day for row in snapshots.history("event_day string").collect()
        ]
        _quarantine_late_samples(
            samples.filter(F.col("event_day").isin(processed_days)), output_dir
        )
        samples = samples.filter(~F.col("event_day").isin(processed_days))

    with SampleMatrix(samples, cluster_by=["event_day"]) as matrix:
        check_safe_to_overwrite(matrix.spark, f"{output_dir}/learnt")
        sample_ids = matrix.samples.select("sample_id", "event_day").hint(
            "rebalance", "event_day"
        )
        writer = sample_ids.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{output_dir}/learnt", "overwrite", partitionBy="event_day")

        start_step = latest.step + 1 if latest else 0
        checkpoints = SnapshotCheckpoints(snapshots, start_step)
        optimizer = MinibatchGradientDescent(
            matrix, latest.weights if latest else None, checkpoints=checkpoints
        )
        daily_counts = matrix.samples.groupBy("event_day").count()
        ordered_counts = daily_counts.orderBy(F.col("event_day").cast("date")).collect()
        for step, (day, count) in enumerate(ordered_counts, start_step):
            losses = optimizer.visit(
                F.col("event_day") == day, STEP_DECAY**step / count
            )
            snapshots.commit(step, event_day=day, samples=count, **read_losses(losses))
    return snapshots.history("event_day date, samples bigint, loss double")


def _quarantine_late_samples(processed_day_samples: DataFrame, output_dir: str) -> None:
    reader = processed_day_samples.sparkSession.read.schema(
        "sample_id bigint, event_day string"
    )
    processed_ids = reader.parquet(f"{output_dir}/learnt")
    late_samples = processed_day_samples.select(processed_ids.columns).subtract(
        processed_ids
    )
    if count := write_table(late_samples, f"{output_dir}/late").count():
        logger.warning(
            "%d samples came after their day was learnt; see %s/late", count, output_dir
        )
