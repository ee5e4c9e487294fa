"""Incremental gradient and model updates from streams of samples and weight changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from widelogit.defaults import INITIAL_WEIGHT, STEP_DECAY
from widelogit.operators.gradients import feature_gradients, gd_step
from widelogit.operators.models import filter_finite_weights
from widelogit.operators.samples import labelled, with_event_day
from widelogit.operators.weights import aggregate_updates, update_rejection_reason
from widelogit.plans.layout import create_local_table
from widelogit.schemas import WEIGHTS_SCHEMA
from widelogit.storage.snapshots import SnapshotStore
from widelogit.storage.upserts import UpsertTable, make_aggregate_merge
from widelogit.streaming.batches import append_batch, deduplicate_stream, for_each_batch

MODEL_KEY = ["model_name", "feature_id"]


def get_daily_gradients_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of ``entries`` and ``gradient`` per feature and UTC event day."""
    schema = "event_day date, feature_id bigint, entries bigint, gradient double"
    merge_fn = make_aggregate_merge(
        ["event_day", "feature_id"], entries=F.sum, gradient=F.sum
    )
    return UpsertTable(spark, f"{output}/gradients", schema, merge_fn)


def accumulate_gradients(
    stream: DataFrame, weights: DataFrame, output: str
) -> DataStreamWriter:
    """Incrementally update the daily gradients table using fixed weights."""
    table = get_daily_gradients_table(stream.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, feature_gradients(batch, weights, group=["event_day"]))

    samples = with_event_day(labelled(stream)).select(
        "sample_id", "label", "features", "event_day"
    )
    return for_each_batch(
        deduplicate_stream(samples, "sample_id"), output, process_batch
    )


def get_model_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of current weights with their ``updates`` count and ``inserted`` flag."""

    def compute_weights(df: DataFrame) -> DataFrame:
        weight = F.coalesce("seeded", F.lit(INITIAL_WEIGHT)) + F.zeroifnull("delta")
        inserted = F.isnull("seeded").alias("inserted")
        return df.select(*MODEL_KEY, weight.alias("weight"), "updates", inserted)

    schema = "model_name string, feature_id bigint, seeded double, delta double, updates bigint"
    merge_fn = make_aggregate_merge(MODEL_KEY, seeded=F.max, delta=F.sum, updates=F.sum)
    return UpsertTable(spark, f"{output}/models", schema, merge_fn, compute_weights)


def upsert_weights(
    updates: DataFrame, models: DataFrame, output: str
) -> DataStreamWriter:
    """Apply each update exactly once to the model table, which is seeded from ``models``.

    A missing weight is inserted at the initial weight before it is updated. Updates that cannot be
    applied are written to ``unusable`` with the rejection reason.
    """
    table = get_model_table(updates.sparkSession, output)
    table.seed(
        filter_finite_weights(models).selectExpr(
            *MODEL_KEY, "weight AS seeded", "0 AS updates"
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        checked_df = batch.withColumn("reason", update_rejection_reason())
        append_batch(
            checked_df.filter(F.isnotnull("reason")), f"{output}/unusable", batch_id
        )
        table.merge(
            batch_id,
            aggregate_updates(checked_df.filter(F.isnull("reason")), *MODEL_KEY),
        )

    return for_each_batch(
        deduplicate_stream(updates, "update_id"), output, process_batch
    )


def read_online_weights(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest weights from ``train_online``; empty before its first batch."""
    latest = _get_online_snapshot_store(spark, output).latest()
    return latest.weights if latest else create_local_table(spark, [], WEIGHTS_SCHEMA)


def read_online_loss_curve(spark: SparkSession, output: str) -> DataFrame:
    """Read each batch's ``samples`` count and total ``loss``, measured before training on it."""
    return _get_online_snapshot_store(spark, output).history(
        "batch_id bigint, samples bigint, loss double"
    )


def train_online(
    stream: DataFrame, output: str, rate: float = 1.0, min_rate: float = 0.05
) -> DataStreamWriter:
    """Take one gradient step on the new labelled samples of each batch and save the model.

    The step size is ``rate`` divided by the sample count. The learning rate decays with each step,
    but never below ``min_rate``, so the model keeps adapting to data drift.
    """
    spark = stream.sparkSession
    snapshots = _get_online_snapshot_store(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if snapshots.get(batch_id):
            return
        previous = snapshots.get(batch_id - 1)
        weights = (
            previous.weights
            if previous
            else create_local_table(spark, [], WEIGHTS_SCHEMA)
        )
        steps = previous.facts["steps"] if previous else 0
        num_samples, loss = batch.count(), 0.0
        if num_samples:
            step_size = max(rate * STEP_DECAY**steps, min_rate) / num_samples
            weights, loss = gd_step(
                batch, weights, step_size, new_weight=INITIAL_WEIGHT
            )
            steps += 1
        metadata = {
            "batch_id": batch_id,
            "steps": steps,
            "samples": num_samples,
            "loss": loss,
        }
        snapshots.save(batch_id, weights, **metadata)

    samples = labelled(stream).select("sample_id", "label", "features")
    return for_each_batch(
        deduplicate_stream(samples, "sample_id"), output, process_batch
    )


def _get_online_snapshot_store(spark: SparkSession, output: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{output}/model")
