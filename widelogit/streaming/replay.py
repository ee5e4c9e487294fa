"""Backfills that replay a stored table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from widelogit.plans.layout import task_count
from widelogit.session import create_stream_session
from widelogit.storage import files

NUM_DELIVERIES = 3


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_table(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    output: str,
    delivery: Column | None = None,
) -> None:
    """Replay rows unchanged, in several deliveries, through the job that writes to ``output``.

    As with scheduled runs, the job restarts for each delivery and retains state only through its
    checkpoint and output. ``delivery`` assigns each row a delivery number, round-robin by default.
    Deliveries are staged once, in ``<output>/replay``, so a second call resumes where the first
    one stopped.
    """
    spark = df.sparkSession
    outbox = f"{output}/replay/outbox"
    inbox = files.make_folder(spark, f"{output}/replay/inbox")
    if delivery is None:
        delivery = F.monotonically_increasing_id() % NUM_DELIVERIES
    if not files.exists(spark, f"{output}/replay/_READY"):
        files.check_safe_to_overwrite(spark, outbox)
        writer = df.withColumn("delivery", delivery).write.partitionBy("delivery")
        writer.parquet(outbox, "overwrite")
        files.write_text(spark, f"{output}/replay/_READY", "")

    session = create_stream_session(
        spark, task_count(spark, files.get_total_bytes(spark, outbox))
    )
    stream = session.readStream.schema(df.schema).parquet(f"{inbox}/*")
    pending_ids = sorted(
        int(name.partition("=")[2]) for name in files.list_names(spark, outbox)
    )
    if files.list_names(spark, inbox) or not pending_ids:
        run_available_now(job(stream))
    for delivery_id in pending_ids:
        files.move(spark, f"{outbox}/delivery={delivery_id}", f"{inbox}/{delivery_id}")
        run_available_now(job(stream))


def assign_time_bucket(df: DataFrame, time_column: str, num_buckets: int) -> Column:
    """Split the time range into equal-width buckets and return each row's bucket index."""
    micros = F.unix_micros(time_column)
    start, end = df.agg(
        F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
    ).first()
    return F.call_function(
        "div", micros - start, F.lit((end - start) // num_buckets + 1)
    )
