"""Streaming scoring and performance monitoring for a fixed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from widelogit.functions.times import MICROS_PER_HOUR, utc_hour
from widelogit.functions.values import filter_valid_features
from widelogit.operators.samples import labelled, with_event_day
from widelogit.operators.scoring import predict, sample_loss
from widelogit.plans.lookup import lookup_join
from widelogit.storage import files
from widelogit.storage.upserts import UpsertTable, make_aggregate_merge
from widelogit.streaming.batches import append_batch, deduplicate_stream, for_each_batch

_FEATURE_AGGREGATES = {"samples": F.sum, "first_seen": F.min, "last_seen": F.max}
_merge_by_feature_and_source = make_aggregate_merge(
    ["feature_id", "source_id"], **_FEATURE_AGGREGATES
)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written by ``score_feed``."""
    schema = (
        "sample_id bigint, source_id bigint, event_time timestamp, margin double,"
        " probability double, prediction int"
    )
    path = files.make_folder(spark, f"{output}/predictions")
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def score_feed(stream: DataFrame, weights: DataFrame, output: str) -> DataStreamWriter:
    """Append one prediction per sample, ignoring duplicate deliveries."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(predict(batch, weights), f"{output}/predictions", batch_id)

    samples = stream.select("sample_id", "source_id", "event_time", "features")
    return for_each_batch(
        deduplicate_stream(samples, "sample_id"), output, process_batch
    )


def get_hourly_metrics_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of sample counts, total probability and total loss per UTC event hour."""
    schema = (
        "hour_start timestamp, samples bigint, positives bigint, late_samples bigint,"
        " probability double, loss double"
    )
    metric_columns = ["samples", "positives", "late_samples", "probability", "loss"]
    merge_fn = make_aggregate_merge(
        ["hour_start"], **dict.fromkeys(metric_columns, F.sum)
    )
    return UpsertTable(spark, f"{output}/hours", schema, merge_fn)


def monitor_hourly_loss(
    stream: DataFrame, weights: DataFrame, output: str
) -> DataStreamWriter:
    """Update the hourly metrics table; a sample received over an hour after its event is late."""
    table = get_hourly_metrics_table(stream.sparkSession, output)
    aggregates = [
        F.count("*").alias("samples"),
        F.sum("label").alias("positives"),
        F.count_if("is_late").alias("late_samples"),
        F.sum("probability").alias("probability"),
        F.sum("loss").alias("loss"),
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            sample_loss(predict(batch, weights)).groupBy("hour_start").agg(*aggregates),
        )

    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    samples = with_event_day(labelled(stream)).select(
        "sample_id",
        "label",
        "features",
        utc_hour("event_time").alias("hour_start"),
        (delay > MICROS_PER_HOUR).alias("is_late"),
    )
    return for_each_batch(
        deduplicate_stream(samples, "sample_id"), output, process_batch
    )


def get_new_features_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of features missing from the model.

    Each feature has a sample count, a source count and an event time range. Distinct counts are
    not additive, so the table stores one row per feature and source.
    """

    def aggregate_by_feature(df: DataFrame) -> DataFrame:
        sample_count, *time_range = (
            aggregate(name).alias(name)
            for name, aggregate in _FEATURE_AGGREGATES.items()
        )
        return df.groupBy("feature_id").agg(
            sample_count, F.count("source_id").alias("sources"), *time_range
        )

    schema = (
        "feature_id bigint, source_id bigint, samples bigint, first_seen timestamp,"
        " last_seen timestamp"
    )
    return UpsertTable(
        spark,
        f"{output}/features",
        schema,
        _merge_by_feature_and_source,
        aggregate_by_feature,
    )


def register_new_features(
    stream: DataFrame, weights: DataFrame, output: str
) -> DataStreamWriter:
    """Upsert features missing from the model into the new features table."""
    table = get_new_features_table(stream.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        occurrences = batch.select(
            F.explode(F.array_distinct(filter_valid_features()["feature_id"])).alias(
                "feature_id"
            ),
            "source_id",
            F.lit(1).alias("samples"),
            F.col("event_time").alias("first_seen"),
            F.col("event_time").alias("last_seen"),
        )
        table.merge(
            batch_id,
            _merge_by_feature_and_source(
                lookup_join(occurrences, weights, "left").filter("weight IS NULL")
            ),
        )

    samples = stream.select("sample_id", "source_id", "event_time", "features")
    return for_each_batch(
        deduplicate_stream(samples, "sample_id"), output, process_batch
    )
