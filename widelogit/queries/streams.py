"""Queries that backfill each streaming job from its source table and return the final result.

Rerunning a query with the same ``output`` resumes the backfill without double counting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import read_live_weights, read_text_lines
from widelogit.sources.archives import read_catalog
from widelogit.sources.tables import read_table
from widelogit.storage.scratch import new_output_path
from widelogit.streaming import ingest, learning, monitoring
from widelogit.streaming.replay import assign_time_bucket, replay_table

ONLINE_PERIODS = 4


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the sample text as a stream and return loaded and quarantined counts per file."""
    output = output or new_output_path(spark, "stream_ingest_lines")
    replay_table(
        read_text_lines(spark, data_dir),
        lambda lines: ingest.ingest_lines(lines, output),
        output,
    )
    return ingest.read_ingest_summary(spark, output)


STREAM_INGEST_LINES_SQL = f"""
WITH {sql.TEXT_SAMPLES}
SELECT checked.file_name, count(y) AS samples, count(*) FILTER (y = 1) AS positives,
    coalesce(sum(len(features)), 0)::BIGINT AS entries, count(reason) AS rejected,
    max(list_max([e.feature_id FOR e IN features])) AS max_feature_id
FROM checked LEFT JOIN samples ON line_id = sample_id GROUP BY ALL
"""


def stream_stage_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage archives as they arrive and return each file's current archive and line count."""
    output = output or new_output_path(spark, "stream_stage_archives")
    catalog = read_catalog(read_table(spark, data_dir, "dataset_catalog"))
    downloads = read_table(spark, data_dir, "dataset_archives")
    replay_table(
        downloads, lambda stream: ingest.stage_archives(stream, catalog, output), output
    )
    staged_lines = ingest.get_staged_lines_table(spark, output).read()
    return staged_lines.groupBy("dataset", "file_name", "archive_id").agg(
        F.count("line").alias("lines")
    )


def stream_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the feed as a stream and return the written predictions, one per sample."""
    output = output or new_output_path(spark, "stream_scoring")
    weights = read_live_weights(spark, data_dir)
    feed = read_table(spark, data_dir, "sample_feed")
    replay_table(
        feed, lambda stream: monitoring.score_feed(stream, weights, output), output
    )
    return monitoring.read_predictions(spark, output).drop("margin")


STREAM_SCORING_SQL = f"""
WITH {sql.samples("sample_feed", "true")}, {sql.SCORED_BY_LIVE}
SELECT sample_id, source_id, event_time, p AS probability, (z >= 0)::INT AS prediction FROM scored
"""


def stream_hourly_loss(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the live model's hourly loss and mean probability, updated as late data arrives."""
    output = output or new_output_path(spark, "stream_hourly_loss")
    weights = read_live_weights(spark, data_dir)
    feed = read_table(spark, data_dir, "sample_feed")
    replay_table(
        feed,
        lambda stream: monitoring.monitor_hourly_loss(stream, weights, output),
        output,
    )
    hourly_metrics = monitoring.get_hourly_metrics_table(spark, output).read()
    return hourly_metrics.select(
        "hour_start",
        "samples",
        "positives",
        (F.col("probability") / F.col("samples")).alias("mean_probability"),
        (F.col("loss") / F.col("samples")).alias("mean_loss"),
        "late_samples",
    )


STREAM_HOURLY_LOSS_SQL = f"""
WITH {sql.samples("sample_feed")}, {sql.SCORED_BY_LIVE}
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS samples, sum(y)::BIGINT AS positives, avg(p) AS mean_probability,
    avg(loss) AS mean_loss,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600e6) AS late_samples
FROM scored WHERE {sql.HAS_EVENT_TIME} GROUP BY ALL
"""


def stream_new_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track feed features missing from the live model, including when and where they appear."""
    output = output or new_output_path(spark, "stream_new_features")
    weights = read_live_weights(spark, data_dir)
    feed = read_table(spark, data_dir, "sample_feed")
    replay_table(
        feed,
        lambda stream: monitoring.register_new_features(stream, weights, output),
        output,
    )
    return monitoring.get_new_features_table(spark, output).read()


STREAM_NEW_FEATURES_SQL = f"""
WITH {sql.samples("sample_feed", "true")}, {sql.WEIGHTS}
SELECT feature_id, count(DISTINCT sample_id) AS samples, count(DISTINCT source_id) AS sources,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM entries JOIN samples USING (sample_id) ANTI JOIN live USING (feature_id) GROUP BY feature_id
"""


def stream_daily_gradients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily gradients at the live model's weights."""
    output = output or new_output_path(spark, "stream_daily_gradients")
    weights = read_live_weights(spark, data_dir)
    feed = read_table(spark, data_dir, "sample_feed")
    replay_table(
        feed,
        lambda stream: learning.accumulate_gradients(stream, weights, output),
        output,
    )
    return learning.get_daily_gradients_table(spark, output).read()


STREAM_DAILY_GRADIENTS_SQL = f"""
WITH {sql.samples("sample_feed")}, {sql.GRADIENTS}
SELECT {sql.EVENT_DAY} AS event_day, feature_id, count(*) AS entries, sum(gradient) AS gradient
FROM gradients WHERE {sql.HAS_EVENT_TIME} GROUP BY ALL
"""


def stream_upsert_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed weight updates into the stored models, applying each exactly once."""
    output = output or new_output_path(spark, "stream_upsert_weights")
    models = read_table(spark, data_dir, "model_weights")
    updates = read_table(spark, data_dir, "weight_updates")
    replay_table(
        updates, lambda stream: learning.upsert_weights(stream, models, output), output
    )
    return learning.get_model_table(spark, output).read()


STREAM_UPSERT_WEIGHTS_SQL = f"""
WITH {sql.WEIGHTS}, {sql.UPDATES}
SELECT model_name, feature_id,
    coalesce(any_value(weights.weight), 1e-3) + coalesce(sum(delta), 0) AS weight,
    count(delta) AS updates, count(weights.weight) = 0 AS inserted
FROM weights FULL JOIN updates USING (model_name, feature_id) GROUP BY ALL
"""


def stream_online_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on the feed in arrival order, persisting one update per micro-batch."""
    output = output or new_output_path(spark, "stream_online_training")
    feed = read_table(spark, data_dir, "sample_feed")
    time_bucket = assign_time_bucket(feed, "received_at", ONLINE_PERIODS)
    replay_table(
        feed, lambda stream: learning.train_online(stream, output), output, time_bucket
    )
    return learning.read_online_weights(spark, output)


STREAM_ONLINE_TRAINING_SQL = f"""
WITH {sql.samples("sample_feed")},
span AS (
    SELECT min(epoch_us(received_at)) AS t0, max(epoch_us(received_at)) AS t1 FROM sample_feed),
periods AS (
    SELECT *, (epoch_us(received_at) - (SELECT t0 FROM span))
        // (SELECT (t1 - t0) // {ONLINE_PERIODS} + 1 FROM span) AS period
    FROM samples),
cases AS (
    SELECT 0 AS run, sample_id, y, true AS learns, 1 / count(*) OVER (PARTITION BY period) AS step,
        1e-2 AS reg, dense_rank() OVER (ORDER BY period) - 1 AS turn
    FROM periods),
{sql.gradient_descent_ctes(ONLINE_PERIODS, visits="turn = {t}")}
SELECT feature_id, weight FROM w{ONLINE_PERIODS}
"""
