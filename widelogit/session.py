"""SparkSession builders with recommended settings. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state retains every ID seen, so use RocksDB to keep it off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **STATE_STORE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "widelogit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure resources through ``spark-submit`` or ``settings``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def create_stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Clone a session for a streaming query without modifying the original's configuration.

    The state partition count and state store provider cannot change once the query has a
    checkpoint. The provider defaults to RocksDB unless the session configures another.
    """
    session = spark.newSession()
    partition_conf = {"spark.sql.shuffle.partitions": str(state_partitions)}
    for key, value in {
        **STATE_STORE_SETTINGS,
        **spark.conf.getAll,
        **partition_conf,
    }.items():
        is_custom = key.startswith("spark.widelogit.") or not key.startswith("spark.")
        if is_custom or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
