"""Queries that reshape sparse samples and index features by source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.functions.values import binary_label
from widelogit.operators import index, samples
from widelogit.operators.weights import aggregate_updates, get_valid_updates
from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import LIVE_MODEL, read_live_weights
from widelogit.sources.tables import read_table, write_table
from widelogit.storage.scratch import materialize, new_output_path


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map training labels of -1 to 0 and flag whether each resulting label is binary."""
    raw_samples = read_table(spark, data_dir, "train_samples")
    normalized = samples.normalize_labels(raw_samples, strict=False)
    is_binary = binary_label(F.col("label")).isNotNull()
    return normalized.select("sample_id", "label", is_binary.alias("is_binary"))


NORMALIZE_LABELS_SQL = f"""
SELECT sample_id, if(label = -1, 0, label) AS label, coalesce({sql.IS_LABELLED}, false) AS is_binary
FROM train_samples
"""


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the training vectors into one row per valid entry, with its original position."""
    vectors = read_table(spark, data_dir, "train_samples").select(
        "sample_id", "features"
    )
    return samples.explode_features(vectors)


EXPLODE_FEATURES_SQL = f"""
WITH {sql.samples("train_samples", "true")}
SELECT sample_id, entry_no::INT AS entry_no, feature_id, value FROM entries
"""


def pack_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature entries into one sorted sparse vector per sample."""
    vectors = samples.pack_vectors(
        read_table(spark, data_dir, "feature_entries"), "sample_id"
    )
    return vectors.select(
        "sample_id",
        F.col("features.feature_id").alias("feature_ids"),
        F.col("features.value").alias("feature_values"),
    )


PACK_VECTORS_SQL = """
SELECT sample_id,
    coalesce(list(feature_id ORDER BY feature_id, value) FILTER (usable), []) AS feature_ids,
    coalesce(list(value ORDER BY feature_id, value) FILTER (usable), []) AS feature_values
FROM (SELECT *, feature_id IS NOT NULL AND isfinite(value) AS usable FROM feature_entries)
GROUP BY sample_id
"""


def group_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each source's feature vocabulary with contiguous zero-based indices."""
    return index.group_vocabulary(
        read_table(spark, data_dir, "feature_entries"), "source_id"
    )


GROUP_VOCABULARY_SQL = f"""
WITH {sql.USAGE}
SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY feature_id) - 1 AS slot,
    count(*) OVER (PARTITION BY source_id) AS vocabulary_size
FROM usage
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted source IDs and source count for each feature."""
    posting_lists = index.inverted_index(
        read_table(spark, data_dir, "feature_entries"), "source_id"
    )
    source_count = F.size("groups").cast("bigint").alias("sources")
    return posting_lists.select(
        "feature_id", F.col("groups").alias("source_ids"), source_count
    )


INVERTED_INDEX_SQL = f"""
WITH {sql.USAGE}
SELECT feature_id, list(source_id ORDER BY source_id) AS source_ids, count(*) AS sources
FROM usage GROUP BY feature_id
"""


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each feature's net weight delta in the live model to every source that uses it."""
    updates = read_table(spark, data_dir, "weight_updates").filter(
        F.col("model_name") == LIVE_MODEL
    )
    deltas = aggregate_updates(
        get_valid_updates(updates.drop("emitted_at")), "feature_id"
    ).drop("updates")
    usage = index.feature_usage(
        read_table(spark, data_dir, "feature_entries"), "source_id"
    )
    return index.fan_out(materialize(deltas), usage)


FAN_OUT_SQL = f"""
WITH {sql.USAGE}, {sql.UPDATES},
changes AS (
    SELECT feature_id, sum(delta) AS delta FROM updates WHERE model_name = 'live' GROUP BY ALL)
SELECT source_id, feature_id, delta FROM usage JOIN changes USING (feature_id)
"""


def model_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the slice of the live model used by each source, in blocks of 512 weights."""
    entries = read_table(spark, data_dir, "feature_entries")
    slices = index.model_slices(
        entries, read_live_weights(spark, data_dir), "source_id", 512
    )
    # Sort by source so single-source reads can skip data using Parquet min/max statistics.
    sort_cols = ["source_id", "block_no"]
    sorted_slices = slices.repartitionByRange(*sort_cols).sortWithinPartitions(
        sort_cols
    )
    return write_table(sorted_slices, output or new_output_path(spark, "model_slices"))


MODEL_SLICES_SQL = f"""
WITH {sql.USAGE}, {sql.WEIGHTS},
slots AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY feature_id) - 1 AS slot
    FROM usage JOIN live USING (feature_id))
SELECT source_id, (slot // 512)::INT AS block_no, list(feature_id ORDER BY slot) AS feature_ids,
    list(weight ORDER BY slot) AS weights
FROM slots GROUP BY ALL
"""
