"""Label handling and conversion between vector-per-sample and row-per-entry sparse formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.functions.times import utc_day
from widelogit.functions.values import binary_label, is_finite, is_valid_entry


def normalize_labels(samples: DataFrame, strict: bool = True) -> DataFrame:
    """Map label -1 to 0. Labels other than 1, 0 and -1 raise if ``strict``, else pass through."""
    label = F.col("label")
    fallback = (
        F.raise_error(F.format_string("label %s is not binary", label))
        if strict
        else label
    )
    return samples.withColumn("label", F.coalesce(binary_label(label), fallback))


def labelled(samples: DataFrame) -> DataFrame:
    """Return the samples with a valid binary label, normalized to 0 or 1."""
    label = F.col("label")
    return samples.filter(label.isin(1, 0, -1)).withColumn("label", binary_label(label))


def filter_unlabelled(samples: DataFrame) -> DataFrame:
    """Return the samples that ``labelled`` excludes: those with a null or non-binary label."""
    return samples.filter(F.isnull("label") | ~F.col("label").isin(1, 0, -1))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``sample_id``, assuming duplicates are identical rows."""
    return feed.dropDuplicates(["sample_id"])


def with_event_day(feed: DataFrame) -> DataFrame:
    """Keep samples with a non-null ``event_time`` and add its UTC date as ``event_day``."""
    return feed.filter(F.isnotnull("event_time")).withColumn(
        "event_day", utc_day("event_time")
    )


def sample_metadata_columns(samples: DataFrame) -> list[str]:
    """Return the names of all columns except the ``features`` vector."""
    return [name for name in samples.columns if name != "features"]


def explode_features(samples: DataFrame) -> DataFrame:
    """Return one row per valid entry, including duplicates and zeros, with the sample's metadata.

    ``entry_no`` is the entry's 0-based position in the stored vector.
    """
    metadata_cols = sample_metadata_columns(samples)
    entries = samples.select(
        *metadata_cols, F.posexplode("features").alias("entry_no", "entry")
    )
    return filter_valid_entries(
        entries.select(*metadata_cols, "entry_no", "entry.feature_id", "entry.value")
    )


def explode_with_first_flag(samples: DataFrame) -> DataFrame:
    """Return one row per valid entry, with ``is_first`` true once per sample and feature.

    Counting flagged rows gives the number of samples containing a feature, without the shuffle
    that a distinct would require.
    """
    # Sorting a vector makes each feature's finite values adjacent.
    sorted_vectors = samples.withColumn("features", F.sort_array("features"))
    exploded = sorted_vectors.select(
        "*", F.posexplode_outer("features").alias("_slot", "_entry")
    )
    prev_entry = F.get("features", F.col("_slot") - 1)
    is_duplicate = (prev_entry["feature_id"] == F.col("_entry.feature_id")) & is_finite(
        prev_entry["value"]
    )
    is_first = F.coalesce(~is_duplicate, F.lit(True)).alias("is_first")
    return filter_valid_entries(
        exploded.select(*sample_metadata_columns(samples), "_entry.*", is_first)
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null ``feature_id`` and a finite value."""
    return entries.filter(is_valid_entry())


def pack_vectors(entries: DataFrame, *group: str) -> DataFrame:
    """Collect each group's valid entries into a sorted ``features`` vector, keeping duplicates.

    Each vector must fit in one row, so split potentially large groups into blocks first, as
    ``model_slices`` does. A group without valid entries gets an empty vector.
    """
    valid_entry = F.when(is_valid_entry(), F.struct("feature_id", "value"))
    return entries.groupBy(*group).agg(
        F.sort_array(F.collect_list(valid_entry)).alias("features")
    )
