"""Map sparse feature ids to contiguous ids that can index a weight array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.functions.values import is_finite
from widelogit.operators.index import group_vocabulary
from widelogit.operators.samples import explode_features, sample_metadata_columns
from widelogit.plans.lookup import lookup_join


def build_feature_dictionary(samples: DataFrame) -> DataFrame:
    """Assign a contiguous ``compact_id``, in id order, to each ``feature_id`` with a valid entry."""
    entries = explode_features(samples.select(F.lit(0).alias("dataset"), "features"))
    vocabulary = group_vocabulary(entries, "dataset")
    return vocabulary.select("feature_id", F.col("slot").alias("compact_id"))


def remap_feature_ids(
    samples: DataFrame, dictionary: DataFrame, dictionary_size: int | None = None
) -> DataFrame:
    """Replace each vector with compact ``feature_ids`` and ``feature_values``, preserving order.

    Valid entries whose feature is not in the dictionary are dropped and counted in
    ``unknown_entries``. Samples must be unique. Pass ``dictionary_size`` to avoid a count.
    """
    metadata_columns = sample_metadata_columns(samples)
    entries = samples.select(
        *metadata_columns, F.posexplode_outer("features").alias("entry_no", "entry")
    )
    valid_id = F.when(is_finite("entry.value"), F.col("entry.feature_id")).alias(
        "feature_id"
    )
    entries = entries.select(*metadata_columns, "entry_no", valid_id, "entry.value")

    matched_entry = F.when(
        F.isnotnull("compact_id"), F.struct("entry_no", "compact_id", "value")
    )
    unmatched_count = (F.count("feature_id") - F.count("compact_id")).cast("int")
    return (
        lookup_join(entries, dictionary, "left", max_table_rows=dictionary_size)
        .groupBy(metadata_columns)
        .agg(
            F.sort_array(F.collect_list(matched_entry)).alias("known"),
            unmatched_count.alias("unknown_entries"),
        )
        .select(
            *metadata_columns,
            F.col("known.compact_id").alias("feature_ids"),
            F.col("known.value").alias("feature_values"),
            "unknown_entries",
        )
    )
