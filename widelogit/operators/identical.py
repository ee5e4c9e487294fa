"""Detect and merge duplicate features, whose values are identical in every sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelogit.operators.samples import explode_features

# Number of sums of 32-bit hashes in a feature's fingerprint.
FINGERPRINT_SUMS = 4


def merge_identical(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Group features whose valid entries form the same multiset of ``(sample_id, value)`` pairs.

    Each feature gets its number of ``entries``, the smallest id in its group as
    ``representative_id``, the ``group_size`` and a ``merged_weight``: the group's summed weight for
    the representative and 0 for the others. The merged weights preserve every sample's margin.

    Features are compared by sums of hashes, which are aggregated before the shuffle, so their
    entries are never collected. Two distinct features collide with probability about 2 ** -128.
    """
    # Adding zero normalizes -0.0 to 0.0. Signed hashes tend to cancel, so sums avoid overflow.
    hash_cols = "sample_id", F.col("value") + 0.0
    hashes = [
        F.shiftright(F.xxhash64(F.lit(seed), *hash_cols), 32)
        for seed in range(FINGERPRINT_SUMS)
    ]
    fingerprints = explode_features(samples.select("sample_id", "features")).groupBy(
        "feature_id"
    )
    fingerprints = fingerprints.agg(
        F.count("*").alias("entries"), F.array(*map(F.sum, hashes)).alias("fingerprint")
    )
    # Identical features co-occur, so no window partition is larger than one sample's vector.
    window = Window.partitionBy("entries", "fingerprint")
    representative_id = F.min("feature_id").over(window)
    merged_weight = F.when(
        F.col("feature_id") == representative_id, F.sum("weight").over(window)
    )
    return fingerprints.join(
        weights.select("feature_id", "weight"), "feature_id", "left"
    ).select(
        "feature_id",
        "entries",
        representative_id.alias("representative_id"),
        F.count("*").over(window).alias("group_size"),
        F.coalesce(merged_weight, F.lit(0.0)).alias("merged_weight"),
    )
