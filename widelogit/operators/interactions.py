"""Screen for pairwise feature interactions that would improve a linear model.

A sample with ``k`` features has ``k(k-1)/2`` pairs, so two exact pruning rules are applied first:

* Both features of a frequent pair must be frequent, so infrequent features are dropped.
* The longest samples are too few to reach the minimum support on their own. They are only matched
  against candidate pairs with enough support in the other samples to still reach the threshold.

The remaining pairs stream into a partial aggregation and are never collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import REGULARIZATION
from widelogit.functions.logistic import sigmoid
from widelogit.functions.values import sum_or_zero
from widelogit.operators.samples import explode_features, explode_with_first_flag
from widelogit.plans.layout import repartition_small_scan
from widelogit.plans.lookup import frequency_cutoff, prepare_join_side, lookup_join
from widelogit.storage.scratch import materialize

PAIR_COLUMNS = ["feature_a", "feature_b"]
SUM_COLUMNS = ["samples", "gradient", "curvature"]
# Below this many frequent features, enumerating a sample's pairs is cheaper than a candidate join.
LONG_SAMPLE_THRESHOLD = 256


def screen_pairs(
    samples: DataFrame,
    weights: DataFrame,
    min_samples: int,
    regularization: float = REGULARIZATION,
) -> DataFrame:
    """Score every pair ``feature_a < feature_b`` that occurs in at least ``min_samples`` samples.

    A pair's value in a sample is the product of the two features' summed values. ``gradient`` and
    ``curvature`` are those of the objective with respect to a new weight on that value, evaluated
    at 0, and ``gain`` is the estimated reduction in the objective from one Newton step. Samples
    must be unique and labelled 0 or 1.
    """
    if min_samples < 1:
        raise ValueError("min_samples must be positive")
    vectors = materialize(
        _build_frequent_feature_vectors(samples, weights, min_samples)
    )
    length_threshold = max(
        LONG_SAMPLE_THRESHOLD, frequency_cutoff(vectors, "length", min_samples // 2)
    )
    is_long = F.col("length") >= length_threshold

    pair_stats = _aggregate_pairs(
        _enumerate_pairs(repartition_small_scan(vectors.filter(~is_long), "sample_id"))
    )
    if long_sample_count := vectors.filter(is_long).count():
        candidates = materialize(
            pair_stats.filter(F.col("samples") >= min_samples - long_sample_count)
        )
        long_sample_stats = _aggregate_pairs(
            _match_candidate_pairs(
                vectors.filter(is_long), candidates.select(PAIR_COLUMNS)
            )
        )
        agg_exprs = [F.sum(name).alias(name) for name in SUM_COLUMNS]
        pair_stats = (
            candidates.unionByName(long_sample_stats)
            .groupBy(PAIR_COLUMNS)
            .agg(*agg_exprs)
        )
    return (
        pair_stats.filter(F.col("samples") >= min_samples)
        .withColumn("curvature", F.col("curvature") + regularization * F.col("samples"))
        .withColumn(
            "gain", F.try_divide(F.col("gradient") ** 2, 2 * F.col("curvature"))
        )
    )


def _build_frequent_feature_vectors(
    samples: DataFrame, weights: DataFrame, min_samples: int
) -> DataFrame:
    """Return scored samples with at least two frequent features, and those features in id order."""
    frequent_features = (
        explode_with_first_flag(samples.select("features"))
        .groupBy("feature_id")
        .agg((F.count_if("is_first") >= min_samples).alias("is_frequent"))
        .filter("is_frequent")
    )
    feature_lookup = materialize(
        weights.select("feature_id", "weight").join(
            frequent_features, "feature_id", "full"
        )
    )
    entries = explode_features(samples.select("sample_id", "label", "features"))

    # Infrequent features only contribute to the margin, so group them under a null feature_id.
    frequent_id = F.when(F.col("is_frequent"), F.col("feature_id")).alias("feature_id")
    product = F.col("value") * F.col("weight")
    frequent_entry = F.when(F.isnotnull("feature_id"), F.struct("feature_id", "value"))
    p = F.col("probability")
    return (
        lookup_join(entries, feature_lookup, "left")
        .groupBy("sample_id", "label", frequent_id)
        .agg(F.sum("value").alias("value"), F.sum(product).alias("product"))
        .groupBy("sample_id", "label")
        .agg(
            sigmoid(sum_or_zero("product")).alias("probability"),
            F.sort_array(F.collect_list(frequent_entry)).alias("held"),
        )
        .select(
            "sample_id",
            (F.col("label") - p).alias("residual"),
            (p * (1 - p)).alias("variance"),
            F.col("held.feature_id").alias("ids"),
            F.col("held.value").alias("values"),
            F.size("held").alias("length"),
        )
        .filter(F.col("length") >= 2)
    )


def _explode_features(vectors: DataFrame, suffix: str) -> DataFrame:
    """Explode vectors into rows with ``slot``, ``feature_<suffix>`` and ``value_<suffix>``."""
    exploded = vectors.select(
        "*", F.posexplode("ids").alias("slot", f"feature_{suffix}")
    )
    return exploded.withColumn(f"value_{suffix}", F.get("values", "slot"))


def _enumerate_pairs(vectors: DataFrame) -> DataFrame:
    """Pair each feature with every preceding feature in its vector."""
    features_b = _explode_features(vectors, "b")
    return _explode_features(
        features_b.withColumn("ids", F.slice("ids", 1, "slot")).drop("slot"), "a"
    )


def _match_candidate_pairs(vectors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate pairs that occur in each vector."""
    features_a = _explode_features(vectors, "a").drop("ids", "values")
    features_b = _explode_features(vectors, "b").select(
        "sample_id", "feature_b", "value_b"
    )
    return features_a.join(prepare_join_side(candidates), "feature_a").join(
        features_b, ["sample_id", "feature_b"]
    )


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    value = F.col("value_a") * F.col("value_b")
    return pairs.groupBy(PAIR_COLUMNS).agg(
        F.count("*").alias("samples"),
        F.sum(F.col("residual") * value).alias("gradient"),
        F.sum(F.col("variance") * value * value).alias("curvature"),
    )
