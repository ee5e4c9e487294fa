"""Compute sample margins, probabilities and losses for a single model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import PROBABILITY_FLOOR
from widelogit.functions.logistic import cross_entropy, predict_class, sigmoid
from widelogit.functions.values import is_finite, sum_or_zero
from widelogit.operators.products import sample_sums
from widelogit.operators.samples import explode_features, filter_valid_entries
from widelogit.plans.layout import union_all
from widelogit.plans.lookup import lookup_join
from widelogit.plans.windows import running_totals


def attach_weights(entries: DataFrame, weights: DataFrame) -> DataFrame:
    """Join valid entries to their ``weight``, dropping features missing from the model."""
    return lookup_join(
        filter_valid_entries(entries), weights.select("feature_id", "weight")
    )


def entry_margins(entries: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each sample's ``margin`` and ``matched_entries`` from row-per-entry input."""
    product = F.when(is_finite("value"), F.col("value") * F.col("weight"))
    return (
        lookup_join(entries, weights.select("feature_id", "weight"), "left")
        .groupBy("sample_id")
        .agg(
            F.count(product).alias("matched_entries"),
            sum_or_zero(product).alias("margin"),
        )
    )


def margins(
    samples: DataFrame, weights: DataFrame, default_weight: float = 0.0
) -> DataFrame:
    """Replace each sample's vector with its ``margin``; unknown features use ``default_weight``."""
    product = F.col("value") * F.coalesce("weight", F.lit(default_weight))
    return sample_sums(
        samples, weights.select("feature_id", "weight"), {"margin": product}
    )


def predict(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace each sample's vector with its ``margin``, ``probability`` and ``prediction``."""
    margin = F.col("margin")
    outputs = {"probability": sigmoid(margin), "prediction": predict_class(margin)}
    return margins(samples, weights).withColumns(outputs)


def score(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace each sample's vector with its ``margin``, ``probability`` and ``residual``."""
    residual = F.col("label") - F.col("probability")
    return predict(samples, weights).drop("prediction").withColumn("residual", residual)


def sample_loss(scored: DataFrame, floor: float = PROBABILITY_FLOOR) -> DataFrame:
    """Add the cross-entropy ``loss`` to rows that have a ``label`` and a ``margin``."""
    return scored.withColumn(
        "loss", cross_entropy(F.col("label"), sigmoid(F.col("margin")), floor)
    )


def total_loss(scored: DataFrame, *group: str) -> DataFrame:
    """Count the ``samples`` and sum their ``loss``, overall or per group."""
    agg_exprs = F.count("*").alias("samples"), sum_or_zero("loss").alias("loss")
    return sample_loss(scored).groupBy(*group).agg(*agg_exprs)


def margins_as_of(
    samples: DataFrame, weights: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute each timestamped sample's ``margin`` using the weights as of its ``event_time``.

    Weights, updates and entries are unioned into one timeline per feature, where a running sum
    gives each entry its point-in-time weight. This avoids a join, and a skewed feature that occurs
    in every sample is split across many tasks. Features missing from the model always use weight 0.
    """
    samples = samples.filter(F.isnotnull("event_time"))
    initial_weights = weights.select("feature_id", F.col("weight").alias("delta"))
    deltas = (
        updates.filter(F.isnotnull("emitted_at"))
        .groupBy("feature_id", F.col("emitted_at").alias("time"))
        .agg(F.sum("delta").alias("delta"))
    )
    entries = explode_features(samples).select(
        "feature_id", F.col("event_time").alias("time"), "sample_id", "value"
    )
    # Relies on nulls sorting first: initial weights (null time) start the timeline, and updates
    # (null sample_id) must precede entries with the same timestamp.
    timeline = running_totals(
        union_all([initial_weights, deltas, entries]),
        ["feature_id"],
        ["time", "sample_id"],
        {"weight": F.zeroifnull("delta"), "openings": F.isnull("time").cast("int")},
    )
    product = F.when(
        F.col("running_openings") > 0, F.col("value") * F.col("running_weight")
    )
    products = timeline.filter(F.isnotnull("sample_id")).select(
        "sample_id", F.col("time").alias("event_time"), product.alias("product")
    )
    return (
        union_all([products, samples.select("sample_id", "event_time")])
        .groupBy("sample_id", "event_time")
        .agg(sum_or_zero("product").alias("margin"))
    )
