"""Feature attribution for models, individual predictions and held-out loss."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelogit.functions.logistic import margin_loss
from widelogit.functions.values import sum_or_zero, filter_valid_features
from widelogit.operators.models import filter_finite_weights
from widelogit.operators.products import sample_sums
from widelogit.operators.samples import explode_features, sample_metadata_columns
from widelogit.operators.scoring import attach_weights
from widelogit.plans.layout import create_local_table, task_count
from widelogit.plans.windows import top_k

# Contributions are rounded to this precision for ranking, so summation order cannot break a tie.
STRENGTH_DECIMALS = 9
# A task buffers its entries several times: to aggregate duplicates and for each window's sort.
ENTRIES_PER_TASK = 500_000


class PruningResult(NamedTuple):
    """The weights retained at the selected cutoff, and one report row per evaluated cutoff."""

    weights: DataFrame
    report: DataFrame


def top_weights(
    models: DataFrame, samples: DataFrame, k: int, min_support: int
) -> DataFrame:
    """Return the ``k`` largest weights per model and sign among features meeting ``min_support``."""
    feature_id = F.explode(
        F.array_distinct(filter_valid_features()["feature_id"])
    ).alias("feature_id")
    support = (
        samples.select(feature_id)
        .groupBy("feature_id")
        .agg(F.count("*").alias("support"))
    )
    weight = F.col("weight")
    candidates = (
        filter_finite_weights(models)
        .filter(weight != 0)
        .join(support.filter(F.col("support") >= min_support), "feature_id")
        .withColumn("direction", F.when(weight > 0, "positive").otherwise("negative"))
    )
    ranked = top_k(
        candidates, ["model_name", "direction"], [F.abs(weight).desc(), "feature_id"], k
    )
    return ranked.select(
        "model_name", "direction", "place", "feature_id", "weight", "support"
    )


def compute_contributions(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each non-zero weight's margin ``contribution`` per sample, summing duplicate ids.

    The result is partitioned by sample, so windows over a sample need no further shuffle.
    """
    entries = attach_weights(
        explode_features(samples), weights.filter(F.col("weight") != 0)
    )
    entry_count = samples.agg(sum_or_zero(F.array_size("features.value"))).first()[0]
    return (
        entries.repartition(
            task_count(samples.sparkSession, entry_count, ENTRIES_PER_TASK), "sample_id"
        )
        .groupBy(*sample_metadata_columns(samples), "feature_id")
        .agg((F.first("weight") * F.sum("value")).alias("contribution"))
    )


def explain_predictions(samples: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Return each sample's top ``k`` features by absolute contribution to the margin."""
    magnitude = F.round(F.abs("contribution"), STRENGTH_DECIMALS)
    contributions = compute_contributions(
        samples.select("sample_id", "features"), weights
    )
    order = [F.desc("strength"), "feature_id"]
    ranked = top_k(
        contributions.withColumn("strength", magnitude), ["sample_id"], order, k
    )
    return ranked.filter(F.col("strength") > 0).select(
        "sample_id", "place", "feature_id", "contribution"
    )


def feature_ablation(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the loss with and without each feature, over the labelled samples that contain it.

    The margin is linear, so the ablated margin is the sum of the preceding and following
    contributions, and one pass covers every feature. Subtracting from the total instead would
    cause catastrophic cancellation when one term is very large.
    """
    contributions = compute_contributions(
        samples.select("sample_id", "label", "features"), weights
    )
    sample_window = Window.partitionBy("sample_id")
    total = F.sum("contribution")
    prefix_sum, suffix_sum = (
        F.zeroifnull(
            total.over(
                sample_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        for order in (F.asc("feature_id"), F.desc("feature_id"))
    )
    return (
        contributions.withColumns(
            {"margin": total.over(sample_window), "others": prefix_sum + suffix_sum}
        )
        .groupBy("feature_id")
        .agg(
            F.count("*").alias("samples"),
            F.sum(margin_loss(F.col("margin"))).alias("loss_with"),
            F.sum(margin_loss(F.col("others"))).alias("loss_without"),
        )
    )


def prune_model(
    samples: DataFrame, weights: DataFrame, cutoffs: Sequence[float], tolerance: float
) -> PruningResult:
    """Prune weights at the largest magnitude cutoff within the relative loss ``tolerance``.

    All cutoffs, including a baseline of 0, are evaluated in one pass over the labelled samples.
    """
    cutoffs = sorted({0.0, *map(float, cutoffs)})
    cutoff_filters = [F.abs("weight") >= cutoff for cutoff in cutoffs]
    product = F.col("value") * F.col("weight")
    terms = {
        f"margin_{index}": F.when(condition, product)
        for index, condition in enumerate(cutoff_filters)
    }

    weight_counts = weights.agg(*map(F.count_if, cutoff_filters)).first()
    scored = sample_sums(
        samples.select("sample_id", "label", "features"),
        weights,
        terms,
        weight_counts[0],
    )
    losses = scored.agg(
        *(sum_or_zero(margin_loss(F.col(name))) for name in terms)
    ).first()

    eligible_cutoffs = [
        c for c, loss in zip(cutoffs, losses) if loss <= (1 + tolerance) * losses[0]
    ]
    best_cutoff = max(eligible_cutoffs, default=0.0)
    report = create_local_table(
        samples.sparkSession,
        zip(
            cutoffs,
            weight_counts,
            losses,
            (cutoff == best_cutoff for cutoff in cutoffs),
        ),
        "cutoff double, weights_kept bigint, loss double, is_chosen boolean",
    )
    return PruningResult(weights.filter(F.abs("weight") >= best_cutoff), report)
