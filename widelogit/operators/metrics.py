"""Exact evaluation metrics for scored samples: rows with a 0/1 ``label`` and a ``margin``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.functions.logistic import predict_class, margin_loss
from widelogit.operators.models import ModelSet
from widelogit.operators.scoring import sample_loss
from widelogit.plans.windows import running_totals, top_k

# Margins and losses are rounded to this precision before ranking, so that floating-point
# summation order does not affect ties.
RANKING_DECIMALS = 6


def confusion_matrix(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall for each group."""
    actual = F.col("label") == 1
    predicted = predict_class(F.col("margin")) == 1
    true_positives = F.count_if(predicted & actual)
    return scored.groupBy(*group).agg(
        true_positives.alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.try_divide(F.count_if(predicted == actual), F.count("*")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(actual)).alias("recall"),
    )


def threshold_curve(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute each group's ROC and precision-recall curves, with one point per distinct margin."""
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    return _count_by_threshold(scored, group).select(
        *group,
        F.col("running_points").alias("point_no"),
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, "total_positives").alias("recall"),
        F.try_divide(false_positives, "total_negatives").alias("false_positive_rate"),
    )


def ranking_quality(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute class counts, ``mean_loss`` and exact ``auc`` for each group.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half,
    and is null unless both classes are present. It is derived from cumulative class counts, so no
    pairs are generated.
    """
    positives_ranked_higher = F.col("running_positives") - F.col("positives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = F.sum(F.col("negatives") * positives_ranked_higher)
    return (
        _count_by_threshold(scored, group)
        .groupBy(*group)
        .agg(
            (positives + negatives).alias("samples"),
            positives.alias("positives"),
            negatives.alias("negatives"),
            (F.sum("loss") / (positives + negatives)).alias("mean_loss"),
            F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "auc"
            ),
        )
    )


def compare_models(
    samples: DataFrame,
    models: ModelSet,
    baseline: str,
    challenger: str,
    group: Sequence[str],
) -> DataFrame:
    """Run a paired comparison of two models on the same labelled samples, per group.

    ``standard_error`` is that of the difference in mean loss. ``gained`` counts the samples only
    the challenger classifies correctly, and ``lost`` those only the baseline classifies correctly.
    """
    panel = models.panel([baseline, challenger])
    baseline_margin, challenger_margin = (F.col(f"{w}_margin") for w in panel.names)
    loss_diff_stddev = F.stddev_samp(
        margin_loss(challenger_margin) - margin_loss(baseline_margin)
    )
    return (
        panel.margins(samples.select("sample_id", "label", "features", *group))
        .groupBy(*group)
        .agg(
            F.count("*").alias("samples"),
            F.avg(margin_loss(baseline_margin)).alias("baseline_loss"),
            F.avg(margin_loss(challenger_margin)).alias("challenger_loss"),
            F.try_divide(loss_diff_stddev, F.sqrt(F.count("*"))).alias(
                "standard_error"
            ),
            F.count_if(
                _is_correct(challenger_margin) & ~_is_correct(baseline_margin)
            ).alias("gained"),
            F.count_if(
                _is_correct(baseline_margin) & ~_is_correct(challenger_margin)
            ).alias("lost"),
        )
    )


def hardest_samples(scored: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` samples with the highest ``loss`` per group, breaking ties by lowest id."""
    order_by = [F.round("loss", RANKING_DECIMALS).desc(), "sample_id"]
    return top_k(sample_loss(scored), group, order_by, k)


def _count_by_threshold(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute class counts per distinct margin, with running totals in descending margin order."""
    threshold = F.round("margin", RANKING_DECIMALS).alias("threshold")
    counts = scored.groupBy(*group, threshold).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.sum(margin_loss(F.col("margin"))).alias("loss"),
    )
    terms = {
        "points": F.lit(1),
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
    }
    return running_totals(counts, group, [F.desc("threshold")], terms)


def _is_correct(margin: Column) -> Column:
    return predict_class(margin) == F.col("label")
