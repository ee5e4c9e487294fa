"""Gradient computation and single-step gradient descent for the training objective.

The objective is the summed loss plus ``reg / 2 * weight ** 2`` for every stored entry, so a
feature is penalized once per occurrence. Gradients here are negated (the descent direction) and
are added to the weights. For many steps over the same samples, ``widelogit.training`` is faster.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.defaults import REGULARIZATION
from widelogit.functions.logistic import margin_loss, sigmoid
from widelogit.functions.values import sum_or_zero
from widelogit.operators.models import ModelSet, Panel
from widelogit.operators.products import (
    compact_features,
    filter_feature_rows,
    feature_sums,
    filter_total_rows,
)
from widelogit.operators.samples import explode_features
from widelogit.operators.scoring import margins
from widelogit.plans.lookup import lookup_join
from widelogit.storage.scratch import materialize


class StepResult(NamedTuple):
    """The weights after a gradient step and the summed loss before it."""

    weights: DataFrame
    loss: float


def regularized_gradient(
    loss_gradient: Column, entry_count: Column, weight: Column, reg: float
) -> Column:
    """Apply L2 regularization to ``loss_gradient``, a feature's sum of ``residual * value``."""
    return loss_gradient - reg * entry_count * weight


def entry_gradients(
    samples: DataFrame, weights: DataFrame, reg: float = REGULARIZATION
) -> DataFrame:
    """Return one row per valid entry of labelled samples, with its ``gradient`` contribution."""
    entries = lookup_join(
        explode_features(samples), weights.select("feature_id", "weight"), "left"
    )
    value = F.col("value")
    weight = F.zeroifnull("weight")
    margin = F.sum(value * weight).over(Window.partitionBy("sample_id"))
    gradient = (F.col("label") - sigmoid(margin)) * value - reg * weight
    return entries.select(
        "sample_id", "entry_no", "feature_id", gradient.alias("gradient")
    )


def feature_gradients(
    samples: DataFrame,
    weights: DataFrame,
    reg: float = REGULARIZATION,
    group: Sequence[str] = (),
) -> DataFrame:
    """Compute ``entries`` and ``gradient`` for each observed feature, overall or per group.

    Equivalent to summing ``entry_gradients``, but avoids shuffling individual entries.
    """
    loss_gradients = filter_feature_rows(
        _unregularized_gradients(samples, weights, 0.0, group)
    )
    gradient = regularized_gradient(
        F.col("pull"), F.col("entries"), F.zeroifnull("weight"), reg
    )
    return loss_gradients.join(
        weights.select("feature_id", "weight"), "feature_id", "left"
    ).select(*group, "feature_id", "entries", gradient.alias("gradient"))


def feature_updates(gradients: DataFrame, step_size: float) -> DataFrame:
    """Compute ``entries`` and ``delta`` per feature from per-entry or pre-aggregated gradients."""
    entry_count = F.sum("entries") if "entries" in gradients.columns else F.count("*")
    delta = step_size * F.sum("gradient")
    return gradients.groupBy("feature_id").agg(
        entry_count.alias("entries"), delta.alias("delta")
    )


def gd_step(
    samples: DataFrame,
    weights: DataFrame,
    step_size: float,
    reg: float = REGULARIZATION,
    new_weight: float | None = None,
) -> StepResult:
    """Run one synchronous full-batch gradient descent step on labelled samples.

    Features missing from the model get weight 0 and are not added to it. If ``new_weight`` is
    given, they are instead added with that initial weight.
    """
    weights = weights.select("feature_id", "weight")
    loss_gradients = _unregularized_gradients(samples, weights, new_weight or 0.0, ())
    weight = F.coalesce("weight", F.lit(new_weight))
    gradient = F.zeroifnull(
        regularized_gradient(F.col("pull"), F.col("entries"), weight, reg)
    )
    updated = materialize(
        weights.join(loss_gradients, "feature_id", "full").select(
            "feature_id", (weight + step_size * gradient).alias("weight"), "loss"
        )
    )
    loss = sum(row.loss for row in filter_total_rows(updated).collect())
    return StepResult(
        filter_feature_rows(updated).filter(F.isnotnull("weight")).drop("loss"),
        float(loss),
    )


def convergence_check(
    samples: DataFrame, models: ModelSet, reg: float = REGULARIZATION
) -> DataFrame:
    """Compute each model's ``penalty``, ``objective`` and gradient norms (L2 and max)."""

    def compute_feature_terms(panel: Panel) -> DataFrame:
        sample_margins = panel.margins(samples.select("sample_id", "features"))
        sums = _aggregate_gradients_and_loss(
            samples, sample_margins, [f"{w}_" for w in panel.names]
        )
        sums = sums.join(panel.weights, "feature_id", "left")
        entry_count = F.col("entries")
        return sums.select(
            panel.stack(
                loss=lambda w: F.col(f"{w}_loss"),
                penalty=lambda w: reg / 2 * entry_count * F.col(w) * F.col(w),
                gradient=lambda w: regularized_gradient(
                    F.col(f"{w}_pull"), entry_count, F.zeroifnull(w), reg
                ),
            )
        )

    gradient = F.col("gradient")
    summary = (
        models.map_panels(compute_feature_terms)
        .groupBy("model_name")
        .agg(
            F.sum("penalty").alias("penalty"),
            (F.sum("loss") + sum_or_zero("penalty")).alias("objective"),
            F.sqrt(F.sum(gradient * gradient)).alias("gradient_norm"),
            F.max(F.abs(gradient)).alias("gradient_max"),
        )
    )
    return models.complete(summary, summary.columns[1:])


def _unregularized_gradients(
    samples: DataFrame, weights: DataFrame, default_weight: float, group: Sequence[str]
) -> DataFrame:
    sample_margins = margins(
        samples.select("sample_id", "features"), weights, default_weight
    )
    return _aggregate_gradients_and_loss(samples, sample_margins, [""], group)


def _aggregate_gradients_and_loss(
    samples: DataFrame,
    sample_margins: DataFrame,
    prefixes: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``entries`` and, per prefix, the unregularized gradient (``pull``) and ``loss``."""
    margin_cols = {prefix: F.col(f"{prefix}margin") for prefix in prefixes}
    residuals = {
        f"{p}residual": F.col("label") - sigmoid(margin_cols[p]) for p in prefixes
    }
    loss_gradients = {
        f"{p}pull": F.col(f"{p}residual") * F.col("value") for p in prefixes
    }
    losses = {f"{p}loss": margin_loss(margin_cols[p]) for p in prefixes}
    scored = (
        compact_features(samples)
        .join(sample_margins, "sample_id")
        .withColumns(residuals)
    )
    return feature_sums(scored, {"entries": F.lit(1), **loss_gradients}, losses, group)
