"""Full-batch gradient descent for one or more models that share passes over the data."""

import functools
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import INITIAL_WEIGHT, REGULARIZATION, STEP_DECAY
from widelogit.functions.logistic import cross_entropy, sigmoid
from widelogit.functions.parameters import runtime_parameter
from widelogit.functions.values import sum_or_zero
from widelogit.operators.gradients import regularized_gradient
from widelogit.operators.products import filter_feature_rows, filter_total_rows
from widelogit.plans.layout import create_local_table
from widelogit.storage.scratch import RollingCheckpoints
from widelogit.storage.written import Checkpoints
from widelogit.training.matrix import SampleMatrix

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LearnerConfig:
    """Training configuration for one model.

    Attributes:
        step_size: the initial step size, as a number or a column of the initial state.
        reg: the L2 penalty per stored entry.
        label: SQL expression for a sample's 0/1 target.
        held_out: SQL predicate selecting samples that are evaluated but excluded from training.
    """

    step_size: float | Column
    reg: float = REGULARIZATION
    label: str = "label"
    held_out: str | None = None


class IterationResult(NamedTuple):
    """An iteration's state and the losses evaluated at that state, one row per group."""

    iteration: int
    state: DataFrame
    losses: DataFrame


@dataclass
class _LearnerExpressions:
    """Named column expressions for all learners, in the order a pass evaluates them."""

    margin_weights: dict[str, Column] = field(default_factory=dict)
    probabilities: dict[str, Column] = field(default_factory=dict)
    losses: dict[str, Column] = field(default_factory=dict)
    pulls: dict[str, Column] = field(default_factory=dict)
    steps: dict[str, Column] = field(default_factory=dict)

    def add(self, i: int, learner: LearnerConfig, entry_count: Column) -> None:
        """Add the expressions for learner ``i``, given its training entry count per feature."""
        label = F.expr(learner.label)
        held_out = F.expr(learner.held_out or "false")
        weight = F.col(f"weight_{i}")
        probability = F.col(f"probability_{i}")
        loss = cross_entropy(label, probability)
        gradient = regularized_gradient(
            F.col(f"pull_{i}"), entry_count, weight, learner.reg
        )

        self.margin_weights[f"margin_{i}"] = weight
        self.probabilities[f"probability_{i}"] = sigmoid(F.col(f"margin_{i}"))
        self.losses[f"loss_{i}"] = F.when(held_out, 0.0).otherwise(loss)
        if learner.held_out:
            self.losses[f"held_out_loss_{i}"] = F.when(held_out, loss).otherwise(0.0)
        self.pulls[f"pull_{i}"] = F.when(
            ~held_out, (label - probability) * F.col("value")
        )
        self.steps[f"weight_{i}"] = learner.step_size * F.zeroifnull(gradient)


class GradientDescent:
    """Gradient descent with an exponentially decaying step size.

    ``state`` has one row per feature, with learner ``i``'s weight in ``weight_<i>``. Loss
    DataFrames hold its totals in ``loss_<i>`` and, if it has a holdout set, ``held_out_loss_<i>``.
    A weight starts at ``init``, or stays null (treated as 0) if the learner never trains on that
    feature.

    ``start`` may extend the matrix's ``features`` with extra rows and pass-through columns. Its
    non-null ``weight`` values override ``init``. Each update is written to ``checkpoints``; by
    default the current and previous states remain readable.

    Without ``start``, ``checkpoints`` or a holdout set, the initial state is built lazily.
    ``advance`` skips it: its first update discovers the features while aggregating their gradients.
    """

    def __init__(
        self,
        matrix: SampleMatrix,
        learners: Sequence[LearnerConfig],
        *,
        decay: float = STEP_DECAY,
        init: float = INITIAL_WEIGHT,
        start: DataFrame | None = None,
        first_iteration: int = 0,
        checkpoints: Checkpoints | None = None,
    ):
        self._matrix = matrix
        self._decay = decay
        self._init = float(init)
        self._checkpoints = checkpoints or RollingCheckpoints(keep=2)
        self.iteration = first_iteration
        self._start_from = functools.partial(
            _build_initial_state, matrix, learners, init
        )
        if (
            start is None
            and checkpoints is None
            and not any(config.held_out for config in learners)
        ):
            self._state = None
            entry_counts = [F.col("entries")] * len(learners)
        else:
            self._state, entry_counts = self._start_from(start)
        self._formulas = _LearnerExpressions()
        for i, (learner, entry_count) in enumerate(zip(learners, entry_counts)):
            self._formulas.add(i, learner, entry_count)

    @property
    def state(self) -> DataFrame:
        """The features with their current weights."""
        if self._state is None:
            self._state, _ = self._start_from(None)
        return self._state

    def run(self, iterations: int) -> Iterator[IterationResult]:
        """Yield losses until ``iterations`` is reached, updating the weights between iterations."""
        while self.iteration < iterations - 1:
            yield self.update()
        if self.iteration < iterations:
            yield IterationResult(self.iteration, self.state, self.losses())

    def advance(self, num_updates: int) -> None:
        """Apply ``num_updates`` updates without computing losses."""
        for _ in range(num_updates):
            self.update(measure=False)

    def update(self, measure: bool = True) -> IterationResult:
        """Apply one update in a single pass and return the pre-update state and losses."""
        exprs = self._formulas
        losses = exprs.losses if measure else {}
        current_state = self.state if measure else self._state
        aggregated_df = self._matrix.accumulate(
            current_state, self._scored(current_state), exprs.pulls, losses
        )
        if current_state is None:
            aggregated_df, _ = self._start_from(aggregated_df)
        decay_factor = runtime_parameter(self._decay**self.iteration)
        new_weights = {
            weight: F.col(weight) + decay_factor * step
            for weight, step in exprs.steps.items()
        }
        updated_df = aggregated_df.withColumns(new_weights).drop(*exprs.pulls)
        state, totals = checkpoint_pass(
            self._matrix, self._checkpoints, updated_df, list(losses)
        )
        result = IterationResult(self.iteration, self.state, totals)
        self._state = state
        self.iteration += 1
        return result

    def losses(self) -> DataFrame:
        """Return the current state's losses; read them before the matrix is released."""
        sums = [
            sum_or_zero(loss).alias(name)
            for name, loss in self._formulas.losses.items()
        ]
        return self._scored(self.state).groupBy(self._matrix.group).agg(*sums)

    def _scored(self, state: DataFrame | None) -> DataFrame:
        weights = self._formulas.margin_weights
        if state is None:
            weights = dict.fromkeys(weights, F.lit(self._init))
        return self._matrix.margins(state, weights).withColumns(
            self._formulas.probabilities
        )


def checkpoint_pass(
    matrix: SampleMatrix,
    checkpoints: Checkpoints,
    aggregated_df: DataFrame,
    loss_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint a pass's aggregates and return the new state and the loss DataFrame.

    An ungrouped model's losses are observed during the write, so reading them triggers no Spark
    job. A pass that discovers the features computes no losses and is saved as the feature table.
    """
    metrics = (
        [] if matrix.group else [sum_or_zero(name).alias(name) for name in loss_columns]
    )
    if matrix.has_features:
        saved_df = checkpoints.save(
            aggregated_df, measures=metrics, bucket_by=matrix.state_buckets
        )
    else:
        saved_df = matrix.save_features(aggregated_df)
    if metrics:
        schema = ", ".join(f"{name} double" for name in loss_columns)
        totals = create_local_table(matrix.spark, [checkpoints.measured], schema)
    else:
        totals = filter_total_rows(saved_df).select(*matrix.group, *loss_columns)
    return filter_feature_rows(saved_df).drop(*loss_columns), totals


def select_weights(state: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` followed by the first learner's ``(feature_id, weight)``."""
    weight = F.col("weight_0")
    return state.filter(weight.isNotNull()).select(
        *columns, "feature_id", weight.alias("weight")
    )


def read_losses(losses: DataFrame) -> dict[str, float]:
    """Collect an ungrouped loss DataFrame into a dict; losses are 0 if there were no samples."""
    rows = losses.collect()
    return rows[0].asDict() if rows else dict.fromkeys(losses.columns, 0.0)


def report_loss(iteration: int, losses: DataFrame) -> float:
    """Return the first learner's loss and log it so that long runs can be monitored."""
    loss = read_losses(losses)["loss_0"]
    logger.info("iteration %d: loss %.12g", iteration, loss)
    return loss


def _build_initial_state(
    matrix: SampleMatrix,
    learners: Sequence[LearnerConfig],
    init: float,
    start: DataFrame | None,
) -> tuple[DataFrame, list[Column]]:
    """Return the initial state and each learner's column of training entry counts per feature."""
    splits = {
        config.held_out: f"entries_{i}"
        for i, config in enumerate(learners)
        if config.held_out
    }
    if start is None:
        terms = {
            name: (~F.expr(held_out)).cast("int") for held_out, name in splits.items()
        }
        start = matrix.feature_table(terms) if terms else matrix.features
    elif splits:
        raise ValueError(
            "learners that hold samples out cannot be given a starting state"
        )

    entry_counts = [
        F.col(splits.get(learner.held_out, "entries")) for learner in learners
    ]
    start_weight = F.col("weight") if "weight" in start.columns else F.lit(None)
    weights = {
        f"weight_{i}": F.coalesce(start_weight, F.when(entry_count > 0, float(init)))
        for i, entry_count in enumerate(entry_counts)
    }
    return start.withColumns(weights).drop("weight"), entry_counts
