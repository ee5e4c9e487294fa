"""Mini-batch gradient descent, which updates the weights after each batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.defaults import INITIAL_WEIGHT, REGULARIZATION, STEP_DECAY
from widelogit.functions.logistic import cross_entropy, sigmoid
from widelogit.functions.parameters import runtime_parameter
from widelogit.operators.gradients import regularized_gradient
from widelogit.storage.scratch import RollingCheckpoints
from widelogit.storage.written import Checkpoints
from widelogit.training.descent import checkpoint_pass
from widelogit.training.fitting import TRAINING_COLUMNS
from widelogit.training.matrix import SampleMatrix


class MinibatchGradientDescent:
    """Train a single model one batch at a time, optionally warm-starting from ``weights``.

    A new feature is initialized to ``init`` and added to the model when it first occurs in a batch.
    """

    def __init__(
        self,
        matrix: SampleMatrix,
        weights: DataFrame | None = None,
        *,
        reg: float = REGULARIZATION,
        init: float = INITIAL_WEIGHT,
        checkpoints: Checkpoints | None = None,
    ):
        self._matrix = matrix
        self._checkpoints = checkpoints or RollingCheckpoints()
        self._weight = F.coalesce("weight", F.lit(init))
        self._gradient = regularized_gradient(
            F.col("pull"), F.col("visited"), self._weight, reg
        )
        if weights is None:
            self._state = matrix.features.withColumn(
                "weight", F.lit(None).cast("double")
            )
        else:
            self._state = matrix.features.join(weights, "feature_id", "full")

    @property
    def weights(self) -> DataFrame:
        """The current weights of the features seen so far."""
        return self._state.filter(F.isnotnull("weight")).select("feature_id", "weight")

    def visit(self, batch_filter: Column, step_size: float) -> DataFrame:
        """Run one update on the samples matching ``batch_filter`` and return their pre-update ``loss``."""
        label = F.col("label")
        probability = F.col("probability")
        scored = self._matrix.margins(
            self._state, {"margin": self._weight}, only=batch_filter
        )
        aggregated = self._matrix.accumulate(
            self._state,
            scored.withColumn("probability", sigmoid(F.col("margin"))),
            {"pull": (label - probability) * F.col("value"), "visited": F.lit(1)},
            {"loss": cross_entropy(label, probability)},
        )
        updated_weight = F.coalesce(
            self._weight + runtime_parameter(step_size) * self._gradient, "weight"
        )
        updated_state = aggregated.withColumn("weight", updated_weight).drop(
            "pull", "visited"
        )
        self._state, losses = checkpoint_pass(
            self._matrix, self._checkpoints, updated_state, ["loss"]
        )
        return losses


def train_minibatches(
    samples: DataFrame,
    batches: int,
    epochs: int,
    step_size: float,
    *,
    decay: float = STEP_DECAY,
    reg: float = REGULARIZATION,
) -> DataFrame:
    """Train for ``epochs`` epochs and return the weights, batching by sample id modulo ``batches``."""
    samples = samples.select(
        *TRAINING_COLUMNS, F.pmod("sample_id", F.lit(batches)).alias("batch")
    )
    with SampleMatrix(samples, cluster_by=["batch"]) as matrix:
        optimizer = MinibatchGradientDescent(matrix, reg=reg)
        for epoch in range(epochs):
            for batch in range(batches):
                optimizer.visit(F.col("batch") == batch, step_size * decay**epoch)
    return optimizer.weights
