"""Gradient descent for many independent models, each small enough to train in a single task.

These models have nearly as many weights as entries, so distributed training would shuffle the
whole dataset on every pass. Partitioning by group needs only one shuffle for all updates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widelogit.defaults import INITIAL_WEIGHT, STEP_DECAY
from widelogit.functions.packed import Entries, entry_arrays, probabilities
from widelogit.operators.gradients import regularized_gradient
from widelogit.schemas import WEIGHTS_SCHEMA

# Groups are hashed into buckets for training, with several buckets per task to reduce skew.
BUCKETS_PER_TASK = 8


def train_small_groups(
    samples: DataFrame, group: str, updates: int, reg: float, num_tasks: int
) -> DataFrame:
    """Train one model per group and return ``(group, feature_id, weight)``.

    Each sample must have a label and its group's ``step_size``.
    """
    bucket_id = F.pmod(F.xxhash64(group), num_tasks * BUCKETS_PER_TASK).alias("_bundle")
    bucketed_samples = samples.select(
        bucket_id, group, "step_size", "label", *entry_arrays()
    )
    schema = StructType([samples.schema[group], *StructType.fromDDL(WEIGHTS_SCHEMA)])
    buckets = bucketed_samples.repartition(num_tasks, "_bundle").groupBy("_bundle")
    return buckets.applyInArrow(
        lambda table: _run_gradient_descent(table, group, updates, reg), schema
    )


def _run_gradient_descent(
    samples: pa.Table, group: str, updates: int, reg: float
) -> pa.Table:
    row_indices, feature_ids, values = Entries.of(samples)
    group_codes = samples[group].combine_chunks().dictionary_encode().indices.to_numpy()
    keys = (
        group_codes[row_indices].astype(np.int64) * len(feature_ids)
        + np.unique(feature_ids, return_inverse=True)[1]
    )
    _, first_indices, column_indices, entry_counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    labels = samples["label"].to_numpy()
    step_sizes = samples["step_size"].to_numpy()[row_indices[first_indices]]
    weights = np.full(len(first_indices), INITIAL_WEIGHT)
    for update in range(updates):
        margins = np.bincount(
            row_indices, values * weights[column_indices], len(labels)
        )
        gradients = np.bincount(
            column_indices, (labels - probabilities(margins))[row_indices] * values
        )
        weights += STEP_DECAY**update * (
            step_sizes * regularized_gradient(gradients, entry_counts, weights, reg)
        )
    group_values = samples[group].take(row_indices[first_indices])
    return pa.table(
        {
            group: group_values,
            "feature_id": feature_ids[first_indices],
            "weight": weights,
        }
    )
