"""A sparse sample matrix, partitioned and cached once for reuse by iterative algorithms."""

import functools
import math
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.functions.values import sum_or_zero
from widelogit.operators.products import (
    compact_features,
    explode_compacted,
    filter_feature_rows,
    feature_sums,
)
from widelogit.plans.lookup import (
    broadcast_row_limit,
    frequency_cutoff,
    hint_shuffle_hash,
)
from widelogit.storage.scratch import ScratchTable

# Target partition sizes: the minimum justifies a separate task, and the maximum forces a split.
MIN_PARTITION_ENTRIES = 25_000
MAX_PARTITION_ENTRIES = 8_000_000


def compute_matrix_size(samples: DataFrame) -> DataFrame:
    """Return one row with the counts of ``samples`` and stored ``entries``, valid or not.

    Entries are counted from their values to avoid reading the ids, which compress far worse.
    """
    entry_count = sum_or_zero(F.array_size("features.value"))
    return samples.agg(F.count("*").alias("samples"), entry_count.alias("entries"))


class SampleMatrix:
    """A cached sparse matrix that is partitioned by sample once and never reshuffled.

    Each pass joins weights to the samples, computes margins locally and shuffles only partial sums
    per feature. Weights of the most frequent features are broadcast, up to the broadcast limit.
    Entries of any remaining rare features are also cached partitioned by feature, and joined to
    their weights without key skew.

    With ``group``, each group of samples has its own features and therefore its own model; group
    values must not be null. ``cluster_by`` sorts the cache so that a filtered pass can skip most
    of it. The ``identity`` columns must be unique and stable. Use the matrix as a context manager
    to unpersist the caches on exit.

    Attributes:
        samples: the cached samples, in the format returned by ``compact_features``.
        sample_count: the number of samples.
        entry_count: the number of stored entries, valid or not.
    """

    def __init__(
        self,
        samples: DataFrame,
        *,
        identity: Sequence[str] = ("sample_id",),
        group: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = samples.sparkSession
        self.group = list(group)
        self.keys = [*group, "feature_id"]
        self._identity = list(identity)

        self.sample_count, self.entry_count = compute_matrix_size(samples).first()
        self._partitions = self._partition_count(self.sample_count + self.entry_count)
        partitioned = compact_features(samples).repartition(self._partitions, *identity)
        if cluster_by:
            partitioned = partitioned.sortWithinPartitions(*cluster_by)
        self.samples = partitioned.persist()

        self._entries = explode_compacted(self.samples)
        self._features: DataFrame | None = None
        self._rare_entries: dict[int, DataFrame] = {}
        self._cutoffs: dict[int, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for cached in (*self._rare_entries.values(), self.samples):
            cached.unpersist()

    @property
    def features(self) -> DataFrame:
        """The ``keys`` and ``entries`` count of every feature in the samples."""
        return self.feature_table({}) if self._features is None else self._features

    @property
    def has_features(self) -> bool:
        """Whether ``features`` is materialized and can be read without scanning the samples."""
        return self._features is not None

    def feature_table(self, terms: Mapping[str, Column]) -> DataFrame:
        """Compute ``features`` along with the sums of ``terms`` over each feature's entries."""
        return self.save_features(self.accumulate(None, self.samples, terms))

    def save_features(self, sums: DataFrame) -> DataFrame:
        """Materialize the result of a stateless ``accumulate`` and reuse it for ``features``."""
        table = ScratchTable(
            filter_feature_rows(sums), measures=[F.count("*").alias("features")]
        )
        self._features = table.rows.select(*self.keys, "entries")
        self._feature_count = table.measured.features
        return table.rows

    @property
    def state_buckets(self) -> list[str]:
        """The columns to bucket a saved state by, to avoid shuffling it on each pass.

        Empty for a model small enough to broadcast, where bucketing would only create small files.
        """
        return self.keys if self._rare_entries else []

    def margins(
        self,
        state: DataFrame | None,
        weights: Mapping[str, Column],
        only: Column | None = None,
    ) -> DataFrame:
        """Return the samples with one dot product column per item of ``weights``.

        ``only`` optionally filters the samples. ``state`` is ``features`` plus the columns that the
        weight expressions reference. Constant weights need no state, which skips the lookup.
        """

        def apply_filter(df: DataFrame) -> DataFrame:
            return df if only is None else df.filter(only)

        dot_products = [
            F.expr(f"coalesce(sum(value * {name}), 0d) AS {name}") for name in weights
        ]
        if state is None:
            # Materialize the cache first, or both sides of the join would compute it.
            self.samples.count()
            sums = (
                apply_filter(self._entries)
                .withColumns(weights)
                .groupBy(self._identity)
                .agg(*dot_products)
            )
            # A sample with a null join key gets no margin, but its entries still need to be counted.
            return apply_filter(self.samples).join(
                sums.hint("shuffle_hash"), self._identity, "left"
            )

        cutoff = self._broadcast_cutoff(len(self.keys) + len(weights))
        columns = [
            *self.keys,
            *(weight.alias(name) for name, weight in weights.items()),
        ]
        frequent_weights = F.broadcast(
            state.filter(f"entries >= {cutoff}").select(columns)
        )
        weighted_entries = apply_filter(self._entries).join(
            frequent_weights, self.keys, "left"
        )
        sums = weighted_entries.groupBy(self._identity).agg(*dot_products)
        if cutoff > 1:
            rare_weights = state.filter(f"entries < {cutoff}").select(columns)
            rare_sums = (
                apply_filter(self._rare(cutoff))
                .join(rare_weights.hint("merge"), self.keys)
                .repartition(self._partitions, *self._identity)
                .groupBy(self._identity)
                .agg(F.struct(*dot_products).alias("rest"))
            )
            sums = sums.join(
                rare_sums.hint("shuffle_hash"), self._identity, "left"
            ).selectExpr(
                *self._identity,
                *(f"{name} + coalesce(rest.{name}, 0d) AS {name}" for name in weights),
            )
        # Both sides are co-partitioned, so this join needs no shuffle.
        return apply_filter(self.samples).join(
            sums.hint("shuffle_hash"), self._identity
        )

    def accumulate(
        self,
        state: DataFrame | None,
        scored: DataFrame,
        terms: Mapping[str, Column],
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Join ``state`` to the ``feature_sums`` of the samples scored by ``margins``.

        Without a state, skip the join and count each feature's ``entries`` in the same pass.
        """
        if state is None:
            return feature_sums(
                scored, {"entries": F.lit(1), **terms}, totals, self.group
            )
        sums = feature_sums(scored, terms, totals, self.group)
        return state.join(
            hint_shuffle_hash(sums, self._feature_count), self.keys, "full"
        )

    @functools.cached_property
    def _feature_count(self) -> int:
        return self.features.count()

    def _partition_count(self, slot_count: int) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        target_parallelism = min(cores, math.ceil(slot_count / MIN_PARTITION_ENTRIES))
        return max(2, target_parallelism, math.ceil(slot_count / MAX_PARTITION_ENTRIES))

    def _broadcast_cutoff(self, column_count: int) -> int:
        """Return the minimum entry count for a feature to be broadcast, given the row width."""
        if column_count not in self._cutoffs:
            row_limit = broadcast_row_limit(self.spark, column_count)
            can_broadcast_all = self._feature_count <= row_limit
            cutoff = (
                1
                if can_broadcast_all
                else frequency_cutoff(self.features, "entries", row_limit)
            )
            self._cutoffs[column_count] = cutoff
        return self._cutoffs[column_count]

    def _rare(self, cutoff: int) -> DataFrame:
        """Return the entries of features below the cutoff, sorted and cached for a sort-merge join."""
        if cutoff not in self._rare_entries:
            frequent_keys = F.broadcast(
                self.features.filter(F.col("entries") >= cutoff).select(self.keys)
            )
            rare_entries = filter_feature_rows(self._entries).join(
                frequent_keys, self.keys, "left_anti"
            )
            bucket_count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rare_entries = rare_entries.repartition(
                bucket_count, *self.keys
            ).sortWithinPartitions(self.keys)
            self._rare_entries[cutoff] = rare_entries.persist()
            # The planner only knows a cache's partitioning once it is materialized.
            rare_entries.count()
        return self._rare_entries[cutoff]
