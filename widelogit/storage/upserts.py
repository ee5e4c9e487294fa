"""Exactly-once upserts of numbered batches into a table of plain Parquet files."""

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widelogit.storage import files
from widelogit.storage.commits import CommitLog

# Reduces any subset of a table's rows to a minimal equivalent that can merge with later changes.
MergeFunction = Callable[[DataFrame], DataFrame]

# A delta counts as at least this many bytes, to account for per-file read overhead.
MIN_DELTA_BYTES = 1 << 20
# Deltas are compacted once their total size exceeds both the base size and this threshold.
MIN_COMPACTION_BYTES = 16 << 20
# Number of deltas in one tier that are merged into a single delta of the next tier.
TIER_WIDTH = 8


class _TableVersion(NamedTuple):
    """Commit metadata: the table's active slot and the number of deltas written to it."""

    slot: int = 0
    deltas: int = 0
    base_bytes: int = 0
    delta_bytes: int = 0
    # Deltas already merged into a later delta, as ranges ``[first, stop)``.
    absorbed: Sequence[Sequence[int]] = ()

    def parts(self, first: int = 0) -> list[int]:
        """Return the active partition numbers from ``first`` onward; 0 is the base."""
        bounds = [0, *chain.from_iterable(self.absorbed), self.deltas + 1]
        active_parts = chain.from_iterable(map(range, bounds[::2], bounds[1::2]))
        return [part for part in active_parts if part >= first]


class UpsertTable:
    """A merge-on-read table made up of a base and per-batch deltas.

    Each batch writes only its own changes, followed by a commit record. Readers never see a partial
    batch, and a batch retried after a crash is not merged twice. When the deltas outgrow the base,
    everything is compacted into a new base, so each byte is rewritten about once. Bases alternate
    between two directories: a reader's files last until the second compaction after it started.

    Between compactions, deltas are merged in tiers, so the number of directories a reader opens
    grows only logarithmically with the number of batches.

    ``view`` transforms the merged rows before they are returned to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: MergeFunction,
        view: MergeFunction | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._fold = fold
        self._view = view or (lambda rows: rows)
        # Commit 0 is the seed, and commit n + 1 is batch n.
        self._commits = CommitLog(spark, f"{path}/commits")

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        return self._view(self._folded(self._latest()))

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows, unless the table already has a commit."""
        if self._commits.last_number() < 0:
            self._commits.publish(0, self._write_base(rows, slot=0)._asdict())

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Merge a batch's changes idempotently. Batches must arrive in order."""
        if self._commits.get(batch_id + 1):
            return
        previous_commit = self._commits.get(batch_id)
        version = (
            _TableVersion(**previous_commit) if previous_commit else self._latest()
        )
        delta_no = version.deltas + 1
        if (first := delta_no - _get_tier_span(delta_no) + 1) < delta_no:
            previous_deltas = self._scan(version.slot, version.parts(first))
            changes = self._fold(previous_deltas.union(changes.to(self._schema)))
            older_ranges = [span for span in version.absorbed if span[0] < first]
            version = version._replace(absorbed=[*older_ranges, (first, delta_no)])
        delta_path = self._part(version.slot, delta_no)
        files.check_safe_to_overwrite(self._spark, delta_path)
        changes.to(self._schema).write.mode("overwrite").parquet(delta_path)
        delta_bytes = version.delta_bytes + max(
            files.get_total_bytes(self._spark, delta_path), MIN_DELTA_BYTES
        )
        version = version._replace(deltas=delta_no, delta_bytes=delta_bytes)
        if delta_bytes > max(version.base_bytes, MIN_COMPACTION_BYTES):
            version = self._write_base(self._folded(version), slot=1 - version.slot)
        self._commits.publish(batch_id + 1, version._asdict())

    def _latest(self) -> _TableVersion:
        return _TableVersion(**self._commits.get(self._commits.last_number()) or {})

    def _folded(self, version: _TableVersion) -> DataFrame:
        files.make_folder(self._spark, self._part(version.slot, 0))
        return self._fold(self._scan(version.slot, version.parts())).to(self._schema)

    def _scan(self, slot: int, parts: Sequence[int]) -> DataFrame:
        paths = (self._part(slot, part) for part in parts)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write_base(self, rows: DataFrame, slot: int) -> _TableVersion:
        files.check_safe_to_overwrite(self._spark, self._slot(slot))
        base = rows.to(self._schema).withColumn("delta_no", F.lit(0))
        writer = base.write.option("partitionOverwriteMode", "static").partitionBy(
            "delta_no"
        )
        writer.parquet(self._slot(slot), "overwrite")
        return _TableVersion(
            slot, base_bytes=files.get_total_bytes(self._spark, self._slot(slot))
        )

    def _slot(self, slot: int) -> str:
        return f"{self._path}/slot-{slot}"

    def _part(self, slot: int, part: int) -> str:
        return f"{self._slot(slot)}/delta_no={part}"


def make_aggregate_merge(
    key: Sequence[str], **aggregates: Callable[[str], Column]
) -> MergeFunction:
    """Build a merge function that groups by ``key`` and aggregates each named column."""
    return lambda rows: rows.groupBy(*key).agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )


def _get_tier_span(number: int) -> int:
    """Return how many batches the given delta covers, including its own."""
    span = 1
    while number % (span * TIER_WIDTH) == 0:
        span *= TIER_WIDTH
    return span
