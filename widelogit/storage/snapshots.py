"""Durable, numbered snapshots for resuming a training run after a restart."""

import itertools
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from widelogit.storage.commits import CommitLog
from widelogit.storage.files import check_safe_to_overwrite, make_folder
from widelogit.storage.written import MaterializedTable


@dataclass(frozen=True)
class Snapshot:
    """The weights and commit metadata (``facts``) of a completed step."""

    step: int
    weights: DataFrame
    facts: dict[str, Any]


class SnapshotStore:
    """A folder of weight tables, each visible only once its commit record is written.

    Uncommitted weights left by a crash are ignored and later overwritten. Steps rotate through
    ``slots`` weight folders, which bounds storage for a continuous run; only the last
    ``slots - 1`` steps have reliable weights. ``weight`` is the name of the weight column.
    """

    def __init__(
        self, spark: SparkSession, path: str, slots: int = 3, weight: str = "weight"
    ):
        if slots < 2:
            raise ValueError(
                "slots must be at least 2, so that a crash leaves one intact"
            )
        self._spark = spark
        self._path = make_folder(spark, path)
        self._slots = slots
        self._schema = f"feature_id bigint, {weight} double"
        self._commits = CommitLog(spark, f"{path}/commits")

    def save(self, step: int, weights: DataFrame, **metadata: Any) -> None:
        """Write the weights and then commit the step with its JSON-serializable metadata."""
        self.write(step, weights)
        self.commit(step, **metadata)

    def write(self, step: int, state: DataFrame, **options) -> MaterializedTable:
        """Write a step's weights and any extra columns without committing the step."""
        check_safe_to_overwrite(self._spark, self._weights(step))
        return MaterializedTable(state, self._weights(step), self._spark, **options)

    def commit(self, step: int, **metadata: Any) -> None:
        """Commit a step whose weights have already been written."""
        self._commits.publish(step, metadata)

    def get(self, step: int) -> Snapshot | None:
        """Return a step's snapshot, or ``None`` if it was not committed."""
        if (metadata := self._commits.get(step)) is None:
            return None
        stored = self._spark.read.schema(self._schema).parquet(self._weights(step))
        weights = stored.toDF("feature_id", "weight")
        weights = weights.filter("feature_id IS NOT NULL AND weight IS NOT NULL")
        return Snapshot(step, weights, metadata)

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, if there is one."""
        return self.get(self._commits.last_number())

    def history(self, schema: str) -> DataFrame:
        """Return one row per committed step, with the metadata fields listed in ``schema``."""
        return self._spark.read.schema(schema).json(self._commits.folder)

    def _weights(self, step: int) -> str:
        return f"{self._path}/weights/slot-{step % self._slots}"


class SnapshotCheckpoints:
    """Saves loop checkpoints as snapshots from ``first_step`` on, so each state is written once."""

    def __init__(self, store: SnapshotStore, first_step: int):
        self._snapshots = store
        self._steps = itertools.count(first_step)
        self.measured = Row()

    def save(self, state: DataFrame, **options) -> DataFrame:
        """Write the next step, which the caller commits once the step's metadata is available."""
        table = self._snapshots.write(next(self._steps), state, **options)
        self.measured = table.measured
        return table.rows
