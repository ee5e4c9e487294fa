"""A plain Parquet table upserted by unit: all rows that share a key, such as a file's lines.

Units are packed into segments of bounded size, and a manifest maps each unit to its segment.
A batch rewrites only the segments that contain a unit it replaces, so its cost does not grow
with the table and no file retains stale rows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widelogit.plans.layout import union_all
from widelogit.plans.lookup import prepare_join_side, skew_join
from widelogit.plans.windows import running_totals
from widelogit.storage import files
from widelogit.storage.commits import CommitLog
from widelogit.storage.scratch import ScratchTable, materialize
from widelogit.storage.upserts import UpsertTable

# Target segment size. A segment may exceed it by at most one unit.
SEGMENT_BYTES = 32 << 20


class _TableState(NamedTuple):
    """The state of the table after a batch, as stored in a commit record."""

    segments: int = 0
    # Segments with this id or higher were created by the batch.
    first_opened: int = 0
    # Whether the rewritten segments are in the journal and not yet applied to the table.
    journaled: bool = False


class SegmentedTable:
    """Stores the rows of the latest ``version`` of each unit, identified by the ``key`` columns.

    Any Parquet reader can read ``<path>/rows``, which is partitioned by ``segment``. Each unit
    also has a header row there, with only its key, version and ``unit_bytes``. Key and version
    must not be null.

    A segment cannot be overwritten while it is being read, so its new content is first written to
    a journal. The batch is then committed and the journal applied. Until that completes, ``read``
    serves those segments from the journal, so a crash at any point leaves the table consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        segment_bytes: int = SEGMENT_BYTES,
    ):
        self._spark = spark
        self._key = list(key)
        self._version = list(version)
        self._segment_bytes = segment_bytes
        self._schema = StructType.fromDDL(
            f"{schema}, unit_bytes bigint, segment bigint"
        )
        self._rows = files.make_folder(spark, f"{path}/rows")
        self._journal = files.make_folder(spark, f"{path}/journal")
        # Record 2n commits batch n, and record 2n + 1 marks it as fully applied.
        self._commits = CommitLog(spark, f"{path}/commits")
        self._heading = [*key, *version, "unit_bytes", "segment"]
        header_ddl = StructType([self._schema[name] for name in self._heading]).toDDL()
        self._manifest = UpsertTable(
            spark,
            f"{path}/manifest",
            f"{header_ddl}, batch_id bigint",
            self._last_listed,
        )

    def read(self) -> DataFrame:
        """Return the data rows and header rows as of the last committed batch."""
        return self._content(self._state(self._commits.last_number())).drop("segment")

    def upsert(
        self,
        batch_id: int,
        incoming: DataFrame,
        load_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert the incoming units that are new or have a newer version. Idempotent per batch.

        ``incoming`` has one row per key, with its version and ``unit_bytes``. ``load_rows`` takes
        the units to upsert and returns their rows, so a stale unit is never read or written.
        Batches must arrive in order.
        """
        commit_id = 2 * batch_id
        applied_id = 2 * batch_id + 1
        if self._commits.get(commit_id) is None:
            self._commits.publish(
                commit_id, self._prepare(incoming, load_rows)._asdict()
            )
        if self._commits.get(applied_id) is None:
            state = self._state(commit_id)
            self._settle(batch_id, state)
            self._commits.publish(applied_id, state._replace(journaled=False)._asdict())

    def _prepare(
        self, incoming: DataFrame, load_rows: Callable[[DataFrame], DataFrame]
    ) -> _TableState:
        """Write the journal and the new segments, which ``read`` ignores until the commit."""
        first_new_segment = self._state(self._commits.last_number()).segments
        manifest = self._manifest.read()
        existing = manifest.select(
            *self._key, F.struct(self._version).alias("held"), "segment"
        )
        is_newer = F.isnull("held") | (F.struct(self._version) > F.col("held"))
        updates = materialize(
            incoming.join(existing, self._key, "left").filter(is_newer)
        )

        is_rewritten = F.col("segment") < first_new_segment
        metrics = [
            F.max("segment").alias("last"),
            F.count_if(is_rewritten).alias("rewritten"),
        ]
        layout = ScratchTable(
            self._layout(updates, manifest, first_new_segment), measures=metrics
        )
        max_segment, num_rewritten = layout.measured
        if max_segment is None:
            return _TableState(first_new_segment, first_new_segment)

        dfs = [load_rows(updates.select(incoming.columns))]
        if num_rewritten:
            dfs.append(self._neighbour_rows(updates))
        output = skew_join(
            union_all(dfs), layout.rows.select(*self._key, "segment"), self._key
        )
        output = union_all([output, layout.rows]).to(self._schema)
        if num_rewritten:
            output = materialize(output)
            files.check_safe_to_overwrite(self._spark, self._journal)
            self._write(output.filter(is_rewritten), self._journal, "static")
        self._write(output.filter(~is_rewritten), self._rows, "dynamic")
        return _TableState(
            max(first_new_segment, max_segment + 1),
            first_new_segment,
            journaled=num_rewritten > 0,
        )

    def _layout(
        self, updates: DataFrame, manifest: DataFrame, first_new_segment: int
    ) -> DataFrame:
        """Return header rows for the upserted units and the unchanged units in affected segments.

        Units stay in their segment if they fit. The smallest always stays, so no segment is left
        empty. Overflowing units and new units are packed into new segments.
        """
        unchanged = manifest.join(updates, "segment", "left_semi")
        unchanged = unchanged.join(updates, self._key, "left_anti")
        units = union_all(df.select(self._heading) for df in (updates, unchanged))
        size_window = Window.partitionBy("segment").orderBy("unit_bytes", *self._key)
        fits_segment = (
            F.sum(_weight()).over(size_window) - _weight() < self._segment_bytes
        )
        existing = units.filter(F.isnotnull("segment")).withColumn(
            "stays", fits_segment
        )

        unassigned = union_all(
            [units.filter(F.isnull("segment")), existing.filter(~F.col("stays"))]
        )
        unassigned = unassigned.withColumn("segment", F.lit(first_new_segment))
        with_totals = running_totals(
            unassigned, ["segment"], self._key, {"bytes": _weight()}
        )
        segment_offset = F.floor(
            (F.col("running_bytes") - _weight()) / self._segment_bytes
        )
        assigned = with_totals.withColumn("segment", F.col("segment") + segment_offset)
        return union_all([existing.filter("stays"), assigned]).select(self._heading)

    def _neighbour_rows(self, updates: DataFrame) -> DataFrame:
        """Return the unchanged data rows in the affected segments, scanning only those segments."""
        affected_segments = prepare_join_side(updates.select("segment").distinct())
        # Dynamic partition pruning only applies if the other side of the join has a filter.
        df = self._scan(self._rows).join(
            affected_segments.filter(F.col("segment") >= 0), "segment"
        )
        df = df.filter(F.isnull("unit_bytes")).drop("segment")
        return skew_join(df, updates.select(self._key), self._key, "left_anti")

    def _settle(self, batch_id: int, state: _TableState) -> None:
        """Apply a committed batch to the segments and the manifest. This is idempotent."""
        dfs = [self._scan(self._rows).filter(_is_open_segment(state))]
        if state.journaled:
            dfs.append(self._scan(self._journal))
            self._write(dfs[-1], self._rows, "dynamic")
        headers = union_all(dfs).filter(F.isnotnull("unit_bytes")).select(self._heading)
        self._manifest.merge(batch_id, headers.withColumn("batch_id", F.lit(batch_id)))

    def _content(self, state: _TableState) -> DataFrame:
        df = self._scan(self._rows).filter(F.col("segment") < state.segments)
        if not state.journaled:
            return df
        partitions = files.list_names(self._spark, self._journal)
        in_journal = F.col("segment").isin(
            [int(name.partition("=")[2]) for name in partitions]
        )
        return df.filter(~in_journal).union(self._scan(self._journal))

    def _last_listed(self, entries: DataFrame) -> DataFrame:
        latest_entry = F.max_by(F.struct(entries.columns), "batch_id").alias("last")
        return entries.groupBy(self._key).agg(latest_entry).select("last.*")

    def _state(self, commit_id: int) -> _TableState:
        return _TableState(**self._commits.get(commit_id) or {})

    def _scan(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(folder)

    @staticmethod
    def _write(df: DataFrame, folder: str, overwrite_mode: str) -> None:
        """Write rows rebalanced by segment to avoid small files; AQE splits skewed segments."""
        writer = df.hint("rebalance", "segment").write.partitionBy("segment")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            folder, "overwrite"
        )


def _weight() -> Column:
    """Return a unit's size plus header overhead, which caps the number of units per segment."""
    return F.col("unit_bytes") + 100


def _is_open_segment(state: _TableState) -> Column:
    return F.col("segment").between(state.first_opened, state.segments - 1)
