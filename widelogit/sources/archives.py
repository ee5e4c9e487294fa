"""Audit tables of downloaded archives, select the latest versions and unpack them.

An archive table has ``archive_id``, ``dataset``, ``file_name``, ``fetched_at`` and either the
bytes in ``content`` or a file's ``path`` and ``packed_bytes``. Gzip is not splittable, so the unit
of parallelism is the archive; a task streams it without holding all of its text in memory.
"""

import io
import itertools
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from widelogit.functions.values import sum_or_zero
from widelogit.plans.layout import create_local_table, task_count
from widelogit.sources import unpacking
from widelogit.storage import files
from widelogit.storage.scratch import materialize

# Audit statuses, in the order in which they are checked.
UNKNOWN_DATASET = "unknown_dataset"
MISSING = "missing"
DAMAGED = "damaged"
REPLACED = "replaced"
CURRENT = "current"

# Maps each dataset that may be staged to its archive format (``packing``).
DatasetCatalog = Mapping[str, str]

FILE_KEY = ["dataset", "file_name"]
ARCHIVE_ID_COLUMNS = ["archive_id", *FILE_KEY, "fetched_at"]

# Maximum number of bytes of a rejected archive stored in one row.
CONTENT_CHUNK_BYTES = 1 << 20

_CHUNK_SCHEMA = pa.schema([("piece", pa.int32()), ("content", pa.binary())])
_INSPECTION_SCHEMA = pa.schema(
    [("fault", pa.string()), ("files", pa.int32()), ("text_bytes", pa.int64())]
)
_LINE_BATCH_SCHEMA = pa.schema(
    [
        ("member_no", pa.int32()),
        ("member_name", pa.string()),
        ("first_line_no", pa.int64()),
        ("lines", pa.list_(pa.string())),
    ]
)


def read_catalog(config_df: DataFrame) -> DatasetCatalog:
    """Load the catalog from a config table with one ``(dataset, packing)`` row per dataset."""
    return dict(sorted(config_df.select("dataset", "packing").collect()))


def list_archives(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Build an archive table from the files under a path or glob pattern.

    ``file_name`` is the path relative to the last folder without a wildcard, and ``fetched_at`` is
    the modification time. Empty files are included, with a null ``fetched_at``.
    """
    scan = spark.read.format("binaryFile").load(path)
    # The scan returns no row for an empty file, but inputFiles() still lists it.
    file_paths = [unquote(uri).replace(":///", ":/", 1) for uri in scan.inputFiles()]
    base = files.get_base_folder(spark, path)
    return (
        create_local_table(spark, zip(file_paths), "path string")
        .join(scan, "path", "left")
        .select(
            F.xxhash64("path").alias("archive_id"),
            F.lit(dataset).alias("dataset"),
            F.substr("path", F.lit(len(base.rstrip("/")) + 2)).alias("file_name"),
            F.col("modificationTime").alias("fetched_at"),
            "path",
            F.zeroifnull("length").alias("packed_bytes"),
        )
    )


def write_archive_files(archives: DataFrame, folder: str) -> DataFrame:
    """Write each ``content`` to a file in the folder and return the table with ``path`` instead."""
    folder = files.make_folder(archives.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, location = files.resolve_arrow_path(folder)
        for batch in batches:
            for archive in _batch_to_records(batch, "archive_id", "content"):
                if archive["content"] is not None:
                    # A retried task must never expose a partial file under the final name.
                    temp_path = f"{location}/_draft-{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as sink:
                        sink.write(archive["content"])
                    filesystem.move(
                        temp_path, f"{location}/archive-{archive['archive_id']}"
                    )
            yield batch.drop_columns("content")

    path = F.when(
        F.isnotnull("content"), F.concat(F.lit(f"{folder}/archive-"), "archive_id")
    )
    with_paths = archives.withColumns(
        {"path": path, "packed_bytes": F.length("content")}
    )
    return materialize(
        with_paths.mapInArrow(write_partition, with_paths.drop("content").schema)
    )


def audit_archives(archives: DataFrame, catalog: DatasetCatalog) -> DataFrame:
    """Read every archive in full and compute its ``status``, ``files`` and ``text_bytes``.

    For each dataset and file name, the most recently fetched valid archive is current, with ties
    broken by the largest id. The result also includes ``ARCHIVE_ID_COLUMNS`` and ``packing``.
    """
    if "path" in archives.columns:
        archives = _repartition_by_size(archives, archives, "packed_bytes")
    inspected = _inspect_archives(archives, catalog)
    latest_ids = _get_latest_archive_ids(inspected.where(F.isnull("fault")))
    audit = inspected.join(
        latest_ids.withColumn("status", F.lit(CURRENT)), "archive_id", "left"
    )
    return audit.withColumn(
        "status", F.coalesce("fault", "status", F.lit(REPLACED))
    ).drop("fault")


def get_rejected_archives(archives: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the archives that cannot be staged, with their bytes and the reason in ``status``.

    An archive's ``content`` is copied into chunk rows numbered from 0 by ``piece``, so that it can
    be of any size and remains available after the file at ``path`` is deleted.
    """
    failures = audit.where(~F.col("status").isin(CURRENT, REPLACED))
    rejected = archives.join(failures.select("archive_id", "status"), "archive_id")
    if "path" not in archives.columns:
        return rejected.withColumn("piece", F.lit(0))

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*batch.schema, *_CHUNK_SCHEMA])
            for archive in batch.to_pylist():
                for chunk in _pieces(archive):
                    yield pa.RecordBatch.from_pylist([archive | chunk], schema)

    return rejected.mapInArrow(read_chunks, _extend_schema(rejected, _CHUNK_SCHEMA))


def unpack_archives(archives: DataFrame, selected_audit: DataFrame) -> DataFrame:
    """Unpack the archives listed in ``selected_audit`` into one row per line.

    The columns are ``archive_id``, ``dataset``, ``file_name``, ``member_no``, ``member_name`` (null
    for plain gzip), ``line_no`` and ``line``. Lines are emitted in batches that are then
    rebalanced, so one large archive does not produce a skewed partition.
    """
    id_columns = ["archive_id", *FILE_KEY]
    selected = archives.join(
        selected_audit.select("archive_id", "packing"), "archive_id"
    )

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*batch.select(id_columns).schema, *_LINE_BATCH_SCHEMA])
            for archive in _batch_to_records(
                batch, *id_columns, "packing", "content", "path"
            ):
                for line_batch in _iter_archive_line_batches(archive):
                    yield pa.RecordBatch.from_pylist([archive | line_batch], schema)

    unpacked = _repartition_by_size(selected, selected_audit, "text_bytes").mapInArrow(
        unpack_partition,
        _extend_schema(selected.select(id_columns), _LINE_BATCH_SCHEMA),
    )
    rebalanced = unpacked.hint("rebalance", "archive_id", "member_no", "first_line_no")
    lines = rebalanced.select("*", F.posexplode("lines").alias("offset", "line"))
    line_no = (F.col("first_line_no") + F.col("offset")).alias("line_no")
    return lines.select(*id_columns, "member_no", "member_name", line_no, "line")


def _get_latest_archive_ids(archives: DataFrame) -> DataFrame:
    """Return the ``archive_id`` of the latest archive for each dataset and file name."""
    latest_id = F.max(F.struct("fetched_at", "archive_id"))["archive_id"].alias(
        "archive_id"
    )
    return archives.groupBy(FILE_KEY).agg(latest_id).select("archive_id")


def _inspect_archives(archives: DataFrame, catalog: DatasetCatalog) -> DataFrame:
    """Return each archive's identifying columns, ``packing`` and inspection results."""
    packing_map = F.create_map(
        *(F.lit(text) for pair in catalog.items() for text in pair)
    )
    packing = F.try_element_at(
        packing_map.cast("map<string, string>"), F.col("dataset")
    )
    df = archives.withColumn("packing", packing)
    base_columns = [*ARCHIVE_ID_COLUMNS, "packing"]

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _batch_to_records(batch, "packing", "content", "path")
            results = pa.RecordBatch.from_pylist(
                list(map(_inspect_archive, records)), _INSPECTION_SCHEMA
            )
            arrays = batch.select(base_columns).columns + results.columns
            yield pa.RecordBatch.from_arrays(
                arrays, base_columns + _INSPECTION_SCHEMA.names
            )

    return materialize(
        df.mapInArrow(
            inspect_partition,
            _extend_schema(df.select(base_columns), _INSPECTION_SCHEMA),
        )
    )


def _repartition_by_size(
    archives: DataFrame, sizes: DataFrame, size_column: str
) -> DataFrame:
    """Repartition by archive size, since row size does not reflect the processing cost.

    The largest archives each go to a different partition; the rest are hash partitioned.
    """
    num_tasks = task_count(
        archives.sparkSession, sizes.agg(sum_or_zero(size_column)).first()[0]
    )
    largest = (
        sizes.orderBy(F.desc(size_column), "archive_id")
        .select("archive_id")
        .take(num_tasks)
    )
    assignments = [
        (row.archive_id, task_id) for task_id, row in enumerate(dict.fromkeys(largest))
    ]
    assignments = F.broadcast(
        create_local_table(
            archives.sparkSession, assignments, "archive_id bigint, task int"
        )
    )
    task_id = F.coalesce("task", F.pmod(F.hash("archive_id"), F.lit(num_tasks)))
    return (
        archives.join(assignments, "archive_id", "left")
        .repartitionById(num_tasks, task_id)
        .drop("task")
    )


def _extend_schema(df: DataFrame, fields: pa.Schema) -> StructType:
    return StructType([*df.schema, *from_arrow_schema(fields)])


def _inspect_archive(archive: dict) -> dict:
    if archive["packing"] is None:
        return {"fault": UNKNOWN_DATASET}
    stats = {"files": 0, "text_bytes": 0}
    try:
        with _open_archive(archive) as source:
            if not source.peek(1):
                return {"fault": MISSING}
            for _, stream in unpacking.members(source, archive["packing"]):
                stats["files"] += 1
                stats["text_bytes"] += unpacking.count_remaining_bytes(stream)
    except unpacking.CORRUPT_ARCHIVE_ERRORS:
        return {"fault": DAMAGED}
    return stats


def _pieces(archive: dict) -> Iterator[dict]:
    with _open_archive(archive) as source:
        for chunk_no in itertools.count():
            yield {"piece": chunk_no, "content": source.read(CONTENT_CHUNK_BYTES)}
            if not source.peek(1):
                return


def _iter_archive_line_batches(archive: dict) -> Iterator[dict]:
    with _open_archive(archive) as source:
        for member_no, (name, stream) in enumerate(
            unpacking.members(source, archive["packing"]), 1
        ):
            member, line_no = {"member_no": member_no, "member_name": name}, 1
            for lines in unpacking.iter_line_batches(stream):
                yield member | {"first_line_no": line_no, "lines": lines}
                line_no += len(lines)


def _batch_to_records(batch: pa.RecordBatch, *columns: str) -> list[dict]:
    return batch.select(
        [name for name in columns if name in batch.schema.names]
    ).to_pylist()


def _open_archive(archive: dict) -> BinaryIO:
    if archive.get("path") is None:
        return io.BufferedReader(io.BytesIO(archive.get("content") or b""))
    filesystem, location = files.resolve_arrow_path(archive["path"])
    stream = filesystem.open_input_stream(location, compression=None)
    return io.BufferedReader(stream, unpacking.CHUNK_BYTES)
