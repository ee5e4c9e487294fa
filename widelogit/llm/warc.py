"""Read and write deduplicated WARC archives, storing duplicate payloads as revisit records.

Only headers are shuffled by payload digest. They are pre-aggregated and the join is salted, so a
frequently captured page does not cause task skew.

Each task writes one file directly to its final path through Arrow's file systems, with no rename.
A manifest, published last, lists the files from successful tasks. Readers reject a folder that
has a start marker but no manifest, and ignore uncommitted files from failed tasks and runs.
"""

import gzip
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widelogit.llm.arrays import iter_text_chunks, unpack
from widelogit.llm.batching import limit_arrow_batch_bytes
from widelogit.llm.warc_records import (
    RESPONSE,
    REVISIT,
    DamagedArchiveError,
    build_record,
    record_to_row,
    parse_records,
)
from widelogit.plans.lookup import prepare_join_side, skew_join
from widelogit.storage import files
from widelogit.storage.scratch import materialize

SUFFIX = ".warc.gz"
# The start marker is written first. The manifest is written last and lists one archive per line.
STARTED, MANIFEST = "_STARTED", "_MANIFEST"
BATCH_BYTES = 4 << 20
HEADER_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string,"
    " payload_bytes long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record with new headers for each ``(page_id, url, html)`` row into a new folder.

    Payloads of at least ``min_bytes`` are deduplicated: the capture with the largest ``page_id`` is
    stored as a response and the rest as revisits. Ties go to the larger URL, and null ids rank
    last. Rows that match on all three columns produce identical records. A null ``html`` becomes an
    empty payload and a null URL becomes ``about:blank``. Each record is a separate gzip member,
    regardless of size. Empty input produces a folder with no archives. A failed write can be
    retried in the same folder.
    """
    spark, folder = pages.sparkSession, _mark_write_in_progress(
        pages.sparkSession, folder
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages)
    headers = materialize(
        captures.select("capture.*").where(F.col("bytes") >= min_bytes)
    )
    originals = headers.groupBy("sha1").agg(
        F.max(F.struct("page_id", "url", "key")).alias("original"),
        F.count("*").alias("captures"),
    )
    revisits = skew_join(headers, originals.where(F.col("captures") > 1), "sha1")
    revisits = prepare_join_side(
        revisits.where("key != original.key").select("key", "original").distinct()
    )
    resolved = captures.join(
        revisits, F.col("capture.key") == F.col("key"), "left"
    ).drop("key")

    def iter_gzip_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for row_slice in iter_text_chunks(batch["payload"], BATCH_BYTES):
                records = (
                    build_record(**row, date=date)
                    for row in batch[row_slice].to_pylist()
                )
                yield b"".join(gzip.compress(record, 4, mtime=0) for record in records)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_gzip_chunks(batches)
        name = f"part-{uuid.uuid4().hex}{SUFFIX}"
        if first_chunk := next(chunks, None):
            filesystem, file_path = files.resolve_arrow_path(f"{folder}/{name}")
            with filesystem.open_output_stream(file_path, compression=None) as sink:
                for chunk in chain([first_chunk], chunks):
                    sink.write(chunk)
            yield pa.record_batch({"name": [name]})

    limit_arrow_batch_bytes(spark)
    # Safe to collect: each task returns at most one file name.
    names = sorted(
        row.name
        for row in resolved.mapInArrow(write_partition, "name string").collect()
    )
    files.publish_text(
        spark, f"{folder}/{MANIFEST}", "".join(f"{name}\n" for name in names)
    )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read responses and revisits from the ``.warc.gz`` files at a path, using ``HEADER_SCHEMA``.

    Setting ``payloads`` adds a ``payload`` column. The payload and its size are null for revisits.
    Files are streamed, so they can be any size. A corrupt file fails the job, and an incomplete
    ``write_archives`` output folder raises ``DamagedArchiveError``.
    """
    schema = StructType.fromDDL(HEADER_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for fields, block in parse_records(
            unpack(batch[0])[0].data for batch in batches
        ):
            if fields.get("warc-type") in (RESPONSE, REVISIT):
                rows.append(record_to_row(fields, block))
                buffered_bytes += len(block) + 512
            if buffered_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_bytes(spark)
    # Spark decompresses each file sequentially in one task, so joining its lines restores its bytes.
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=f"*{SUFFIX}")
    folders = {path, *(posixpath.dirname(unquote(uri)) for uri in lines.inputFiles())}
    if uncommitted := [
        name for folder in folders for name in _list_uncommitted_files(spark, folder)
    ]:
        lines = lines.where(~F.col("_metadata.file_name").isin(uncommitted))
    content = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("content")
    return lines.select(content).mapInArrow(parse_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit from the response with the same payload digest, and add ``refers_to``.

    ``refers_to`` is the largest ``page_id`` among matching responses, and is null for response
    records. Revisits with no matching response are left unchanged.
    """
    records = materialize(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    revisits = records.where(F.col("record_type") == REVISIT)
    responses = records.where(F.col("record_type") == RESPONSE)
    revisit_digests = revisits.select("payload_digest").distinct()
    original = F.max(
        F.struct(F.col("page_id").alias("refers_to"), *payload_columns)
    ).alias("original")
    matched_responses = skew_join(
        responses, revisit_digests, "payload_digest", "left_semi"
    )
    originals = matched_responses.groupBy("payload_digest").agg(original)
    originals = originals.select("payload_digest", "original.*")
    resolved = skew_join(
        revisits.drop(*payload_columns), originals, "payload_digest", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def rewrite_archives(
    spark: SparkSession, path: str, folder: str, **write_options
) -> None:
    """Merge and deduplicate the archives at a path, for example those from several crawls.

    Revisits are resolved first, so the output is self-contained. A revisit with no matching
    response fails the job. ``write_archives`` receives ``write_options`` and regenerates all headers.
    """
    records = resolve_revisits(read_records(spark, path))
    missing_payload_error = F.raise_error(
        F.format_string("no response has the payload of %s", "record_id")
    )
    pages = records.select(
        "page_id", "url", F.coalesce("payload", missing_payload_error).alias("html")
    )
    write_archives(pages, folder, **write_options)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page's ``payload`` and ``capture`` header, whose ``key`` identifies the record."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_id = F.col("page_id").cast("long")
    url = F.make_valid_utf8(F.col("url").cast("string"))
    key_columns = [
        page_id.alias("page_id"),
        url.alias("url"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    ]
    key = F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "sha1")))).alias("key")
    capture = F.struct(
        key, "page_id", "url", "sha1", F.length("payload").alias("bytes")
    )
    hashed_pages = pages.select(*key_columns, payload.alias("payload"))
    return hashed_pages.select(capture.alias("capture"), "payload")


def _mark_write_in_progress(spark: SparkSession, folder: str) -> str:
    """Write the start marker. The folder must be new, empty or left over from a failed run."""
    is_started = files.exists(spark, f"{folder}/{STARTED}")
    has_unrelated_files = not is_started and files.list_names(spark, folder)
    if has_unrelated_files or files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} is already in use")
    files.write_text(spark, f"{folder}/{STARTED}", "")
    return files.make_folder(spark, folder)


def _list_uncommitted_files(spark: SparkSession, folder: str) -> set[str]:
    """Return file names not listed in the manifest. Folders with no start marker are not checked."""
    if not files.exists(spark, f"{folder}/{STARTED}"):
        return set()
    if not files.exists(spark, f"{folder}/{MANIFEST}"):
        raise DamagedArchiveError(f"{folder} was not written to the end")
    committed = set(files.read_text(spark, f"{folder}/{MANIFEST}").split())
    existing = set(files.list_names(spark, folder))
    if missing := committed - existing:
        raise DamagedArchiveError(
            f"{folder} lacks {len(missing)} files, such as {min(missing)}"
        )
    return existing - committed
