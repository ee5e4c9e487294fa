"""Test deduplicated WARCs with the library reader and manual parsing. Pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import plain
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from widelogit.llm.queries.similarity import warc_revisits
from widelogit.llm.warc import (
    read_records,
    resolve_revisits,
    rewrite_archives,
    write_archives,
)
from widelogit.llm.warc_records import DamagedArchiveError, record_to_row, parse_records
from widelogit.storage import files

SCHEMA = "page_id long, url string, html string"
RECORD = re.compile(rb"WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", re.DOTALL)
THIRD_PARTY_RECORD = (
    b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: 21\r\n"
    b"WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
)


def compute_payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_deduplicated_payloads_round_trip(spark, tmp_path, as_if_huge):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "long\n" * 3_500_000,
    ]
    rows = [
        (i, f"http://site.example/é {i}\r\nX: y", text) for i, text in enumerate(texts)
    ]
    rows += [(100 + i, None, "hot") for i in range(300)]
    rows += [(None, None, "x"), (100, None, "hot"), (50, "a", "tie"), (50, "b", "tie")]
    archive_dir = str(tmp_path / "archives")
    write_archives(make_documents_df(spark, rows, SCHEMA), archive_dir)

    refers_to = {(0, rows[0][1]): 1, (None, None): 5, (50, "a"): 50}
    refers_to |= {(100 + i, None): 399 for i in range(299)}
    expected = []
    for page_id, url, text in rows:
        payload = (text or "").encode()
        original_id = refers_to.get((page_id, url))
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                compute_payload_digest(payload),
                len(payload),
                payload,
            )
        )
    columns = (
        "page_id record_type refers_to payload_digest payload_bytes payload".split()
    )
    assert_rows_equal(
        resolve_revisits(read_records(spark, archive_dir)).select(columns), expected
    )


def test_writes_one_well_formed_record_per_gzip_member(spark, tmp_path):
    rows = [
        (i, f"http://site.example/{i}", text)
        for i, text in enumerate(["ab", "abc"] * 2)
    ]
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    write_archives(
        make_documents_df(spark, rows, SCHEMA), f"{tmp_path}/a", 3, captured_at
    )

    records = {}
    for path in tmp_path.glob("a/[!._]*"):
        assert path.name.endswith(".warc.gz")
        for member in gzip_members(path.read_bytes()):
            header, block = RECORD.fullmatch(member).groups()
            fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
            assert int(fields["Content-Length"]) == len(block)
            assert (
                fields["WARC-Block-Digest"] == f"sha1:{compute_payload_digest(block)}"
            )
            assert fields["WARC-Date"] == "2020-01-02T03:04:05Z"
            records[int(fields["WARC-Page-ID"])] = (
                fields,
                block.partition(b"\r\n\r\n")[2],
            )
    assert [records[i][1] for i in range(4)] == [b"ab", b"", b"ab", b"abc"]
    assert len({fields["WARC-Record-ID"] for fields, _ in records.values()}) == 4
    revisit, response = records[1][0], records[3][0]
    assert revisit["WARC-Type"] == "revisit"
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://site.example/3"


def test_third_party_archives_and_orphaned_revisits(spark, tmp_path):
    record_template = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    content = (
        record_template % b"warcinfo"
        + THIRD_PARTY_RECORD
        + record_template % b"revisit"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(content))
    records = resolve_revisits(read_records(spark, str(tmp_path)))
    assert_rows_equal(
        records.select("record_type", "payload"),
        [("response", b"hi"), ("revisit", None)],
    )
    with pytest.raises(PySparkException, match="no response has the payload"):
        rewrite_archives(spark, str(tmp_path), f"{tmp_path}/merged")


def test_merges_two_crawls_into_self_contained_archives(spark, tmp_path):
    for crawl, rows in enumerate(
        [[(1, "u", "a"), (2, "v", "a")], [(3, "u", "a"), (4, "v", "b")]]
    ):
        write_archives(
            make_documents_df(spark, rows, SCHEMA), f"{tmp_path}/crawl-{crawl}"
        )
    rewrite_archives(spark, f"{tmp_path}/crawl-*", f"{tmp_path}/merged")
    records = read_records(spark, f"{tmp_path}/merged").select(
        "page_id", "url", "payload"
    )
    assert_rows_equal(
        records, [(1, "u", None), (2, "v", None), (3, "u", b"a"), (4, "v", b"b")]
    )


def test_incomplete_write_is_rejected_on_read_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    pages = make_documents_df(spark, [(i, "u", f"page {i}") for i in range(20)], SCHEMA)
    archive_dir = f"{tmp_path}/crawl 1"
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "publish_text")
        write_archives(pages, archive_dir)
    truncated_file = next(tmp_path.glob("*/*.warc.gz"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:-9])
    for path in (archive_dir, f"{tmp_path}/*", str(truncated_file)):
        with pytest.raises(DamagedArchiveError, match="not written to the end"):
            read_records(spark, path)

    write_archives(pages, archive_dir)
    assert_rows_equal(
        read_records(spark, archive_dir).select("page_id"), zip(range(20))
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir)
    manifest = files.read_text(spark, f"{archive_dir}/_MANIFEST")
    files.write_text(
        spark, f"{archive_dir}/_MANIFEST", f"{manifest}part-lost.warc.gz\n"
    )
    with pytest.raises(DamagedArchiveError, match="lacks 1 files"):
        read_records(spark, archive_dir)


def test_revisits_of_hot_payload_are_spread_across_partitions(
    spark, tmp_path, as_if_huge
):
    rows = [(i, "u", "" if i % 2 else f"page {i // 4}") for i in range(2000)]
    write_archives(make_documents_df(spark, rows, SCHEMA), f"{tmp_path}/a")
    records = resolve_revisits(read_records(spark, f"{tmp_path}/a"))
    partition_counts = records.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("payload_bytes") == 0)
    )
    assert max(count for _, count in partition_counts.collect()) < 1000 / 3


def test_parsing_is_independent_of_chunk_boundaries():
    content = THIRD_PARTY_RECORD * 2
    assert list(parse_records(bytes([byte]) for byte in content)) == list(
        parse_records([content])
    )


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORD[:-1],
        THIRD_PARTY_RECORD[1:],
        THIRD_PARTY_RECORD.replace(b": 21", b": 20"),
        THIRD_PARTY_RECORD.replace(b"hi", b"ho"),
    ],
)
def test_corrupted_record_raises(content):
    with pytest.raises(DamagedArchiveError):
        for record in parse_records([content]):
            record_to_row(*record)


def test_empty_input(spark, tmp_path):
    write_archives(make_documents_df(spark, [], SCHEMA), f"{tmp_path}/a")
    assert_rows_equal(resolve_revisits(read_records(spark, f"{tmp_path}/a")), [])


def test_query_returns_every_page(spark, data_dir):
    pages = plain.read_rows(data_dir, "pages")
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in pages}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            i,
            len(p),
            compute_payload_digest(p),
            *(
                ("response", None)
                if max_id_by_payload[p] == i
                else ("revisit", max_id_by_payload[p])
            ),
        )
        for i, p in payloads.items()
    ]
    assert_rows_equal(warc_revisits(spark, data_dir), expected)
