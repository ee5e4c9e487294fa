"""Tests for archive validation, extraction and staging. The corrupt archives are synthetic."""

import gzip
import io
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import plain
from tests.comparing import assert_rows_equal
from tests.odd_tables import make_tar
from widelogit.jobs.staging import (
    UnknownDatasetError,
    dataset_folder,
    stage_dataset,
    stage_datasets,
)
from widelogit.queries import staging, streams
from widelogit.sources import unpacking
from widelogit.sources.archives import CONTENT_CHUNK_BYTES, list_archives
from widelogit.sources.loss_file import read_loss_curve
from widelogit.storage.scratch import scratch_scope

TEXT = gzip.compress(b"1 1:1\n")
TAR = make_tar(("a", b"x" * 600), ("b", b"y"))


def unpack(content, packing):
    return [
        (name, file.read())
        for name, file in unpacking.members(io.BytesIO(content), packing)
    ]


@pytest.mark.parametrize(
    "content, packing",
    [
        pytest.param(TEXT[:-1], "gz", id="cut trailer"),
        pytest.param(TEXT + TEXT[:12], "gz", id="cut second member"),
        pytest.param(TEXT[:-8] + b"\0\0\0\0" + TEXT[-4:], "gz", id="wrong checksum"),
        pytest.param(TEXT + b"junk", "gz", id="trailing junk"),
        pytest.param(zlib.compress(b"1 1:1\n"), "gz", id="zlib instead of gzip"),
        pytest.param(TEXT, "tar.gz", id="no tar"),
        pytest.param(gzip.compress(b""), "tar.gz", id="nothing inside"),
        pytest.param(gzip.compress(TAR[:700]), "tar.gz", id="cut member"),
        pytest.param(gzip.compress(TAR[:1600]), "tar.gz", id="cut later header"),
        pytest.param(
            gzip.compress(TAR[:1536] + b"?" + TAR[1537:]), "tar.gz", id="bad header"
        ),
        pytest.param(
            gzip.compress(TAR + bytes(50_000))[:-2], "tar.gz", id="cut after the tar"
        ),
    ],
)
def test_detects_corruption_anywhere_in_archive(content, packing):
    with pytest.raises(unpacking.CORRUPT_ARCHIVE_ERRORS):
        unpack(content, packing)


def test_fully_extracts_archives_larger_than_buffers():
    text = b"".join(b"%d 1:%d\r\n" % (i % 2, i) for i in range(300_000))
    compressed = (
        gzip.compress(text[:999]) + gzip.compress(b"") + gzip.compress(text[999:], 1)
    )
    assert unpack(compressed, "gz") == [(None, text)]
    assert unpack(gzip.compress(make_tar(("big", text)), 1), "tar.gz") == [
        ("big", text)
    ]


@given(
    st.lists(
        st.sampled_from(
            [b"a", b"\r", b"\n", b"\xc3", b"\xa9", b"\x0c", b"\xef\xbb\xbf"]
        )
    )
)
def test_line_splitting_is_independent_of_read_boundaries(chunks):
    class ShortReadStream(io.BytesIO):
        def read(self, size):
            return super().read(2)

    text = b"".join(chunks)
    lines = [
        line
        for batch in unpacking.iter_line_batches(ShortReadStream(text))
        for line in batch
    ]
    assert lines == [line.decode(errors="replace") for line in text.splitlines()]


def test_validation_assigns_first_matching_status(spark, odd_dir):
    valid_archives = {
        0: ("replaced", 1, 6),
        1: ("current", 1, 20),
        2: ("replaced", 1, 6),
    }
    valid_archives |= {
        4: ("replaced", 1, 6),
        5: ("current", 1, 0),
        11: ("current", 3, 15),
    }
    invalid_ids_by_status = {
        "damaged": [3, 10, 12],
        "missing": [6, 7],
        "unknown_dataset": [8, 9],
    }
    expected = [(archive_id, *result) for archive_id, result in valid_archives.items()]
    expected += [
        (n, status, None, None)
        for status, ids in invalid_ids_by_status.items()
        for n in ids
    ]
    assert_rows_equal(staging.validate_archives(spark, odd_dir), expected)


def test_gzip_staging_matches_reference(spark, tables):
    expected = [
        row[:2] + row[4:]
        for row in plain.expected_staged_rows(tables)
        if row[3] is None
    ]
    assert_rows_equal(staging.stage_gzip_dataset(spark, tables), expected)


def test_tar_staging_matches_reference(spark, tables):
    expected = [row for row in plain.expected_staged_rows(tables) if row[3] is not None]
    assert_rows_equal(staging.stage_tar_dataset(spark, tables), expected)


def test_staged_samples_match_valid_lines(spark, odd_dir):
    expected = [
        (dataset, name, member_no, line_no, parsed[0], *map(list, zip(*parsed[1])))
        for dataset, name, member_no, _, line_no, line in plain.expected_staged_rows(
            odd_dir
        )
        if (parsed := plain.parse(line))
    ]
    assert_rows_equal(staging.stage_dataset(spark, odd_dir), expected)


def test_streaming_staging_final_state_matches_reference(spark, tables, tmp_path):
    staged = plain.expected_staged_files(tables)
    expected = [
        (*key, archive_id, len(lines)) for key, (archive_id, lines) in staged.items()
    ]
    assert_rows_equal(
        streams.stream_stage_archives(spark, tables, str(tmp_path)), expected
    )

    def count_lines_by_archive(directory):
        part_files = map(pq.ParquetFile, directory.rglob("*.parquet"))
        rows = (row for part_file in part_files for row in part_file.read().to_pylist())
        return Counter(row["archive_id"] for row in rows if row.get("line") is not None)

    expected_counts = Counter(
        {archive_id: len(lines) for archive_id, lines in staged.values()}
    )
    assert count_lines_by_archive(tmp_path / "lines/rows") == expected_counts
    assert set(count_lines_by_archive(tmp_path)) <= set(expected_counts)


def test_trains_separate_model_per_staged_dataset(spark, odd_dir, tmp_path):
    loss_curves_df = staging.stage_and_train(spark, odd_dir, str(tmp_path))
    expected = []
    for dataset in ("A", "B/none", "C"):
        lines = [
            row[-1] for row in plain.expected_staged_rows(odd_dir) if row[0] == dataset
        ]
        rows = [
            {
                "label": label,
                "features": [{"feature_id": i, "value": v} for i, v in entries],
            }
            for label, entries in filter(None, map(plain.parse, lines))
        ]
        dense = plain.Dense.of(rows)
        losses = (
            [dense.loss(weights) for weights in dense.descend(10, 2e-6)] if rows else []
        )
        expected += [(dataset, t, len(rows), loss) for t, loss in enumerate(losses)]
        loss_file = f"{dataset_folder(str(tmp_path), dataset)}/loss.txt"
        assert_rows_equal(read_loss_curve(spark, loss_file), enumerate(losses))
    assert_rows_equal(loss_curves_df, expected, 1e-12)


def test_restaging_overwrites_output_and_reports_corrupt_archives(spark, tmp_path):
    download_dir = tmp_path / "down loads"
    staging_root = str(tmp_path / "staged")
    download_dir.mkdir()
    (download_dir / "a 1%.gz").write_bytes(TEXT)
    (download_dir / "b.gz").write_bytes(TEXT)

    def run_staging():
        return stage_dataset(
            list_archives(spark, str(download_dir), "A"), {"A": "gz"}, "A", staging_root
        )

    assert run_staging().count() == 2
    (download_dir / "b.gz").write_bytes(TEXT[:-1])
    assert_rows_equal(run_staging().select("file_name", "line"), [("a 1%.gz", "1 1:1")])
    rejected_df = spark.read.parquet(f"{dataset_folder(staging_root, 'A')}/refused")
    assert_rows_equal(rejected_df.select("file_name", "status"), [("b.gz", "damaged")])


def test_stages_archives_with_same_basename_and_rejects_empty_files(spark, tmp_path):
    for subdir, content in {"d1": TEXT, "d 2": TEXT, "d3": b""}.items():
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "part.gz").write_bytes(content)
    archives_df = list_archives(spark, f"{tmp_path}/d*/*.gz", "A")
    staging_root = str(tmp_path / "staged")
    lines_df = stage_dataset(archives_df, {"A": "gz"}, "A", staging_root)
    assert_rows_equal(lines_df.select("file_name"), [("d1/part.gz",), ("d 2/part.gz",)])
    rejected_df = spark.read.parquet(f"{dataset_folder(staging_root, 'A')}/refused")
    assert_rows_equal(
        rejected_df.select("file_name", "status"), [("d3/part.gz", "missing")]
    )


def test_quarantined_archives_persist_after_scratch_cleanup(spark, odd_dir, tmp_path):
    with scratch_scope(spark):
        staging.stage_gzip_dataset(spark, odd_dir, str(tmp_path))
    input_contents = [
        row["content"] for row in plain.read_rows(odd_dir, "dataset_archives")
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/*/refused").select(
        "archive_id", "content"
    )
    assert_rows_equal(
        rejected_df, [(i, input_contents[i] or b"") for i in (3, 6, 7, 10)]
    )


def test_quarantines_corrupt_archives_older_and_newer_than_current(spark, tmp_path):
    contents = [TEXT[:-1], TEXT, bytes(CONTENT_CHUNK_BYTES) + b"end"]
    for archive_id, content in enumerate(contents):
        (tmp_path / str(archive_id)).write_bytes(content)
    archives_df = spark.range(3).selectExpr(
        "id archive_id",
        "'A' dataset",
        "'a.gz' file_name",
        "timestamp_seconds(id) fetched_at",
        f"concat('file:{tmp_path}/', id) path",
        "1 packed_bytes",
    )
    lines_df = stage_dataset(archives_df, {"A": "gz"}, "A", str(tmp_path))
    assert_rows_equal(lines_df.select("archive_id", "line"), [(1, "1 1:1")])
    chunks = (
        spark.read.parquet(f"{tmp_path}/dataset-A/refused").orderBy("piece").collect()
    )
    quarantined = [
        b"".join(row.content for row in chunks if row.archive_id == n) for n in range(3)
    ]
    assert quarantined == [contents[0], b"", contents[2]]


def test_staging_rejects_all_archives_flagged_missing_or_corrupt(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    validation_df = staging.validate_archives(spark, data_dir).select(
        "archive_id", "status"
    )
    staging.stage_gzip_dataset(spark, data_dir, str(tmp_path))
    staging.stage_tar_dataset(spark, data_dir, str(tmp_path))
    rejected_df = (
        spark.read.parquet(f"{tmp_path}/*/refused")
        .filter("piece = 0")
        .select(validation_df.columns)
    )
    assert_rows_equal(
        rejected_df, validation_df.filter("status IN ('missing', 'damaged')").collect()
    )


def test_staging_empty_dataset_list_returns_no_rows(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(TEXT)
    archives_df = list_archives(spark, str(tmp_path), "A")
    assert (
        stage_datasets(archives_df, {}, [], str(tmp_path / "staged"))
        .select("line")
        .isEmpty()
    )


def test_staging_raises_for_dataset_not_in_catalog(spark, tmp_path):
    with pytest.raises(UnknownDatasetError, match=re.escape("['a']")):
        stage_dataset(
            list_archives(spark, str(tmp_path), "a"), {"A": "gz"}, "a", str(tmp_path)
        )
