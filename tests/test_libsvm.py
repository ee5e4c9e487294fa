"""Tests for parsing, validating and writing LIBSVM text. Corrupt lines are synthetic test data."""

import gzip
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from tests.comparing import assert_rows_equal
from tests.frames import make_lines_df, make_samples_df
from tests.odd_tables import INVALID_LINES, VALID_LINES
from widelogit.queries import text
from widelogit.sources import libsvm
from widelogit.sources.tables import write_table


def collect_samples(samples):
    return sorted(
        (row.label, [tuple(e) for e in row.features]) for row in samples.collect()
    )


def test_parsing_preserves_order_duplicates_and_zeros(spark):
    loaded = libsvm.load_lines(
        make_lines_df(spark, ["-1 3:1 2:0 3:1", "+1\t0:.5  8:2:x", "0"])
    )
    assert collect_samples(loaded.samples) == [
        (0, []),
        (0, [(2, 1.0), (1, 0.0), (2, 1.0)]),
        (1, [(-1, 0.5), (7, 2.0)]),
    ]


def test_invalid_lines_report_reason_and_token_position(spark):
    lines = make_lines_df(spark, VALID_LINES + [line for line, _, _ in INVALID_LINES])
    assert_rows_equal(libsvm.get_invalid_lines(lines).drop("line_id"), INVALID_LINES)
    rejects = libsvm.load_lines(lines).rejects
    assert_rows_equal(rejects.select("line", "reason", "token_no"), INVALID_LINES)


def test_parsing_matches_reference_parser_on_fuzzed_lines(spark):
    rng, lines = random.Random(3), []
    for _ in range(4000):
        chars = list(rng.choice(VALID_LINES[:-1]))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                [*" \t:.+-eE019x", "", "e400"]
            )
        lines.append("".join(chars))
    expected = sorted(filter(None, map(plain.parse, lines)))
    assert 1000 < len(expected) < 3000
    assert (
        collect_samples(libsvm.load_lines(make_lines_df(spark, lines)).samples)
        == expected
    )


def test_reads_file_directory_and_glob_paths(spark, tmp_path):
    (tmp_path / "a.svm").write_bytes(b"1 1:1\r\n1 1:1\n")
    (tmp_path / "b.svm.gz").write_bytes(gzip.compress(b"0 2:1\nbroken"))
    for path, labels in [("a.svm", [1, 1]), ("", [0, 1, 1]), ("*.gz", [0])]:
        samples = libsvm.read_libsvm(spark, str(tmp_path / path)).samples.collect()
        assert sorted(row.label for row in samples) == labels
        assert len({row.sample_id for row in samples}) == len(labels)


def test_load_overwrites_previous_output(spark, tmp_path):
    libsvm.load_lines(make_lines_df(spark, ["1 1:1", "broken"]), str(tmp_path))
    samples, rejects = libsvm.load_lines(make_lines_df(spark, ["0"]), str(tmp_path))
    assert collect_samples(samples) == [(0, [])]
    assert rejects.isEmpty()


@pytest.mark.parametrize("write", [libsvm.load_lines, libsvm.write_lines, write_table])
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(make_lines_df(spark, ["1 1:1"]), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_strict_mode_error_includes_invalid_line(spark, odd_dir):
    libsvm.load_lines(make_lines_df(spark, ["1 1:1"]), strict=True)
    with pytest.raises(libsvm.InvalidLineError, match="bad_entry.*'1 1:x'"):
        libsvm.load_lines(make_lines_df(spark, ["1 1:1", "1 1:x"]), strict=True)
    with pytest.raises(libsvm.InvalidLineError):
        text.validate_lines(spark, odd_dir, strict=True)


def test_write_and_read_lines_round_trip(spark, tmp_path):
    lines = [line for line, _, _ in INVALID_LINES] * 2
    libsvm.write_lines(make_lines_df(spark, lines), str(tmp_path))
    assert_rows_equal(
        libsvm.read_lines(spark, str(tmp_path)).select("line"), zip(lines)
    )


VALUES = st.floats(allow_nan=False, allow_infinity=False)
ENTRIES = st.tuples(st.integers(-(10**17), 10**17), VALUES)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.lists(ENTRIES)), min_size=10))
def test_format_and_parse_round_trip(spark, samples):
    lines = libsvm.format_lines(make_samples_df(spark, samples)).select("line")
    assert collect_samples(libsvm.classify_lines(lines)) == sorted(samples)


def test_export_writes_all_labelled_samples_losslessly(spark, odd_dir, tmp_path):
    libsvm.write_libsvm(make_samples_df(spark, [(1, [(0, 1.0)])]), str(tmp_path))
    exported = text.export_libsvm(spark, odd_dir, str(tmp_path)).collect()
    expected = {
        row["sample_id"]: (
            max(row["label"], 0),
            plain.filter_valid_entries(row["features"]),
        )
        for row in plain.read_rows(odd_dir, "train_samples")
        if row["label"] in (1, 0, -1)
    }
    assert {row.sample_id: plain.parse(row.line) for row in exported} == expected
    assert all(row.line.count(" ") == row.entries for row in exported)
    assert collect_samples(libsvm.read_libsvm(spark, str(tmp_path)).samples) == sorted(
        expected.values()
    )


def test_failed_strict_load_preserves_existing_table(spark, tmp_path):
    loaded = libsvm.load_lines(make_lines_df(spark, ["1 1:1"]), str(tmp_path))
    with pytest.raises(libsvm.InvalidLineError):
        libsvm.load_lines(
            make_lines_df(spark, ["0 2:1", "broken"]), str(tmp_path), strict=True
        )
    assert_rows_equal(loaded.samples.select("label"), [(1,)])
