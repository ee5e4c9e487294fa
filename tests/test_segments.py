"""Tests that a segmented table keeps the latest version per key and leaves no stale rows on disk."""

import random

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal
from widelogit.plans.layout import create_local_table
from widelogit.storage.segments import SegmentedTable

SEGMENT_BYTES = 1000


class SimulatedCrash(Exception):
    """Raised by tests to inject a failure."""


@pytest.fixture
def table(spark, tmp_path):
    schema = "name string, version int, piece bigint"
    return SegmentedTable(
        spark, str(tmp_path), schema, ["name"], ["version"], SEGMENT_BYTES
    )


def upsert(spark, table, batch_id, units):
    """Upsert units given as ``{name: (version, num_rows)}``, counting each row as 100 bytes."""
    rows = [
        (name, version, 100 * num_rows) for name, (version, num_rows) in units.items()
    ]
    candidates = create_local_table(
        spark, rows, "name string, version int, unit_bytes bigint"
    )
    piece_expr = "explode(array_remove(sequence(0, unit_bytes div 100), 0)) AS piece"
    table.upsert(
        batch_id,
        candidates,
        lambda selected: selected.selectExpr("name", "version", piece_expr),
    )


def assert_table_contents(table, units):
    expected = [
        (n, v, p or None)
        for n, (v, num_rows) in units.items()
        for p in range(num_rows + 1)
    ]
    assert_rows_equal(table.read().drop("unit_bytes"), expected)


def read_stored_rows(folder):
    return [
        row
        for path in folder.rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]


@pytest.mark.parametrize("plans", [None, "as_if_huge"])
def test_upsert_keeps_only_latest_versions_and_bounds_segment_size(
    spark, table, tmp_path, request, plans
):
    if plans:
        request.getfixturevalue(plans)
    rng, latest = random.Random(0), {}
    assert_table_contents(table, latest)
    for batch_id, batch_size in enumerate([14, 0, 12, 9]):
        names = rng.sample("abcdefghijklmnopqrst", batch_size)
        units = {
            name: (rng.randrange(6), rng.choice([0, 1, 2, 3, 25])) for name in names
        }
        upsert(spark, table, batch_id, units)
        latest |= {
            n: unit for n, unit in units.items() if unit[0] > latest.get(n, (-1,))[0]
        }

        assert_table_contents(table, latest)
        data_rows = [row for row in read_stored_rows(tmp_path) if row.get("piece")]
        assert all(row["version"] == latest[row["name"]][0] for row in data_rows)
        for segment in tmp_path.glob("rows/segment=*"):
            sizes = [row["unit_bytes"] or 0 for row in read_stored_rows(segment)]
            assert sum(sizes) - max(sizes) < SEGMENT_BYTES


def test_small_batch_reads_and_rewrites_only_one_segment(spark, table, tmp_path):
    units = {f"{i:02}": (1, 2) for i in range(40)}
    upsert(spark, table, 0, units)
    other_files = [
        path
        for path in tmp_path.glob("rows/*/*.parquet")
        if path.parent.name != "segment=0"
    ]
    original_contents = [path.read_bytes() for path in other_files]
    assert len(other_files) > 8
    # Deliberately corrupt the other segments so that any job reading them fails.
    for path in other_files:
        path.write_bytes(b"not Parquet")
    upsert(spark, table, 1, {"01": (2, 0), "30": (0, 9)})
    for path, content in zip(other_files, original_contents):
        assert path.read_bytes() == b"not Parquet"
        path.write_bytes(content)
    assert_table_contents(table, units | {"01": (2, 0)})


def test_table_stays_consistent_on_crash_after_any_write(
    spark, table, tmp_path, monkeypatch
):
    initial = {name: (1, 3) for name in "abcdef"}
    changes = {"a": (2, 1), "e": (2, 30), "z": (1, 2)}
    upsert(spark, table, 0, initial)
    original_write, writes_until_crash = SegmentedTable._write, 0

    def write_then_crash(df, folder, overwrite_mode):
        nonlocal writes_until_crash
        original_write(df, folder, overwrite_mode)
        if (writes_until_crash := writes_until_crash - 1) == 0:
            raise SimulatedCrash

    monkeypatch.setattr(SegmentedTable, "_write", staticmethod(write_then_crash))
    # The three writes save the journal, add the new segments and apply the journal to the table.
    for writes_until_crash, expected in [
        (1, initial),
        (2, initial),
        (3, initial | changes),
    ]:
        with pytest.raises(SimulatedCrash):
            upsert(spark, table, 1, changes)
        assert_table_contents(table, expected)
    # Simulate the truncated files that a crash during the last write could leave.
    for path in tmp_path.glob("rows/segment=0/*.parquet"):
        path.write_bytes(b"PAR1 cut short")
    assert_table_contents(table, initial | changes)
    for _ in range(2):
        upsert(spark, table, 1, changes)
        assert_table_contents(table, initial | changes)
