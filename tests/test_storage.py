"""Tests for scratch storage, snapshots and upsert tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.frames import make_weights_df
from widelogit.plans.layout import create_local_table
from widelogit.storage import files, scratch, upserts
from widelogit.storage.snapshots import SnapshotStore
from widelogit.storage.upserts import UpsertTable, make_aggregate_merge

COUNTS_SCHEMA = "key string, n bigint"


def make_counts_table(spark, folder):
    return UpsertTable(
        spark, str(folder), COUNTS_SCHEMA, make_aggregate_merge(["key"], n=F.sum)
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = files.make_folder(
        spark, scratch.get_shared_folder(spark)
    ).removeprefix("file:")
    written_files = scratch.materialize(spark.range(3)).inputFiles()
    assert written_files
    assert all(path.startswith(f"file://{shared_folder}/") for path in written_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_rolling_checkpoints_keep_only_the_latest(spark):
    checkpoints = scratch.RollingCheckpoints(keep=2)
    paths = [checkpoints.save(spark.range(1)).inputFiles()[0] for _ in range(3)]
    assert [files.exists(spark, path) for path in paths] == [False, True, True]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_table = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_path = scratch.materialize(outer_table).inputFiles()[0]
    assert not files.exists(spark, scoped_path)
    assert outer_table.count() == scratch.materialize(outer_table).count() == 1


@pytest.mark.parametrize(
    "name",
    [".git/HEAD", "_notes.txt", "lr=0.1.txt", "lr=0.1/notes.txt", "part-one.txt"],
)
def test_overwrite_check_rejects_folder_with_non_spark_files(spark, tmp_path, name):
    spark_files = [
        "_SUCCESS",
        "._SUCCESS.crc",
        "a=1/b=2/part-00000-x.parquet",
        "_temporary/0/x",
    ]
    for relative_path in (*spark_files, name):
        files.check_safe_to_overwrite(spark, str(tmp_path))
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).touch()
    with pytest.raises(FileExistsError):
        files.check_safe_to_overwrite(spark, str(tmp_path))


def test_snapshots_reuse_their_slots(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path), slots=2)
    assert snapshots.latest() is None
    for step in range(3):
        snapshots.save(step, make_weights_df(spark, {7: float(step)}), loss=step / 2)
    assert_rows_equal(snapshots.latest().weights, [(7, 2.0)])
    assert_rows_equal(snapshots.history("loss double"), [(0.0,), (0.5,), (1.0,)])
    assert len(list((tmp_path / "weights").iterdir())) == 2


def test_merge_write_size_is_independent_of_table_size(spark, tmp_path):
    bytes_written = []
    for num_rows in (1000, 100_000):
        folder = tmp_path / str(num_rows)
        table = make_counts_table(spark, folder)
        table.seed(spark.range(num_rows).selectExpr("string(id) AS key", "1 AS n"))
        files_before = set(folder.rglob("*.parquet"))
        table.merge(0, spark.range(10).selectExpr("string(id) AS key", "1 AS n"))
        files_after = set(folder.rglob("*.parquet"))
        assert files_before < files_after
        assert table.read().agg(F.count("*"), F.sum("n")).first() == (
            num_rows,
            num_rows + 10,
        )
        bytes_written.append(
            sum(path.stat().st_size for path in files_after - files_before)
        )
    assert bytes_written[0] == bytes_written[1]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    changes = create_local_table(spark, [("a", 1)], COUNTS_SCHEMA)
    assert_rows_equal(table.read(), [])
    table.merge(0, changes)
    # Simulate the truncated delta file left by a crash during the next merge.
    (tmp_path / "slot-0/delta_no=2").mkdir()
    (tmp_path / "slot-0/delta_no=2/part-0.parquet").write_bytes(b"PAR1 cut short")
    assert_rows_equal(table.read(), [("a", 1)])
    for _ in range(2):
        table.merge(1, changes)
    table.seed(create_local_table(spark, [("late", 9)], COUNTS_SCHEMA))
    assert_rows_equal(table.read(), [("a", 2)])


def test_compaction_bounds_delta_count_without_breaking_active_readers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MIN_COMPACTION_BYTES", upserts.MIN_DELTA_BYTES)
    table = make_counts_table(spark, tmp_path)
    table.seed(create_local_table(spark, [("a", 0), ("b", 5)], COUNTS_SCHEMA))
    for batch_id in range(7):
        pre_merge_snapshot = table.read()
        table.merge(batch_id, create_local_table(spark, [("a", 1)], COUNTS_SCHEMA))
        assert_rows_equal(pre_merge_snapshot, [("a", batch_id), ("b", 5)])
        assert len(list(tmp_path.glob("slot-*/delta_no=*"))) <= 6


def test_small_deltas_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "TIER_WIDTH", 2)
    table = make_counts_table(spark, tmp_path)
    for num_batches in range(1, 12):
        table.merge(
            num_batches - 1, create_local_table(spark, [("a", 1)], COUNTS_SCHEMA)
        )
        assert_rows_equal(table.read(), [("a", num_batches)])
        delta_folders = {path.rpartition("/")[0] for path in table.read().inputFiles()}
        assert len(delta_folders) == num_batches.bit_count()
