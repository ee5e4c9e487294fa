"""Tests for Spark session configuration and scan partitioning."""

from widelogit.plans import layout
from widelogit.plans.lookup import broadcast_row_limit
from widelogit.session import create_stream_session


def test_stream_session_inherits_config_without_modifying_parent(spark, as_if_huge):
    original_conf = spark.conf.getAll
    session = create_stream_session(spark, state_partitions=3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        session.conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
    assert broadcast_row_limit(session, 2) == broadcast_row_limit(spark, 2)
    assert spark.conf.getAll == original_conf


def test_only_small_scans_with_few_files_are_repartitioned(
    spark, tmp_path, monkeypatch
):
    def make_scan(name, num_files):
        spark.range(0, 100, 1, num_files).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    single_file = make_scan("one file", 1)
    multi_file = make_scan("many", spark.sparkContext.defaultParallelism)
    assert layout.repartition_small_scan(single_file, "id") is not single_file
    assert layout.repartition_small_scan(multi_file, "id") is multi_file
    monkeypatch.setattr(layout, "TASK_BYTES", 1)
    assert layout.repartition_small_scan(single_file, "id") is single_file
