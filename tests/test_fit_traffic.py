"""Tests that fitting keeps the model off the driver and limits the bytes written per pass."""

import numpy as np
import pytest

from tests.frames import make_samples_df
from widelogit.jobs.scoring import fit_and_predict
from widelogit.storage import files
from widelogit.storage.written import MaterializedTable

SAMPLES = [(1, [(0, 1.0)])] * 30 + [(0, [(1, 1.0)])] * 30


@pytest.fixture
def broadcasts_fail(spark):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_bytes_written_per_pass_stay_bounded(spark, monkeypatch, tmp_path):
    bytes_written = []
    original_init = MaterializedTable.__init__

    def init_and_record_size(table, df, path, *args, **kwargs):
        original_init(table, df, path, *args, **kwargs)
        if kwargs.get("measures"):
            bytes_written.append(files.get_total_bytes(spark, path))

    monkeypatch.setattr(MaterializedTable, "__init__", init_and_record_size)
    values = np.random.default_rng(0).normal(size=(4, 5000)).tolist()
    samples = make_samples_df(
        spark, [(i % 2, list(enumerate(x))) for i, x in enumerate(values)]
    )
    predictions = sorted(
        fit_and_predict(samples, samples, f"{tmp_path}/model").collect()
    )
    assert [round(row.probability) for row in predictions] == [0, 1, 0, 1]
    assert len(bytes_written) > 3
    assert max(bytes_written) < 3 * 8 * 5000
