"""Tests for the corpus query CLI."""

import pytest

from tests import plain
from widelogit.llm import __main__ as command_line


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in command_line.QUERIES)


def test_writes_query_result_to_parquet(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["warc_revisits", data_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(
        plain.read_rows(data_dir, "pages")
    )
