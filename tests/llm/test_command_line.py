"""Tests for the corpus query CLI."""

import pytest

from heatline.llm import __main__ as command_line


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "repeated_passages" in capsys.readouterr().out


def test_writes_query_result_as_parquet(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    output = str(tmp_path / "labels")
    command_line.main(["license_labels", "--data-dir", sample_dir, "--output", output])
    assert not spark.read.parquet(output).where("labels = 'mit'").isEmpty()
