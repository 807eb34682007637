"""Tests for the command-line interface."""

import re
from datetime import date
from pathlib import Path

import pytest

from heatline import cli, jobs, plans
from heatline.jobs import alerts
from tests.comparing import collect_sorted_rows

PATH_ARGS = ["--source", "in", "--output", "out"]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(cli.signal, "signal", lambda signum, handler: None)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_use_types_and_defaults_from_job_signature():
    parse = cli.build_parser().parse_args
    extra_args = ["--checkpoint", "state", "--lateness-ms", "none", "--end-of-input"]
    options = parse(["alert-on-rising-streaks", *PATH_ARGS, *extra_args])
    assert options.run is alerts.alert_on_rising_streaks
    assert (options.interval_ms, options.lateness_ms, options.end_of_input) == (
        120_000,
        None,
        True,
    )
    options = parse(["merge-day-into-sessions", *PATH_ARGS, "--day", "2024-02-29"])
    assert options.day == date(2024, 2, 29)


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "count-words-in-files" in capsys.readouterr().out


@pytest.mark.parametrize("package, page", [(jobs, "jobs.md"), (plans, "queries.md")])
def test_docs_match_discovered_entry_points(package, page):
    text = (Path(__file__).parents[1] / "docs" / page).read_text()
    documented = {
        name.replace("-", "_")
        for name in re.findall(r"^\| `(.+?)`", text, re.MULTILINE)
    }
    assert documented == set(cli.discover_entry_points(package))


def test_job_runs_and_prints_result(run, tmp_path, capsys):
    (tmp_path / "text.txt").write_text("warm warm\ncold")
    path_args = ["--source", tmp_path / "text.txt", "--output", tmp_path / "totals"]
    run("--show", 5, "count-words-in-files", *path_args)
    assert "|warm|2  |" in capsys.readouterr().out


def test_named_query_writes_result_table(spark, run, odd_dir, tmp_path):
    run(
        "query",
        "store_reconciliation",
        "--data-dir",
        odd_dir,
        "--output",
        tmp_path / "result",
    )
    findings = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "sensor_id", "finding"
    )
    assert ("retired", "orphan") in findings
