"""The command-line runner."""

from __future__ import annotations

import pytest

from oracle import normalise
from trackwise.__main__ import JOBS, main
from trackwise.plans import reports


def test_writes_the_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "pv_uv")
    assert main(["daily_pv_uv", sf001, "--set", "day=2025-03-18", "--set", "tz=+08:00", "--output", out]) == 0
    want = reports.daily_pv_uv(spark, sf001, day="2025-03-18", tz="+08:00")
    assert normalise(spark.read.parquet(out).collect()) == normalise(want.collect())


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_shows_rows(spark, sf001, capsys):
    assert main(["event_name_pairs", sf001, "--show", "3"]) == 0
    assert "rows" in capsys.readouterr().out
