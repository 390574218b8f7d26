"""The command line runner runs a job and turns gate failures into exit status 1."""

from __future__ import annotations

import os

import pytest

from orderlake.__main__ import job_names, main


def test_lists_registered_jobs():
    names = job_names()
    assert {"sales_daily", "full_refresh_run", "quality_gate", "stream_sales_daily"} <= set(names)


def test_gate_failure_exits_nonzero(spark, sf0001):
    assert main(["sales_daily", sf0001, "--show", "0"]) == 0
    # The sample data carries deliberately bad rows, so some staging check fails.
    assert main(["quality_gate", sf0001, "--show", "0"]) == 1
    assert os.path.isdir(sf0001)


def test_jobs_on_a_window_take_its_bounds(spark, sf0001, capsys):
    july = ["--start", "2025-07-01 00:00:00", "--end", "2025-07-31 23:59:59"]
    counts = []
    for window in ([], july):
        assert main(["load_summary", sf0001, *window]) == 0
        counts.append(capsys.readouterr().out)
    assert counts[0] != counts[1]
    with pytest.raises(SystemExit):
        main(["sales_daily", sf0001, *july])
