"""Sessions, rolling audiences, cohorts and unusual hours on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from compare import data_dir, spark_rows
from webreach.plans import history, report

START = dt.datetime(2026, 3, 4)
VISITS = "ts timestamp_ntz, uid string, nation string, url string, host string"


def sessions(rows, gap):
    """Sessions by walking over each user's sorted visits."""
    found = []
    for uid in {row[1] for row in rows}:
        current = []
        for row in sorted({row for row in rows if row[1] == uid}):
            if current and (row[0] - current[-1][0]).total_seconds() >= gap:
                found.append(current)
                current = []
            current.append(row)
        found.append(current)
    return {(s[0][1], s[0][0], s[-1][0], len(s), len({row[4] for row in s})) for s in found}


def test_rolling_users_equal_separate_runs(spark):
    folder = data_dir("odd")
    series = spark_rows(history.rolling_host_users(spark, folder, 3, "2026-03-10", "2026-03-14"))
    runs = {(as_of, *row) for as_of in history.history.as_of_range("2026-03-10", "2026-03-14") for row in report.collect_host_counts(spark, folder, 3, as_of).collect()}
    assert set(series) == runs and max(series.values()) == 1
