"""The physical plans have the shape the jobs are written for."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from compare import data_dir
from webreach.plans import cells, report


def plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_counting_plan_pushes_the_window_and_prunes_columns(spark):
    text = plan(report.collect_host_counts(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2026-03-02T00:00), LessThan(ts,2026-04-01T00:00)" in text
    assert "logged_at" not in text.split("ReadSchema:")[1].splitlines()[0]
    assert text.count("regexp_extract_all") == 1
    assert "EvalPython" not in text


def test_report_limits_each_nation_before_the_shuffle(spark):
    text = plan(report.top_hosts_report(spark, data_dir("sf0.01")))
    assert text.count("WindowGroupLimit") >= 2
    assert "EvalPython" not in text


def test_full_ranking_splits_large_nations_by_range(spark):
    text = plan(report.rank_hosts(spark, data_dir("sf0.01")))
    # Rows are numbered within (range slice, nation); only the small summary of
    # slice sizes is windowed by nation alone.
    assert re.search(r"row_number\(\) windowspecdefinition\(_range_slice#\d+, nation#\d+", text)


def test_plan_does_not_depend_on_the_number_of_files(spark, out):
    actions = spark.read.parquet(f"{data_dir('sf0.01')}/user_actions.parquet")
    actions.repartition(24).write.parquet(f"{out}/user_actions.parquet")

    def steps(folder):
        return re.findall(r"^\(\d+\) (\w+)", plan(report.collect_host_counts(spark, folder)), re.M)

    assert steps(out) == steps(data_dir("sf0.01"))


def test_key_range_scan_is_pushed_down(spark):
    text = plan(cells.scan_key_range(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(row_key," in text and "LessThan(row_key," in text
