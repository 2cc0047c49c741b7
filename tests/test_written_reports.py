"""Outputs on disk: counts that replace the previous run's, and report files read back byte for byte."""

from __future__ import annotations

import glob

import pytest

from compare import data_dir, spark_rows
from webreach.plans import report, saved
from webreach.sinks.files import read_lines, write_counts, write_report
from webreach.sources.counts import read_count_records, read_counts
from webreach.sources.runs import current_run, replace_run

COUNTS = "nation string, host string, users bigint"


def test_sequence_counts_replace_the_previous_run(spark, out):
    write_counts(spark.createDataFrame([("US", f"h{k}.test", k) for k in range(50)], COUNTS).repartition(5), out, "sequence")
    second = [("FR", "a.test", 3), ("", "b.test", 4)]
    write_counts(spark.createDataFrame(second, COUNTS), out, "sequence")
    assert set(map(tuple, read_counts(spark, out, "sequence").collect())) == set(second)
    # A reader that takes a folder of SequenceFiles gets the current run's.
    assert read_count_records(spark, current_run(spark, out), "sequence").count() == 2


def test_stopped_run_leaves_the_previous_one(spark, out):
    counts = spark.createDataFrame([("FR", "a.test", 3)], COUNTS)
    write_counts(counts, out, "sequence")

    def stopped(folder):
        counts.write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        replace_run(spark, out, stopped)
    assert read_counts(spark, out, "sequence").collect() == counts.collect()


def test_report_through_saved_counts_can_run_again(spark, out):
    folder = data_dir("sf0.01")
    saved.report_through_saved_counts(spark, folder, days=30, out_dir=out).collect()
    again = saved.report_through_saved_counts(spark, folder, top_n=3, days=7, threshold=2, out_dir=out)
    assert spark_rows(again) == spark_rows(report.top_hosts_report(spark, folder, 3, 7, 2))


def joined_files(folder: str) -> bytes:
    parts = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, "rb") as file:
            parts.append(file.read())
    return b"".join(parts)


def expected_lines(data: bytes) -> list[tuple[int, int, str]]:
    lines, offset = [], 0
    for number, line in enumerate(data.split(b"\n")[:-1], start=1):
        lines.append((number, offset, line.decode()))
        offset += len(line) + 1
    return lines


def test_lines_of_odd_values(spark, out):
    """Nations and hosts made up to hold line ends, blanks and other scripts."""
    rows = [("", "a.test", 9, 1), ("F\r", "b\n.test", 8, 1), ("F\r", "é.test", 7, 2), ("\n", "", 6, 1), ("中", 'q".test', 5, 1)]
    write_report(spark.createDataFrame(rows, "nation string, host string, users bigint, rank bigint"), out)
    ranking, nations = joined_files(f"{out}/ranking"), joined_files(f"{out}/nations")
    assert ranking.decode() == ",a.test,9\n\n,,6\nF\r,b\n.test,8\nF\r,é.test,7\n中,q\".test,5\n"
    assert nations.decode() == "\n\n\nF\r\n中\n"
    for folder, data in (("ranking", ranking), ("nations", nations)):
        found = sorted(map(tuple, read_lines(spark, f"{out}/{folder}").collect()))
        assert found == expected_lines(data)


def test_lines_over_several_files_and_splits(spark, out):
    spark.range(3000).selectExpr("repeat('x', cast(id % 40 as int)) AS value").repartition(3).write.text(f"{out}/lines")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert sorted(map(tuple, read_lines(spark, f"{out}/lines").collect())) == expected_lines(joined_files(f"{out}/lines"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_report_files_hold_the_report(spark, out):
    folder = data_dir("odd")
    lines = report.write_report_files(spark, folder, top_n=5, out_dir=out).collect()
    lines = report.write_report_files(spark, folder, top_n=4, out_dir=out).collect()
    ranked = sorted(report.top_hosts_report(spark, folder, 4, threshold=1).collect(), key=lambda r: (r.nation, r.rank))
    assert ranked
    assert [r.line for r in sorted(lines, key=lambda r: r.line_no) if r.output == "ranking"] == [f"{r.nation},{r.host},{r.users}" for r in ranked]
    assert [r.line for r in sorted(lines, key=lambda r: r.line_no) if r.output == "nation"] == sorted({r.nation for r in ranked})
    assert report.write_report_files(spark, folder, threshold=10**6, out_dir=out).count() == 0
