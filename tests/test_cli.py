"""The command-line runs write the same results as the jobs they wrap."""

from __future__ import annotations

import glob
import os

import pytest

from compare import data_dir
from webreach.cli import run
from webreach.plans import report

AS_OF = "2026-04-01"


def text_lines(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="") as handle:
            lines += handle.read().splitlines()
    return lines


def test_report_writes_ranking_and_nation_files(spark, out):
    folder = data_dir("sf0.01")
    ranked = run(["report", folder, out, "5", "30", "10", "--as-of", AS_OF], spark)
    want = [r.line for r in report.ranking_text_lines(spark, folder, 5, 30, 10, AS_OF).orderBy("line_no").collect()]
    assert want and text_lines(os.path.join(out, "ranking")) == want
    nations = sorted({r.nation for r in ranked.collect()}, key=lambda n: n.encode())
    assert text_lines(os.path.join(out, "nations")) == nations


@pytest.mark.parametrize("fmt", ["parquet", "packed"])
def test_counts_then_rank_equals_the_report(spark, out, fmt):
    folder = data_dir("sf0.01")
    counts_dir, report_dir = os.path.join(out, "counts"), os.path.join(out, "report")
    run(["counts", folder, counts_dir, "30", "--as-of", AS_OF, "--format", fmt], spark)
    ranked = run(["rank", counts_dir, report_dir, "5", "10", "--format", fmt], spark)
    want = report.top_hosts_report(spark, folder, 5, 30, 10, AS_OF)
    assert sorted(tuple(r) for r in ranked.collect()) == sorted(tuple(r) for r in want.collect())


def test_dump_writes_every_record(spark, out):
    folder = data_dir("sf0.01")
    lines = run(["dump", os.path.join(folder, "count_records.parquet"), out], spark)
    records = spark.read.parquet(os.path.join(folder, "count_records.parquet")).collect()
    assert sorted(r.value for r in lines.collect()) == sorted(f"{r.key}==={r.value}" for r in records)
    raw = b"".join(open(p, "rb").read() for p in glob.glob(os.path.join(out, "part-*")))
    assert raw.count(b"\r\n") == len(records)
