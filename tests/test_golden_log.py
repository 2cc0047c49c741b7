"""A small hand-built action log with one row per edge case of the report.

Window: as_of 2024-01-30 00:00, one day, top 2, more than 1 user.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from webreach.operators import compat, counting, ranking
from webreach.sinks.files import export_lines, ranking_lines, write_report
from webreach.sources.counts import pack_counts

AS_OF = "2024-01-30 00:00:00"

# Invented visits; ids, hosts and nations are made up for the test.
GOLDEN_ROWS = [
    ("2024-01-28 23:59:59.999", "u9", "US", "http://a.example/"),
    ("2024-01-29 00:00:00", "u1", "US", "http://a.example/x"),
    ("2024-01-29 01:00:00", "u1", "US", "https://a.example:8443/y?q=1"),
    ("2024-01-29 02:00:00", "u2", "US", "a.example/z"),
    ("2024-01-29 03:00:00", "u3", "U,S", "http://a.example/a b"),
    ("2024-01-29 04:00:00", "u1", "US", "http://c.example/"),
    ("2024-01-29 05:00:00", "u2", "US", "http://c.example/"),
    ("2024-01-29 06:00:00", "u1", "US", "http://b.example/"),
    ("2024-01-29 07:00:00", "u2", "US", "http://b.example/"),
    ("2024-01-29 08:00:00", "u4", "US", "httpbin.example/get"),
    ("2024-01-29 09:00:00", "u5", "BR", "http://a.example/"),
    ("2024-01-29 10:00:00", "u6", None, "http://a.example/"),
    ("2024-01-29 11:00:00", "u7", "BR", None),
    ("2024-01-29 12:00:00", "u5", "BR", "http://A.example/"),
    ("2024-01-29 13:00:00", "u1", "DE", "/relative"),
    ("2024-01-29 14:00:00", "u2", "DE", ""),
    ("2024-01-29 15:00:00", "u1", "", "http://d.example/"),
    ("2024-01-29 16:00:00", "u2", "", "http://d.example/"),
    ("2024-01-29 17:00:00", "36c9b56f1f49", "FR", "http://e.example/"),
    ("2024-01-29 18:00:00", "df99d1ab1483", "FR", "http://e.example/"),
    ("2024-01-30 00:00:00", "u8", "US", "http://a.example/"),
]

EXPECTED_COUNTS = {
    ("", "d.example"): 2,
    ("BR", "A.example"): 1,
    ("BR", "a.example"): 1,
    ("DE", ""): 2,
    ("FR", "e.example"): 2,
    ("US", "a.example"): 3,
    ("US", "b.example"): 2,
    ("US", "c.example"): 2,
}

EXPECTED_REPORT = {("", "d.example", 2, 1), ("FR", "e.example", 2, 1), ("US", "a.example", 3, 1), ("US", "b.example", 2, 2)}

# What the original jobs computed on this log read as one split: carried fields, fingerprints.
EXPECTED_COMPATIBLE_COUNTS = {
    ("", "d.example"): 2,
    ("BR", "A.example"): 1,
    ("BR", "a.example"): 3,
    ("DE", ""): 2,
    ("FR", "e.example"): 1,
    ("US", "a.example"): 3,
    ("US", "b.example"): 3,
    ("US", "c.example"): 2,
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(dt.datetime.fromisoformat(t), u, n, url, dt.datetime.fromisoformat(t)) for t, u, n, url in GOLDEN_ROWS]
    return spark.createDataFrame(rows, "ts timestamp_ntz, uid string, nation string, url string, logged_at timestamp_ntz")


def test_counts(golden):
    counts = counting.collect_host_counts(golden, 1, AS_OF)
    assert {(r.nation, r.host): r.users for r in counts.collect()} == EXPECTED_COUNTS


def test_report(golden):
    report = ranking.top_hosts(counting.collect_host_counts(golden, 1, AS_OF), top_n=2, threshold=1)
    assert {tuple(r) for r in report.collect()} == EXPECTED_REPORT


def test_compatible_counts(golden):
    counts = compat.compatible_counts(golden, 1, AS_OF)
    assert {(r.nation, r.host): r.users for r in counts.collect()} == EXPECTED_COMPATIBLE_COUNTS


def test_duplicated_input_changes_nothing(golden):
    doubled = golden.unionByName(golden).repartition(3)
    counts = counting.collect_host_counts(doubled, 1, AS_OF)
    assert {(r.nation, r.host): r.users for r in counts.collect()} == EXPECTED_COUNTS


def test_zero_days_and_cut(golden):
    assert counting.collect_host_counts(golden, 0, AS_OF).count() == 0
    counts = counting.collect_host_counts(golden, 1, AS_OF)
    assert ranking.top_hosts(counts, top_n=0, threshold=1).count() == 0
    assert ranking.top_hosts(counts, top_n=2, threshold=-5).count() == 6
    with pytest.raises(ValueError):
        counting.collect_host_counts(golden, -1, AS_OF)


def test_report_files_byte_for_byte(spark, golden, out):
    report = ranking.top_hosts(counting.collect_host_counts(golden, 1, AS_OF), top_n=2, threshold=1)
    for _ in range(2):  # the second run replaces the first
        write_report(report, out)
    text = b"".join(p.read_bytes() for p in sorted((Path(out) / "ranking").glob("part-*")))
    assert text == b",d.example,2\nFR,e.example,2\nUS,a.example,3\nUS,b.example,2\n"
    nations = b"".join(p.read_bytes() for p in sorted((Path(out) / "nations").glob("part-*")))
    assert nations == b"\nFR\nUS\n"
    lines = ranking_lines(report).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [
        (1, ",d.example,2"), (2, "FR,e.example,2"), (3, "US,a.example,3"), (4, "US,b.example,2")
    ]


def test_export_lines_end_in_crlf(spark, golden, out):
    pairs = pack_counts(counting.collect_host_counts(golden, 1, AS_OF))
    export_lines(pairs, out)
    data = b"".join(p.read_bytes() for p in Path(out).glob("part-*"))
    lines = data.split(b"\r\n")
    assert lines[-1] == b""
    assert sorted(lines[:-1]) == sorted(f"{n},{h}==={u}".encode() for (n, h), u in EXPECTED_COUNTS.items())
