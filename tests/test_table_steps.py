"""Table-level steps of the counting and ranking jobs, checked on small built rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from webreach.operators.compat import carry_forward
from webreach.operators.counting import default_url_scheme, window_visits
from webreach.operators.ranking import host_share_of_nation, top_hosts, top_n_per_nation
from webreach.plans.report import actions_table
from webreach.sinks.files import export_key_values, write_counts
from webreach.sources.counts import read_counts
from webreach.sources.legacy import transcode_column


def test_default_url_scheme(spark):
    urls = ["a.example/x", "http://b.example", "https://c.example", "HTTP://d.example", "httpbin.example/x", "", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.url for r in default_url_scheme(df).collect()]
    assert got == [
        "http://a.example/x",
        "http://b.example",
        "https://c.example",
        "http://HTTP://d.example",
        "httpbin.example/x",
        "http://",
        None,
    ]


def test_top_n_per_nation_matches_brute_force(spark):
    rows = [
        ("US", "a.example", 5),
        ("US", "b.example", 5),
        ("US", "c.example", 3),
        ("US", "d.example", 9),
        ("", "e.example", 1),
        ("DE", "f.example", 2),
        ("DE", "F.example", 2),
        ("DE", "g.example", 2),
    ]
    counts = spark.createDataFrame(rows, "nation string, host string, users bigint")
    for n in (0, 1, 2, 10):
        got = sorted(tuple(r) for r in top_n_per_nation(counts, n).collect())
        want = []
        for nation in {r[0] for r in rows}:
            group = sorted((r for r in rows if r[0] == nation), key=lambda r: (-r[2], r[1].encode()))
            want += [(*r, i + 1) for i, r in enumerate(group[:n])]
        assert got == sorted(want)


def test_carry_forward_matches_brute_force(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        ("d1", t + dt.timedelta(seconds=i), nation, host)
        for i, (nation, host) in enumerate(
            [(None, None), ("US", "a"), (None, "b"), (None, None), ("DE", None), (None, None)]
        )
    ] + [("d2", t, None, "c"), ("d2", t + dt.timedelta(seconds=1), "FR", None)]
    df = spark.createDataFrame(rows, "part string, ts timestamp_ntz, nation string, host string")
    got = sorted(tuple(r) for r in carry_forward(df, ["part"], ["ts"]).select("part", "ts", "nation", "host").collect())
    want = []
    for part in ("d1", "d2"):
        last = {"nation": None, "host": None}
        for r in sorted((r for r in rows if r[0] == part), key=lambda r: r[1]):
            last["nation"] = r[2] if r[2] is not None else last["nation"]
            last["host"] = r[3] if r[3] is not None else last["host"]
            want.append((part, r[1], last["nation"], last["host"]))
    assert got == sorted(want)


@pytest.mark.parametrize("fmt", ["parquet", "packed"])
def test_counts_round_trip(spark, out, fmt):
    rows = [("US", "a.example", 3), ("", "b.example", 2), ("DE", "c.example", 1)]
    counts = spark.createDataFrame(rows, "nation string, host string, users bigint")
    path = os.path.join(out, "counts")
    write_counts(counts, path, fmt)
    assert sorted(tuple(r) for r in read_counts(spark, path, fmt).collect()) == sorted(rows)


def test_export_key_values_writes_crlf_lines(spark, out):
    pairs = spark.createDataFrame([("US,a.example", 3), (",b.example", 2), ("US,", 1)], "key string, value int")
    path = os.path.join(out, "dump")
    export_key_values(pairs, path)
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))
    assert sorted(text.split(b"\r\n")[:-1]) == sorted([b"US,a.example===3", b",b.example===2", b"US,===1"])
    assert text.endswith(b"\r\n")


def test_transcode_column(spark):
    rows = [(1, "中文".encode("gbk")), (2, b"\xff"), (3, None), (4, b"plain")]
    df = spark.createDataFrame(rows, "value_id bigint, payload binary")
    got = dict(tuple(r) for r in transcode_column(df, "payload", "GBK").collect())
    assert got == {1: "中文", 2: "�", 3: None, 4: "plain"}
    utf8 = dict(tuple(r) for r in transcode_column(df, "payload", "utf-8").collect())
    assert utf8[4] == "plain" and utf8[2] == "�"
    with pytest.raises(ValueError):
        transcode_column(df, "payload", "klingon-8")


@pytest.mark.parametrize("top_n,threshold", [(3, 5), (1, 0), (0, 0), (100, -1)])
def test_host_share_matches_separate_ranking_and_audience(spark, top_n, threshold):
    visits = window_visits(actions_table(spark, data_dir("sf0.01")), 30, "2026-04-01")
    got = sorted(tuple(r) for r in host_share_of_nation(visits, top_n, threshold).collect())
    counts = visits.groupBy("nation", "host").agg(F.count_distinct("uid").alias("users"))
    audience = {r[0]: r[1] for r in visits.groupBy("nation").agg(F.count_distinct("uid")).collect()}
    want = sorted(
        (n, h, u, r, audience[n], u / audience[n]) for n, h, u, r in top_hosts(counts, top_n, threshold).collect()
    )
    assert got == want
    assert len(got) > 0 or top_n == 0
