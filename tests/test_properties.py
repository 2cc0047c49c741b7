"""Properties of the ordering operators and the report, over generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from webreach.operators import counting, ranking
from webreach.operators.sequence import fill_forward, positions

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.sampled_from(["hot", "hot", "hot", "b", "c", None])
rows = st.lists(st.tuples(groups, st.integers(0, 5), st.text("xyz", max_size=2)), min_size=1, max_size=60)


@SETTINGS
@given(rows=rows, parts=st.integers(1, 5))
def test_positions_equal_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, score int, name string").repartition(parts)
    order = [F.col("score").desc(), F.col("name").asc()]
    got = sorted((tuple(r) for r in positions(df, ["g"], order).collect()), key=repr)
    w = Window.partitionBy("g").orderBy(*order)
    want = sorted((tuple(r) for r in df.withColumn("rank", F.row_number().over(w).cast("bigint")).collect()), key=repr)
    assert [(g, s, n) for g, s, n, _ in got] == [(g, s, n) for g, s, n, _ in want]
    assert sorted(r[3] for r in got if r[0] == "hot") == list(range(1, 1 + sum(1 for r in rows if r[0] == "hot")))


values = st.one_of(st.none(), st.sampled_from(["", "p", "q"]))
series = st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.integers(0, 1000), values), min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(rows=series, parts=st.integers(1, 4))
def test_fill_forward_equals_last_non_null(spark, rows, parts):
    df = spark.createDataFrame(rows, "day string, t int, v string").repartition(parts)
    got = sorted((tuple(r) for r in fill_forward(df, ["day"], ["t"], ["v"]).select("day", "t", "v").collect()), key=repr)
    w = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = sorted((tuple(r) for r in df.select("day", "t", F.last("v", ignorenulls=True).over(w).alias("v")).collect()), key=repr)
    assert got == want


visits = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "u3", "u4", "u5", "u6"]),
        st.sampled_from(["US", "DE", "", None]),
        st.sampled_from(["http://a.example/", "b.example", "http://c.example:80/x", "about:blank", "/p", None]),
    ),
    min_size=1,
    max_size=80,
)


def _log(spark, rows):
    ts = dt.datetime(2026, 3, 20)
    return spark.createDataFrame(
        [(ts, u, n, url, ts) for u, n, url in rows], "ts timestamp_ntz, uid string, nation string, url string, logged_at timestamp_ntz"
    )


@SETTINGS
@given(rows=visits, top_n=st.integers(1, 3), threshold=st.integers(-1, 3))
def test_report_laws(spark, rows, top_n, threshold):
    log = _log(spark, rows)
    counts = counting.collect_host_counts(log, 30, "2026-04-01")
    report = {tuple(r) for r in ranking.top_hosts(counts, top_n, threshold).collect()}
    longer = {tuple(r) for r in ranking.top_hosts(counts, top_n + 1, threshold).collect()}
    stricter = {tuple(r) for r in ranking.top_hosts(counts, top_n, threshold + 1).collect()}
    doubled = counting.collect_host_counts(log.unionByName(log), 30, "2026-04-01")
    assert report == {r for r in longer if r[3] <= top_n}
    assert {r[:2] for r in stricter} <= {r[:2] for r in longer} | {r[:2] for r in report} or not stricter
    assert {(r[0], r[1]) for r in stricter} <= {(r[0], r[1]) for r in ranking.top_hosts(counts, 1000, threshold).collect()}
    assert {tuple(r) for r in doubled.collect()} == {tuple(r) for r in counts.collect()}
    hashed = {(r.nation, r.host): r.users for r in counting.hashed_host_counts(log, 30, "2026-04-01").collect()}
    exact = {(r.nation, r.host): r.users for r in counts.collect()}
    assert hashed.keys() == exact.keys() and all(hashed[k] <= exact[k] for k in exact)
