"""Streaming jobs over a log split into files, read in several micro-batches.

The final tables must equal the reference SQL over the whole log, whatever the
batching, and a stopped job resumed from its checkpoint must neither lose nor
repeat rows.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff, duckdb_rows, spark_rows
from webreach.plans import cells, streams, streams_sql
from webreach.streaming import daily, ingest

PARTS = 5


@pytest.fixture(scope="module")
def split_log(tmp_path_factory):
    """sf0.01's action log as PARTS files in arrival order, plus the original folder."""
    source = data_dir("sf0.01")
    table = pq.read_table(os.path.join(source, "user_actions.parquet"))
    folder = tmp_path_factory.mktemp("split")
    target = folder / "user_actions.parquet"
    target.mkdir()
    step = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        pq.write_table(table.slice(i * step, step), target / f"part-{i}.parquet")
    return str(folder), source


CASES = [
    (streams.stream_ingest_actions, streams_sql.CLEAN_ACTIONS),
    (streams.stream_daily_host_users, streams_sql.DAILY_STREAM_COUNTS),
    (streams.stream_daily_top_hosts, streams_sql.DAILY_STREAM_TOP_HOSTS),
    (streams.stream_late_rows, streams_sql.LATE_STREAM_ROWS),
    (streams.stream_malformed_urls, streams_sql.MALFORMED_STREAM_ROWS),
    (streams.stream_hourly_nation_users, streams_sql.HOURLY_NATION_USERS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_micro_batches_give_the_batch_result(spark, split_log, job, sql, out):
    folder, source = split_log
    result = job(spark, folder, root=out, max_files_per_trigger=1)
    _, expected = duckdb_rows(sql, source)
    got = spark_rows(result)
    assert got == expected, diff(got, expected)


def test_restart_resumes_without_loss_or_repeats(spark, split_log, tmp_path):
    folder, source = split_log
    partial = tmp_path / "partial"
    table = partial / "user_actions.parquet"
    table.mkdir(parents=True)
    parts = sorted(os.listdir(os.path.join(folder, "user_actions.parquet")))
    for name in parts[:2]:
        os.link(os.path.join(folder, "user_actions.parquet", name), table / name)
    root = str(tmp_path / "job")
    streams.stream_ingest_actions(spark, str(partial), root=root, max_files_per_trigger=1)
    streams.stream_daily_host_users(spark, str(partial), root=root + "-daily", max_files_per_trigger=1)
    for name in parts[2:]:
        os.link(os.path.join(folder, "user_actions.parquet", name), table / name)
    clean = streams.stream_ingest_actions(spark, str(partial), root=root, max_files_per_trigger=2)
    daily = streams.stream_daily_host_users(spark, str(partial), root=root + "-daily", max_files_per_trigger=2)
    assert spark_rows(clean) == duckdb_rows(streams_sql.CLEAN_ACTIONS, source)[1]
    assert spark_rows(daily) == duckdb_rows(streams_sql.DAILY_STREAM_COUNTS, source)[1]


@pytest.mark.parametrize("backwards", [False, True])
def test_closed_days_hold_the_final_counts_in_any_order(spark, split_log, tmp_path, backwards):
    folder, _ = split_log
    table = tmp_path / "log" / "user_actions.parquet"
    table.mkdir(parents=True)
    for i in range(PARTS):
        part = table / f"part-{i}.parquet"
        shutil.copy(os.path.join(folder, "user_actions.parquet", part.name), part)
        # Files are read from the oldest to the newest.
        os.utime(part, (1_700_000_000 + (-i if backwards else i) * 60,) * 2)
    root = str(tmp_path / "job")
    final = streams.stream_daily_top_hosts(spark, str(tmp_path / "log"), threshold=2, root=root, max_files_per_trigger=1)
    ranking, nations = spark.read.parquet(f"{root}/ranking"), spark.read.parquet(f"{root}/nations")
    days = [row.day for row in spark.read.parquet(f"{root}/closed").select("day").distinct().collect()]
    assert len(days) > 20
    expected = spark_rows(final.where(final.day.isin(days)))
    assert spark_rows(ranking.select(*final.columns)) == expected
    assert spark_rows(nations.select("day", "nation")).keys() == {(row[0], row[1]) for row in expected}


def test_counting_reads_back_only_earlier_batches(spark, out, monkeypatch):
    """Made-up visits with repeats, missing fields and a late row, in two batches."""
    first, second, later = (dt.datetime(2026, 3, day, 12) for day in (1, 2, 20))
    site = "http://a.example/"
    batches = [
        [
            (first, "u1", "US", site, first),
            (first, "u1", "US", site, first),
            (first, None, "US", site, first),
            (first, "u2", None, site, first),
            (first, "u2", "US", None, first),
            (second, "u2", "US", site, later),
            (later, "u3", "US", site, later),
        ],
        [(first, "u1", "US", site, first), (first, None, "US", site, first), (first, "u4", "US", site, second)],
    ]
    read_back = []
    read = daily.read_day_batches

    def counted(*args, before=None):
        rows = read(*args, before=before)
        read_back.append(rows.count() if before is not None else 0)
        return rows

    monkeypatch.setattr(daily, "read_day_batches", counted)
    counter = daily.BucketCounter(out, daily.DAILY, ["nation", "host"], daily.host_visits)
    stored = []
    for i, rows in enumerate(batches):
        counter(spark.createDataFrame(rows, "ts timestamp_ntz, uid string, nation string, url string, logged_at timestamp_ntz"), i)
        stored.append(max(read_back))
    assert stored == [0, 2]
    counts = {(row.day.day, row.users) for row in counter.final_counts(spark).collect()}
    assert counts == {(1, 3), (20, 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{out}/closed").select("nation", "host", "users").collect()] == [("US", "a.example", 3)]
    assert spark.read.parquet(f"{out}/late").count() == 1


def test_ingestion_looks_for_stored_copies_once(spark, out, monkeypatch):
    """Made-up visits; rows of the second batch repeat stored ones, with missing fields too."""
    noon, site = dt.datetime(2026, 3, 1, 12), "http://a.example/"
    good, no_nation, no_url = (noon, "u1", "US", site, noon), (noon, "u1", None, site, noon), (noon, "u1", "US", None, noon)
    new = (noon, "u2", "US", site, noon)
    plans = []
    write = ingest.write_day_batch

    def planned(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(ingest, "write_day_batch", planned)
    handler = ingest.IngestBatch(f"{out}/clean", f"{out}/quarantine")
    for i, rows in enumerate([[good, good, no_nation, no_url], [good, no_nation, no_url, new, new]]):
        handler(spark.createDataFrame(rows, ingest.ACTION_SCHEMA), i)
    # A write whose plan reads the stored rows would search them again after the write before it.
    assert len(plans) == 4 and not any("FileScan" in plan for plan in plans)
    assert spark_rows(ingest.clean_table(spark, handler.clean)) == {good: 1, new: 1}
    assert spark_rows(ingest.quarantine_table(spark, handler.quarantine)) == {
        (*no_nation, "null_nation"): 1,
        (*no_url, "null_url"): 1,
        (*good, "repeat"): 2,
        (*no_nation, "repeat"): 1,
        (*no_url, "repeat"): 1,
        (*new, "repeat"): 1,
    }


def test_cells_arriving_in_any_order_merge_to_the_action_table(spark, tmp_path):
    folder = data_dir("sf0.01")
    source, cells_dir = spark.read.parquet(f"{folder}/action_cells.parquet"), tmp_path / "action_cells.parquet"
    shuffled = source.orderBy(F.xxhash64("row_key", "qualifier", "version"))
    shuffled.repartition(4, F.xxhash64("row_key", "qualifier", "version")).write.parquet(str(tmp_path / "all"))
    parts = sorted((tmp_path / "all").glob("*.parquet"))
    assert len(parts) == 4
    cells_dir.mkdir()
    root = str(tmp_path / "job")
    for group in (parts[:2], parts[2:]):
        for part in group:
            os.link(part, cells_dir / part.name)
        merged = streams.stream_cells_to_actions(spark, str(tmp_path), root=root, max_files_per_trigger=1)
    assert spark_rows(merged) == spark_rows(cells.cells_to_actions(spark, folder))


def test_approximate_daily_counts_are_within_bounds(spark, split_log, out):
    folder, source = split_log
    approx = {(r.day, r.nation, r.host): r.users_approx for r in streams.stream_approx_daily_host_users(
        spark, folder, root=out, max_files_per_trigger=1
    ).collect()}
    _, exact = duckdb_rows(streams_sql.DAILY_STREAM_COUNTS, source)
    exact = {(d, n, h): u for (d, n, h, u) in exact}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - u) <= max(3, 0.10 * u) for k, u in exact.items())
