"""The daily store, backfills and streaks."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from compare import data_dir, spark_rows
from webreach.plans import history, report


def test_reloading_a_day_replaces_only_that_day(spark, out):
    folder = data_dir("sf0.01")
    store = f"{out}/sets"
    march = history.DEFAULT_LOAD_DAYS
    full = spark_rows(history.daily_user_sets(spark, folder, march, store))
    again = spark_rows(history.daily_user_sets(spark, folder, [dt.date(2026, 3, 5)], store))
    assert again == full
    other = spark_rows(history.daily_user_sets(spark, data_dir("sf0.001"), [dt.date(2026, 3, 5)], store))
    small_day = spark_rows(history.daily_user_sets(spark, data_dir("sf0.001"), [dt.date(2026, 3, 5)], f"{out}/small"))
    kept = {row for row in full if row[0] != dt.date(2026, 3, 5)}
    assert set(other) == kept | set(small_day)


def test_window_counts_from_sets_equal_counts_from_log(spark, out):
    folder = data_dir("sf0.01")
    got = history.window_counts_from_daily_sets(spark, folder, 7, "2026-03-20", store=f"{out}/sets")
    assert spark_rows(got) == spark_rows(report.collect_host_counts(spark, folder, 7, "2026-03-20"))


def test_reloading_a_day_without_visits_clears_it(spark, out):
    folder, day = data_dir("sf0.01"), dt.date(2026, 3, 5)
    loaded = history.daily_user_sets(spark, folder, [day, dt.date(2026, 3, 6)], f"{out}/sets")
    assert loaded.where("day = '2026-03-05'").count()
    # The same log, made up to have lost one day.
    actions = spark.read.parquet(f"{folder}/user_actions.parquet").where("date(ts) != '2026-03-05'")
    actions.write.parquet(f"{out}/user_actions.parquet")
    again = history.daily_user_sets(spark, out, [day], f"{out}/sets")
    assert {row.day for row in again.select("day").distinct().collect()} == {dt.date(2026, 3, 6)}


def test_window_with_an_unloaded_day_is_refused(spark, out):
    days = [dt.date(2026, 3, 5), dt.date(2026, 3, 6)]
    with pytest.raises(ValueError, match="2026-03-04"):
        history.window_counts_from_daily_sets(spark, data_dir("sf0.01"), 3, "2026-03-07", f"{out}/sets", days)


def test_folders_of_tables_have_stores_of_their_own(spark):
    assert history.default_store(spark, "/logs/a") != history.default_store(spark, "/logs/b")


def test_backfill_without_ranked_hosts_is_empty_and_done(spark, out):
    folder, first = data_dir("sf0.01"), "2026-03-10 00:00:00"
    for _ in range(2):
        assert history.backfill_daily_rankings(spark, folder, 5, 1, 10**9, first, first, out=f"{out}/none").count() == 0
    assert len(glob.glob(f"{out}/none/day=*/*.parquet")) == 1


def test_days_are_written_in_few_files(spark, out):
    actions = spark.read.parquet(f"{data_dir('sf0.01')}/user_actions.parquet").repartition(16)
    actions.write.parquet(f"{out}/user_actions.parquet")
    history.daily_user_sets(spark, out, store=f"{out}/sets")
    assert len(glob.glob(f"{out}/sets/day=*/*.parquet")) <= 2 * len(history.DEFAULT_LOAD_DAYS)


def test_backfill_matches_separate_runs_and_resumes(spark, out):
    folder = data_dir("sf0.01")
    first, last = "2026-03-10 00:00:00", "2026-03-14 00:00:00"
    target = f"{out}/rankings"
    part = history.backfill_daily_rankings(spark, folder, 100, 2, 3, first, "2026-03-12 00:00:00", out=target)
    whole = history.backfill_daily_rankings(spark, folder, 100, 2, 3, first, last, out=target)
    assert part.count() < whole.count()
    for day in range(10, 15):
        as_of = dt.datetime(2026, 3, day)
        separate = report.top_hosts_report(spark, folder, 100, 2, 3, as_of)
        tagged = {row for row in spark_rows(whole) if row[0] == as_of}
        assert tagged == {(as_of, *row) for row in spark_rows(separate)}


def test_rank_streaks_on_a_hand_built_listing(spark):
    from webreach.operators.history import rank_streaks

    def day(d):
        return dt.datetime(2026, 3, d)

    # Invented listings: host a listed on days 1-2 and 4-6, host b on days 1 and 3.
    rows = [("US", "a", day(d)) for d in (1, 2, 4, 5, 6)] + [("US", "b", day(d)) for d in (1, 3)]
    listing = spark.createDataFrame(rows, "nation string, host string, as_of timestamp_ntz")
    got = {(r.host, r.streak, r.streak_start, r.days_listed) for r in rank_streaks(listing).collect()}
    assert got == {("a", 3, day(4), 5), ("b", 1, day(1), 2)}
