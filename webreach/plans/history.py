"""Daily stores, backfills and rank history over the action log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.functions.timebounds import DAY, DEFAULT_AS_OF, in_window
from webreach.operators import activity, counting, history
from webreach.plans.report import DAYS, AsOf, actions_table
from webreach.session import tables_dir
from webreach.sources.tables import read_written

# The period the bundled log covers: every UTC day of March 2026.
DEFAULT_LOAD_DAYS = tuple(dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(31))
# Report dates of the daily backfill: each midnight from 2 March to 1 April 2026.
DEFAULT_BACKFILL = ("2026-03-02 00:00:00", "2026-04-01 00:00:00")
# The daily report's parameters, as in the original example run.
DAILY_TOP_N, DAILY_DAYS, DAILY_THRESHOLD = 100, 1, 10
RANKING_SCHEMA = "as_of timestamp_ntz, nation string, host string, users bigint, rank bigint, day date"


def daily_host_users(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Distinct users per UTC day, nation and host over the window."""
    return counting.daily_host_users(actions_table(spark, tables), days, as_of)


def hourly_host_users(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Distinct users per UTC hour, nation and host over the window, for intraday reports."""
    return counting.hourly_host_users(actions_table(spark, tables), days, as_of)


def rolling_host_users(
    spark: SparkSession, tables: str, days: int = DAYS, first: AsOf = DEFAULT_BACKFILL[0], last: AsOf = DEFAULT_BACKFILL[1]
) -> DataFrame:
    """Each host's users over the last ``days`` days as a daily series, one value for every midnight of a period."""
    as_ofs = history.as_of_range(first, last)
    visits = counting.to_visits(actions_table(spark, tables).where(in_window(F.col("ts"), as_ofs[0] - days * DAY, as_ofs[-1])))
    return activity.rolling_host_users(visits, days, as_ofs[0].date(), as_ofs[-1].date())


def default_store(spark: SparkSession, tables: str) -> str:
    """The store's folder for one folder of tables, so that logs of different origin never mix."""
    return tables_dir(spark, "daily_user_sets", tables)


def daily_user_sets(
    spark: SparkSession, tables: str, days: Sequence[dt.date] = DEFAULT_LOAD_DAYS, store: str | None = None
) -> DataFrame:
    """Load days into the incremental store of daily (nation, host, uid) visits.

    Loading a day replaces exactly that day's rows; other days are untouched.
    The store defaults to a folder under the session's shared checkpoint
    folder, one for each folder of tables. Returns the stored table after loading.
    """
    store = store or default_store(spark, tables)
    history.write_daily_sets(history.daily_visit_sets(actions_table(spark, tables), days), days, store)
    return history.stored_sets(spark, store)


def window_counts_from_daily_sets(
    spark: SparkSession,
    tables: str,
    days: int = DAYS,
    as_of: AsOf = DEFAULT_AS_OF,
    store: str | None = None,
    load_days: Sequence[dt.date] = DEFAULT_LOAD_DAYS,
) -> DataFrame:
    """Window counts from the stored daily sets instead of the raw log.

    The store is (re)loaded for ``load_days`` first; then only the window's
    day folders are read. A window with a day that was never loaded raises an error.
    """
    history.require_midnight(as_of)
    store = store or default_store(spark, tables)
    sets = daily_user_sets(spark, tables, load_days, store)
    history.require_loaded(spark, store, days, as_of)
    return history.window_counts_from_sets(sets, days, as_of)


def backfill_daily_rankings(
    spark: SparkSession,
    tables: str,
    top_n: int = DAILY_TOP_N,
    days: int = DAILY_DAYS,
    threshold: int = DAILY_THRESHOLD,
    first: AsOf = DEFAULT_BACKFILL[0],
    last: AsOf = DEFAULT_BACKFILL[1],
    out: str | None = None,
) -> DataFrame:
    """The daily report for every midnight of a past period, in one job.

    With ``out`` each day's ranking goes to its own ``as_of`` partition; a
    restart computes only the days not finished before, days without ranked hosts included.
    """
    as_ofs = history.as_of_range(first, last)
    actions = actions_table(spark, tables)
    if out is None:
        return history.backfill_rankings(actions, as_ofs, top_n, days, threshold)
    wanted = [a.date() for a in as_ofs]
    written = read_written(spark, out, RANKING_SCHEMA).where(F.col("day").isin(wanted) & F.col("rank").isNull())
    done = {row.day for row in written.select("day").distinct().collect()}
    todo = [a for a in as_ofs if a.date() not in done]
    if todo:
        rankings = history.backfill_rankings(actions, todo, top_n, days, threshold).withColumn("day", F.to_date("as_of"))
        history.write_days(rankings, out, spark.createDataFrame([(a.date(),) for a in todo], "day date"))
    rows = read_written(spark, out, RANKING_SCHEMA).where(F.col("day").isin(wanted) & F.col("rank").isNotNull())
    return rows.select("as_of", "nation", "host", "users", "rank")


def rank_streaks(
    spark: SparkSession,
    tables: str,
    top_n: int = DAILY_TOP_N,
    days: int = DAILY_DAYS,
    threshold: int = DAILY_THRESHOLD,
    first: AsOf = DEFAULT_BACKFILL[0],
    last: AsOf = DEFAULT_BACKFILL[1],
) -> DataFrame:
    """Each listed host's longest run of consecutive days in its nation's daily top list."""
    return history.rank_streaks(backfill_daily_rankings(spark, tables, top_n, days, threshold, first, last))
