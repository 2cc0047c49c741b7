"""Daily stores and multi-day history: daily user sets, backfills and streaks.

Distinct-user counts cannot be added across days, so the incremental store
keeps each day's distinct (nation, host, uid) visits; any window that ends on
a day boundary is then counted from the stored days without rescanning the
log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webreach.functions.timebounds import DAY, day_start, in_window, ntz_literal, require_midnight
from webreach.operators import counting, ranking
from webreach.sources.tables import read_written

DAILY_SET_COLUMNS = ["day", "nation", "host", "uid"]
DAILY_SET_SCHEMA = "nation string, host string, uid string, day date"


def daily_visit_sets(actions: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Distinct (day, nation, host, uid) visits of the given UTC days."""
    days = sorted(set(days))
    if not days:
        raise ValueError("no days to load")
    lo = dt.datetime.combine(days[0], dt.time())
    hi = dt.datetime.combine(days[-1], dt.time()) + DAY
    scanned = actions.where(in_window(F.col("ts"), lo, hi))
    visits = counting.to_visits(scanned).withColumn("day", F.to_date("ts"))
    wanted = F.col("day").isin([d.isoformat() for d in days]) if len(days) < (days[-1] - days[0]).days + 1 else F.lit(True)
    return visits.where(wanted).select(*DAILY_SET_COLUMNS).distinct()


def write_days(rows: DataFrame, path: str, marks: DataFrame | None = None) -> None:
    """Replace whole days of a table laid out by ``day``, and keep its other days.

    Dynamic partition overwrite replaces a day's folder only once its new
    files are committed, so a stopped run never leaves a partial day. ``marks``
    adds one row for each day that was worked on, with its other columns null: a
    day without results then replaces its old rows too, and counts as done.
    Rows are dealt by day first, so a day is written in few files, and adaptive
    execution splits busy days.
    """
    if marks is not None:
        rows = rows.unionByName(marks, allowMissingColumns=True)
    (
        rows.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def write_daily_sets(sets: DataFrame, days: Sequence[dt.date], store: str) -> None:
    """Upsert whole days into the store: ``days`` are replaced, others kept."""
    write_days(sets, store, sets.sparkSession.createDataFrame([(day,) for day in sorted(set(days))], "day date"))


def stored_sets(spark: SparkSession, store: str) -> DataFrame:
    """The distinct visits of every stored day."""
    return read_written(spark, store, DAILY_SET_SCHEMA).where("host IS NOT NULL").select(*DAILY_SET_COLUMNS)


def require_loaded(spark: SparkSession, store: str, days: int, as_of: str | dt.datetime) -> None:
    """Raise if a day of the window has never been loaded into the store."""
    end = require_midnight(as_of).date()
    window = {end - dt.timedelta(days=i + 1) for i in range(days)}
    marks = read_written(spark, store, DAILY_SET_SCHEMA).where("host IS NULL").select("day").distinct()
    missing = window - {row.day for row in marks.collect()}
    if missing:
        raise ValueError(f"{len(missing)} days of the window are not loaded, the first is {min(missing)}")


def window_counts_from_sets(sets: DataFrame, days: int, as_of: str | dt.datetime) -> DataFrame:
    """Distinct users per (nation, host) over stored days in [as_of - days, as_of).

    ``as_of`` must be a UTC midnight. The day filter is a partition filter, so
    only the window's day folders are read.
    """
    hi = require_midnight(as_of)
    lo = hi - dt.timedelta(days=days)
    inside = (F.col("day") >= F.lit(lo.date().isoformat()).cast("date")) & (
        F.col("day") < F.lit(hi.date().isoformat()).cast("date")
    )
    return counting.count_users(sets.where(inside))


def as_of_range(first: str | dt.datetime, last: str | dt.datetime) -> list[dt.datetime]:
    """Every UTC midnight from ``first`` to ``last`` inclusive."""
    start, end = require_midnight(first), require_midnight(last)
    return [start + DAY * i for i in range((end - start).days + 1)]


def backfill_rankings(
    actions: DataFrame, as_ofs: Sequence[dt.datetime], top_n: int, days: int, threshold: int
) -> DataFrame:
    """The report for each as_of midnight, tagged with it, from one scan.

    Visits are reduced to distinct (day, nation, host, uid) first; each such
    row then joins the ``days`` report dates whose window holds that day (a
    fixed fan-out of ``days``), and the report is ranked per (as_of, nation).
    """
    if days < 1 or not as_ofs:
        raise ValueError("a backfill needs at least one as_of and days >= 1")
    as_ofs = sorted(as_ofs)
    lo = as_ofs[0] - dt.timedelta(days=days)
    hi = as_ofs[-1]
    visits = counting.to_visits(actions.where(in_window(F.col("ts"), lo, hi)))
    daily = visits.select(F.to_date("ts").alias("day"), "nation", "host", "uid").distinct()
    first, last = ntz_literal(as_ofs[0]), ntz_literal(as_ofs[-1])
    reports = F.sequence(
        F.greatest(day_start(F.date_add("day", 1)), first),
        F.least(day_start(F.date_add("day", days)), last),
        F.expr("INTERVAL 1 DAY"),
    )
    tagged = daily.select(F.explode(reports).alias("as_of"), "nation", "host", "uid")
    counts = counting.count_users(tagged, by=["as_of", "nation", "host"])
    candidates = ranking.filter_threshold(counts.where(F.col("host") != ""), threshold)
    return ranking.top_n_within(candidates, top_n, ["as_of", "nation"]).select(
        "as_of", "nation", "host", "users", "rank"
    )


def rank_streaks(rankings: DataFrame) -> DataFrame:
    """Longest run of consecutive report days per (nation, host), with its start.

    Gaps and islands: consecutive days share ``as_of - position`` within the
    (nation, host) series, whose length is bounded by the number of report
    days.
    """
    series = rankings.select("nation", "host", "as_of").distinct()
    w = Window.partitionBy("nation", "host").orderBy("as_of")
    islands = series.withColumn("_island", F.date_sub(F.to_date("as_of"), F.row_number().over(w)))
    runs = islands.groupBy("nation", "host", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("as_of").alias("_start")
    )
    best = runs.groupBy("nation", "host").agg(
        F.max_by(F.struct("_len", "_start"), F.struct(F.col("_len"), F.date_diff(F.lit("2999-12-31").cast("date"), F.to_date("_start")))).alias("_best"),
        F.sum("_len").alias("_listed"),
    )
    return best.select(
        "nation",
        "host",
        F.col("_best._len").cast("int").alias("streak"),
        F.col("_best._start").alias("streak_start"),
        F.col("_listed").cast("int").alias("days_listed"),
    )
