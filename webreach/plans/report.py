"""The host report over the typed action log, and the jobs built on its counts.

Each function takes the session and the folder holding the tables (one
``<name>.parquet`` each) and returns a DataFrame; jobs that keep outputs take
an output folder as well. Parameters default to the scheduled report: the top
100 hosts over 30 days above 1000 users, for ``DEFAULT_AS_OF``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.functions.timebounds import DEFAULT_AS_OF, DAY, in_window, resolve_as_of, window_bounds
from webreach.operators import counting, ranking
from webreach.session import tables_dir
from webreach.sinks.files import ranking_lines, read_lines, write_counts, write_quarantine, write_report
from webreach.sources.tables import read_table
from webreach.sources.actions import scan_lookback as _scan_lookback
from webreach.sources.counts import pack_counts

AsOf = str | dt.datetime | None

TOP_N = 100
DAYS = 30
THRESHOLD = 1000


def actions_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "user_actions")


def scan_lookback(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The action log's look-back window: events with as_of - days <= ts < as_of."""
    return _scan_lookback(actions_table(spark, tables), days, as_of)


def extract_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged visit with its host by the lenient rule; NULL when malformed."""
    return counting.extract_hosts(actions_table(spark, tables)).select("ts", "uid", "nation", "url", "host")


def malformed_urls(
    spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF, quarantine: str | None = None
) -> DataFrame:
    """The window's visits whose URL cannot be read, set aside instead of failing."""
    rejects = counting.malformed_urls(_scan_lookback(actions_table(spark, tables), days, as_of)).select(
        "ts", "uid", "nation", "url"
    )
    if quarantine is not None:
        write_quarantine(rejects, quarantine)
    return rejects


def collect_host_counts(
    spark: SparkSession,
    tables: str,
    days: int = DAYS,
    as_of: AsOf = DEFAULT_AS_OF,
    counts_path: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """The counting job: distinct users per nation and host over the window.

    With ``counts_path`` the counts are saved for the ranking job (replacing the
    previous run's) and the returned frame reads them back; with
    ``quarantine`` the malformed URLs of the window are written beside them.
    """
    actions = actions_table(spark, tables)
    counts = counting.collect_host_counts(actions, days, as_of)
    if quarantine is not None:
        malformed_urls(spark, tables, days, as_of, quarantine)
    if counts_path is not None:
        write_counts(counts, counts_path)
        return spark.read.parquet(counts_path)
    return counts


def window_counts(spark: SparkSession, tables: str, days: int, as_of: AsOf) -> DataFrame:
    return counting.collect_host_counts(actions_table(spark, tables), days, as_of)


def rank_hosts(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every non-empty host of each nation ranked by users, no threshold or cut."""
    return ranking.rank_hosts(window_counts(spark, tables, days, as_of))


def top_hosts_report(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """For each nation, its top ``top_n`` hosts by distinct users above ``threshold``.

    One lazy plan covers both halves (counting, then ranking). With
    ``out_dir`` the job keeps its outputs like the scheduled run: the counts
    under ``counts``, the ranking lines under ``ranking`` and the nation list
    under ``nations``, each replacing the previous run's. A rerun after a stop
    rewrites the same outputs from the same input.
    """
    counts = window_counts(spark, tables, days, as_of)
    if out_dir is not None:
        write_counts(counts, f"{out_dir}/counts")
        counts = spark.read.parquet(f"{out_dir}/counts")
    report = ranking.top_hosts(counts, top_n, threshold)
    if out_dir is not None:
        write_report(report, out_dir)
    return report


def write_report_files(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = ranking.DEFAULT_THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ranking and the nation list, and return every line that the files hold with its byte offset.

    Both replace what the previous run left. A value with a line feed spans several lines.
    """
    out_dir = out_dir or tables_dir(spark, "report_files", tables)
    write_report(top_hosts_report(spark, tables, top_n, days, threshold, as_of), out_dir)
    outputs = {"ranking": "ranking", "nation": "nations"}
    lines = [read_lines(spark, f"{out_dir}/{folder}").select(F.lit(name).alias("output"), "*") for name, folder in outputs.items()]
    return lines[0].unionByName(lines[1])


def run_report(spark: SparkSession, tables: str, argv: Sequence[str], out_dir: str, as_of: AsOf = None) -> DataFrame:
    """The command-line form: exactly three positional arguments, top_n days threshold."""
    if len(argv) != 3:
        raise ValueError("expected three arguments: top_n days threshold")
    top_n, days, threshold = (int(a) for a in argv)
    return top_hosts_report(spark, tables, top_n, days, threshold, as_of, out_dir)


def ranked_nations(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """The report's side output: nations with at least one ranked host."""
    return ranking.ranked_nations(top_hosts_report(spark, tables, top_n, days, threshold, as_of))


def ranking_text_lines(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """The ranking file as written: ``line_no`` and ``nation,host,users`` text."""
    return ranking_lines(top_hosts_report(spark, tables, top_n, days, threshold, as_of))


def export_packed_counts(
    spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF, path: str | None = None
) -> DataFrame:
    """Window counts as interchange records: ``nation,host`` key and a 32-bit count."""
    records = pack_counts(window_counts(spark, tables, days, as_of))
    if path is not None:
        records.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return records


def ties_at_cut(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Hosts left out of a top list only because they tie with the last listed host."""
    return ranking.ties_at_cut(window_counts(spark, tables, days, as_of), top_n, threshold)


DEFAULT_THRESHOLDS = (1, 10, 100, 1000)


def threshold_profile(
    spark: SparkSession,
    tables: str,
    days: int = DAYS,
    as_of: AsOf = DEFAULT_AS_OF,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Per nation, how many hosts pass each candidate threshold."""
    return ranking.threshold_profile(window_counts(spark, tables, days, as_of), thresholds)


def global_top_hosts(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Top hosts over all nations, a user counted once across nations."""
    visits = counting.window_visits(actions_table(spark, tables), days, as_of).where(F.col("host") != "")
    counts = counting.count_users(visits, by=["host"])
    candidates = ranking.filter_threshold(counts, threshold).withColumn("_all", F.lit(0))
    return ranking.top_n_within(candidates, top_n, ["_all"]).select("host", "users", "rank")


def nation_user_counts(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Audience per nation: distinct users and the number of hosts they visited."""
    return counting.nation_user_counts(actions_table(spark, tables), days, as_of)


def host_share_of_nation(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """The report with each nation's distinct users and each host's share of them.

    A share compares hosts across nations of very different size; the nation
    audience counts every countable visit of the window, the empty host included.
    """
    visits = counting.window_visits(actions_table(spark, tables), days, as_of)
    return ranking.host_share_of_nation(visits, top_n, threshold)


def multi_nation_users(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Users seen under several nations in the window, with their visits per nation.

    Such users count once per nation in the per-nation reports but once overall
    in ``global_top_hosts``; this lists them.
    """
    return counting.multi_nation_users(actions_table(spark, tables), days, as_of)


DEFAULT_LENGTHS = (1, 7, 30)


def multi_window_top_hosts(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
    lengths: Sequence[int] = DEFAULT_LENGTHS,
) -> DataFrame:
    """The report for several look-back lengths from a single scan.

    A user counts in window ``d`` exactly when their latest visit of the
    (nation, host) lies within ``d`` days of as_of, so one aggregation to
    (nation, host, uid, latest visit) serves every length without copying
    visits per window.
    """
    longest = max(lengths)
    visits = counting.window_visits(actions_table(spark, tables), longest, as_of)
    latest = visits.groupBy("nation", "host", "uid").agg(F.max("ts").alias("_last"))
    hi = resolve_as_of(as_of)
    per_length = latest.groupBy("nation", "host").agg(
        *[
            F.count(F.when(in_window(F.col("_last"), *window_bounds(d, hi)), 1)).alias(f"d{i}")
            for i, d in enumerate(lengths)
        ]
    )
    pairs = F.array(*[F.struct(F.lit(int(d)).alias("days"), F.col(f"d{i}").alias("users")) for i, d in enumerate(lengths)])
    counts = per_length.select("nation", "host", F.inline(pairs)).where(F.col("users") > 0)
    counts = counts.select(F.col("days").cast("int"), "nation", "host", F.col("users").cast("bigint"))
    candidates = ranking.filter_threshold(counts.where(F.col("host") != ""), threshold)
    return ranking.top_n_within(candidates, top_n, ["days", "nation"]).select("days", "nation", "host", "users", "rank")


def rank_movers(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Today's ranking against yesterday's: entries, exits and moves per nation.

    Both windows come from one scan of their union: each (nation, host, uid)
    records whether it was seen in today's and in yesterday's window.
    """
    hi = resolve_as_of(as_of)
    lo_now, _ = window_bounds(days, hi)
    lo_before, hi_before = window_bounds(days, hi - DAY)
    visits = counting.to_visits(_scan_lookback(actions_table(spark, tables), days + 1, hi))
    flags = visits.groupBy("nation", "host", "uid").agg(
        F.max(in_window(F.col("ts"), lo_now, hi).cast("int")).alias("_now"),
        F.max(in_window(F.col("ts"), lo_before, hi_before).cast("int")).alias("_before"),
    )
    both = flags.groupBy("nation", "host").agg(
        F.sum("_now").cast("bigint").alias("now_users"), F.sum("_before").cast("bigint").alias("before_users")
    )
    now = ranking.top_hosts(
        both.where(F.col("now_users") > 0).select("nation", "host", F.col("now_users").alias("users")), top_n, threshold
    )
    before = ranking.top_hosts(
        both.where(F.col("before_users") > 0).select("nation", "host", F.col("before_users").alias("users")),
        top_n,
        threshold,
    )
    joined = now.select(
        "nation", "host", F.col("rank").alias("rank_now"), F.col("users").alias("users_now")
    ).join(
        before.select("nation", "host", F.col("rank").alias("rank_before"), F.col("users").alias("users_before")),
        ["nation", "host"],
        "full_outer",
    )
    return joined.select(
        "nation",
        "host",
        "rank_now",
        "users_now",
        "rank_before",
        "users_before",
        (F.col("rank_before") - F.col("rank_now")).alias("change"),
    )


def run_counters(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """One-row run report: rows read and in window, rejects, groups and outputs.

    The row counters come from one aggregation over the log; the output
    counters from the report's own plans.
    """
    actions = counting.extract_hosts(actions_table(spark, tables))
    lo, hi = window_bounds(days, as_of)
    inside = in_window(F.col("ts"), lo, hi)

    def counted(cond):
        return F.count(F.when(inside & cond, 1))

    rows = actions.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(inside, 1)).alias("rows_in_window"),
        counted(F.col("url").isNull()).alias("null_url"),
        counted(F.col("url").isNotNull() & F.col("host").isNull()).alias("malformed_url"),
        counted(F.col("nation").isNull()).alias("null_nation"),
        counted(F.col("nation").isNotNull() & F.col("host").isNotNull()).alias("visits"),
    )
    counts = window_counts(spark, tables, days, as_of)
    report = ranking.top_hosts(counts, top_n, threshold)
    parts = [
        rows,
        counts.agg(F.count(F.lit(1)).alias("groups")),
        report.agg(F.count(F.lit(1)).alias("ranked"), F.count_distinct("nation").alias("nations_ranked")),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined.agg(*[F.max(c).cast("bigint").alias(c) for c in RUN_COUNTERS])


RUN_COUNTERS = (
    "rows_read", "rows_in_window", "null_url", "malformed_url", "null_nation", "visits",
    "groups", "ranked", "nations_ranked",
)
