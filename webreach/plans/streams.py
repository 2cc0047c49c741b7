"""Structured Streaming jobs over the action log and the cell export.

Each job reads its table as a stream, processes everything available in
micro-batches (``availableNow``) and returns the resulting table. ``root`` is
the job's folder: its checkpoint and outputs live there, and running again
with the same ``root`` resumes from the checkpoint, processing only new input
without losing or repeating rows. Without ``root`` a fresh folder is taken under
the session's shared checkpoint folder. ``max_files_per_trigger`` bounds the
input of one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.functions.hosts import url_host
from webreach.functions.timebounds import add_seconds, day_end
from webreach.operators.ranking import filter_threshold, top_n_within
from webreach.session import job_dir
from webreach.sources.actions import ACTION_COLUMNS
from webreach.streaming import cells as cell_stream
from webreach.streaming import daily, ingest
from webreach.streaming.common import run_available, stream_table

LATENESS_DAYS = daily.DEFAULT_LATENESS_DAYS
# The daily report's cut and threshold, as in the original example run.
DAILY_TOP_N, DAILY_THRESHOLD = 100, 10


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or job_dir(spark, job, fresh=True)


def stream_malformed_urls(
    spark: SparkSession, tables: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuous quarantine of visits whose URL is present but unreadable.

    A stateless filter into a Parquet file sink, whose commit log gives
    exactly-once output across restarts.
    """
    root = _root(spark, "stream_malformed_urls", root)
    rows = stream_table(spark, tables, "user_actions", max_files_per_trigger)
    rejects = rows.where(F.col("url").isNotNull() & url_host(F.col("url")).isNull()).select(*ACTION_COLUMNS)
    run_available(
        rejects.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/quarantine")
        .outputMode("append")
    )
    return spark.read.parquet(f"{root}/quarantine").select(*ACTION_COLUMNS)


def stream_late_rows(
    spark: SparkSession,
    tables: str,
    lateness_days: int = LATENESS_DAYS,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Side output of the daily counts: rows arriving after their day closed.

    A row is late when ``logged_at >= end of its UTC day + lateness``.
    """
    root = _root(spark, "stream_late_rows", root)
    rows = stream_table(spark, tables, "user_actions", max_files_per_trigger)
    closes = add_seconds(day_end(F.col("ts")), int(lateness_days) * 86_400)
    late = rows.where(F.col("logged_at") >= closes).select(*ACTION_COLUMNS, F.to_date("ts").alias("day"))
    run_available(
        late.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/late")
        .outputMode("append")
    )
    return spark.read.parquet(f"{root}/late").select(*ACTION_COLUMNS, "day")


def stream_ingest_actions(
    spark: SparkSession, tables: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuous ingestion into a clean table, with repeats and bad rows quarantined."""
    root = _root(spark, "stream_ingest_actions", root)
    handler = ingest.IngestBatch(f"{root}/clean", f"{root}/quarantine")
    rows = stream_table(spark, tables, "user_actions", max_files_per_trigger)
    run_available(rows.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/checkpoint"))
    return ingest.clean_table(spark, handler.clean)


def _run_counter(
    spark: SparkSession, tables: str, counter: daily.BucketCounter, root: str, max_files_per_trigger: int | None
) -> None:
    rows = stream_table(spark, tables, "user_actions", max_files_per_trigger)
    run_available(rows.writeStream.foreachBatch(counter).option("checkpointLocation", f"{root}/checkpoint"))


def _daily_counter(root: str, lateness_days: int, approximate: bool = False, top=None) -> daily.BucketCounter:
    return daily.BucketCounter(
        root,
        daily.DAILY,
        ["nation", "host"],
        daily.host_visits,
        lateness_seconds=int(lateness_days) * 86_400,
        approximate=approximate,
        top=top,
    )


def stream_daily_host_users(
    spark: SparkSession,
    tables: str,
    lateness_days: int = LATENESS_DAYS,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming distinct users per UTC day, nation and host, open days included.

    Closed days are emitted under ``closed`` as they close and late rows go to
    ``late``; the returned table counts every day stored so far.
    """
    root = _root(spark, "stream_daily_host_users", root)
    counter = _daily_counter(root, lateness_days)
    _run_counter(spark, tables, counter, root, max_files_per_trigger)
    return counter.final_counts(spark).select("day", "nation", "host", "users")


def stream_approx_daily_host_users(
    spark: SparkSession,
    tables: str,
    lateness_days: int = LATENESS_DAYS,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming daily users per nation and host from mergeable sketches."""
    root = _root(spark, "stream_approx_daily_host_users", root)
    counter = _daily_counter(root, lateness_days, approximate=True)
    _run_counter(spark, tables, counter, root, max_files_per_trigger)
    return counter.final_counts(spark).select("day", "nation", "host", "users_approx")


def stream_daily_top_hosts(
    spark: SparkSession,
    tables: str,
    lateness_days: int = LATENESS_DAYS,
    top_n: int = DAILY_TOP_N,
    threshold: int = DAILY_THRESHOLD,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each nation's top hosts per UTC day; closed days' rankings are written as they close."""
    root = _root(spark, "stream_daily_top_hosts", root)
    counter = _daily_counter(root, lateness_days, top=(top_n, threshold))
    _run_counter(spark, tables, counter, root, max_files_per_trigger)
    counts = counter.final_counts(spark)
    candidates = filter_threshold(counts.where(F.col("host") != ""), threshold)
    return top_n_within(candidates, top_n, ["day", "nation"]).select("day", "nation", "host", "users", "rank")


def stream_daily_ranked_nations(
    spark: SparkSession,
    tables: str,
    lateness_days: int = LATENESS_DAYS,
    top_n: int = DAILY_TOP_N,
    threshold: int = DAILY_THRESHOLD,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The nations with at least one ranked host on each UTC day; closed days' lists are written beside their rankings."""
    root = _root(spark, "stream_daily_ranked_nations", root)
    ranking = stream_daily_top_hosts(spark, tables, lateness_days, top_n, threshold, root, max_files_per_trigger)
    return ranking.select("day", "nation").distinct()


def stream_hourly_nation_users(
    spark: SparkSession,
    tables: str,
    lateness_days: int = LATENESS_DAYS,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming distinct active users per nation and UTC hour, open hours included."""
    root = _root(spark, "stream_hourly_nation_users", root)
    counter = daily.BucketCounter(
        root, daily.HOURLY, ["nation"], daily.nation_visits, lateness_seconds=int(lateness_days) * 86_400
    )
    _run_counter(spark, tables, counter, root, max_files_per_trigger)
    return counter.final_counts(spark).select("hour", "nation", "users")


def stream_cells_to_actions(
    spark: SparkSession, tables: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuous decode of cells into the action table, merged by row key.

    Two streams share the source: the merge by row key and the
    quarantine of keys shorter than 9 bytes (file sink).
    """
    root = _root(spark, "stream_cells_to_actions", root)
    cells = stream_table(spark, tables, "action_cells", max_files_per_trigger)
    run_available(
        cells.writeStream.foreachBatch(cell_stream.MergeCells(f"{root}/actions"))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    short = stream_table(spark, tables, "action_cells", max_files_per_trigger).where(F.length("row_key") < 9)
    run_available(
        short.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/short_keys_checkpoint")
        .option("path", f"{root}/short_keys")
        .outputMode("append")
    )
    return cell_stream.action_table(spark, f"{root}/actions")
