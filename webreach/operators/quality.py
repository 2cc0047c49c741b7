"""Validation, de-duplication and lateness of the raw action log.

Repeated rows are found with aggregations that combine copies before the
shuffle, so a group of copies holding a large share of the log costs one row
per input partition. Rows are never expanded from a count: each input row
keeps its own identity and is labelled in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webreach.functions.hosts import ascii_lower, ascii_upper, url_host, without_commas
from webreach.functions.timebounds import add_seconds, day_end, millis_between
from webreach.sources.actions import ACTION_COLUMNS

EVENT_COLUMNS = ["ts", "uid", "nation", "url"]


def reject_reason(nation: Column, url: Column, host: Column) -> Column:
    """The first failed check of a row that is not a repeat; NULL when valid."""
    return (
        F.when(nation.isNull(), "null_nation")
        .when(url.isNull(), "null_url")
        .when(host.isNull(), "malformed_url")
    )


def validate_actions(actions: DataFrame) -> DataFrame:
    """Every row with ``reason``: repeat, null_nation, null_url, malformed_url or NULL.

    Exactly one row of each distinct row (all columns equal, NULLs equal) is
    not a repeat. A row is known by its file and its place in it, so ``actions``
    must come straight from files. The first place of each distinct row is kept
    (a partial aggregation, so copies combine map-side), and the rows are
    labelled by joining on the place, which spreads evenly however many copies
    a row has.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = actions.select(*ACTION_COLUMNS, place.alias("_rid"))
    keepers = rows.groupBy(*ACTION_COLUMNS).agg(F.min("_rid").alias("_rid")).select("_rid", F.lit(True).alias("_keep"))
    labelled = rows.join(keepers, "_rid", "left")
    reason = F.when(F.col("_keep").isNull(), F.lit("repeat")).otherwise(
        reject_reason(F.col("nation"), F.col("url"), url_host(F.col("url")))
    )
    return labelled.select(*ACTION_COLUMNS, reason.alias("reason"))


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """One row per event (ts, uid, nation, url) with its earliest ``logged_at``."""
    return actions.groupBy(*EVENT_COLUMNS).agg(F.min("logged_at").alias("logged_at")).select(*ACTION_COLUMNS)


def late_actions(actions: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Rows that reached the store after the daily run that should count them began.

    ``run_at`` is the UTC midnight ending the day of ``ts``; a row is late when
    ``logged_at >= run_at + grace``.
    """
    run_at = day_end(F.col("ts"))
    deadline = add_seconds(run_at, grace_seconds)
    return (
        actions.where(F.col("logged_at") >= deadline)
        .withColumn("run_at", run_at)
        .withColumn("delay_ms", millis_between(F.col("run_at"), F.col("logged_at")))
        .select(*ACTION_COLUMNS, "run_at", "delay_ms")
    )


def _variants(df: DataFrame, value: str, norm: Column, norm_name: str, measure: Column, measure_name: str) -> DataFrame:
    return (
        df.withColumn(norm_name, norm)
        .groupBy(norm_name)
        .agg(
            F.count_distinct(value).alias("_n"),
            F.array_sort(F.collect_set(value)).alias("variants"),
            measure.alias(measure_name),
        )
        .where(F.col("_n") >= 2)
        .select(norm_name, "variants", measure_name)
    )


def nation_code_variants(actions: DataFrame) -> DataFrame:
    """Nation values that differ only by ASCII case, commas or blanks (U+0000-U+0020).

    Rows are first counted per distinct nation, so the grouping by normal
    form sees one row per spelling.
    """
    per_nation = actions.where(F.col("nation").isNotNull()).groupBy("nation").agg(F.count(F.lit(1)).alias("_rows"))
    norm = F.regexp_replace(ascii_upper(F.col("nation")), r"[,\x00-\x20]", "")
    return _variants(per_nation, "nation", norm, "norm_nation", F.sum("_rows").cast("bigint"), "rows")


def host_case_variants(actions: DataFrame) -> DataFrame:
    """Hosts that differ only by ASCII case or trailing dots, with their joint audience."""
    hosts = (
        actions.withColumn("host", without_commas(url_host(F.col("url"))))
        .where(F.col("host").isNotNull())
        .select("host", "uid")
        .distinct()
    )
    norm = F.rtrim(ascii_lower(F.col("host")), F.lit("."))
    return _variants(hosts, "host", norm, "norm_host", F.count_distinct("uid"), "users")
