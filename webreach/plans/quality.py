"""Data-quality jobs over the raw action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.functions.timebounds import DEFAULT_AS_OF, ntz_literal, resolve_as_of
from webreach.operators import counting, imputation, quality
from webreach.plans.report import DAYS, AsOf, actions_table
from webreach.sources.actions import ACTION_COLUMNS, scan_lookback


def validate_actions(
    spark: SparkSession, tables: str, clean: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Every row with its rejection reason (NULL when valid).

    With ``clean`` and ``quarantine`` the valid rows and the rejected rows
    (with their reason) are written to those tables, replacing earlier runs;
    bad rows never fail the job. The labelled rows are computed once for both
    writes.
    """
    labelled = quality.validate_actions(actions_table(spark, tables))
    if clean is None and quarantine is None:
        return labelled
    kept = labelled.persist()
    try:
        if clean is not None:
            kept.where(F.col("reason").isNull()).select(*ACTION_COLUMNS).write.mode("overwrite").parquet(clean)
        if quarantine is not None:
            kept.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    finally:
        kept.unpersist()
    return labelled


def dedupe_actions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The log with repeated deliveries removed, each event at its first arrival."""
    deduped = quality.dedupe_actions(actions_table(spark, tables))
    if out is not None:
        deduped.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out)
    return deduped


def late_actions(spark: SparkSession, tables: str, grace_seconds: int = 0) -> DataFrame:
    """Visits that arrived after their daily run had started."""
    return quality.late_actions(actions_table(spark, tables), grace_seconds)


def late_restatement(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Counts as a run at as_of saw them against counts from the full log now.

    One pass: each (nation, host, uid) records whether any of its visits had
    arrived before as_of; counting those flags gives the run-time figure next
    to the full one.
    """
    cutoff = ntz_literal(resolve_as_of(as_of))
    visits = counting.to_visits(scan_lookback(actions_table(spark, tables), days, as_of))
    users = visits.groupBy("nation", "host", "uid").agg(F.max((F.col("logged_at") < cutoff).cast("int")).alias("_seen"))
    both = users.groupBy("nation", "host").agg(
        F.sum("_seen").cast("bigint").alias("users_seen"), F.count(F.lit(1)).alias("users_now")
    )
    return both.where(F.col("users_seen") != F.col("users_now")).select(
        "nation", "host", "users_seen", "users_now", (F.col("users_now") - F.col("users_seen")).alias("delta")
    )


def nation_code_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Nation spellings the counts keep apart only by case, commas or blanks."""
    return quality.nation_code_variants(actions_table(spark, tables))


def host_case_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts the counts keep apart only by letter case or trailing dots."""
    return quality.host_case_variants(actions_table(spark, tables))


def impute_missing_nation(spark: SparkSession, tables: str) -> DataFrame:
    """Visits logged without a nation, with the nation learned from the rest of the log."""
    return imputation.impute_missing_nation(actions_table(spark, tables))
