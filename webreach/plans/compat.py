"""Reports with the original jobs' own figures: fingerprints and carried fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webreach.functions.timebounds import DEFAULT_AS_OF
from webreach.operators import compat, counting, ranking
from webreach.plans.report import DAYS, THRESHOLD, TOP_N, AsOf, actions_table
from webreach.sources.actions import scan_lookback


def fingerprint_users(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct user id with its 31-bit fingerprint."""
    return compat.fingerprint_users(actions_table(spark, tables))


def hashed_host_counts(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Window counts of distinct fingerprints per nation and host."""
    return counting.hashed_host_counts(actions_table(spark, tables), days, as_of)


def hash_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints shared by different user ids."""
    return compat.hash_collisions(actions_table(spark, tables))


def carry_forward_visits(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Window visits with missing nation or host carried from the day's last good row."""
    return compat.carry_forward_visits(actions_table(spark, tables), days, as_of)


def top_hosts_compatible(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """The report with carried fields and fingerprint counting, as old outputs show."""
    return ranking.top_hosts(compat.compatible_counts(actions_table(spark, tables), days, as_of), top_n, threshold)


def window_actions(spark: SparkSession, tables: str, days: int, as_of: AsOf) -> DataFrame:
    return scan_lookback(actions_table(spark, tables), days, as_of)
