"""Reports on approximate distinct-user counts, for very large windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.functions.timebounds import DEFAULT_AS_OF
from webreach.operators import approx, counting, ranking
from webreach.plans.report import DAYS, THRESHOLD, TOP_N, AsOf, actions_table


def _visits(spark: SparkSession, tables: str, days: int, as_of: AsOf) -> DataFrame:
    return counting.window_visits(actions_table(spark, tables), days, as_of)


def approx_host_users(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct users per nation and host, with bounded memory per group."""
    return approx.approx_users(_visits(spark, tables, days, as_of), ["nation", "host"])


def approx_nation_users(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct users per nation."""
    return approx.approx_users(_visits(spark, tables, days, as_of), ["nation"])


def approx_top_hosts(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """The report ranked on estimated counts."""
    counts = approx_host_users(spark, tables, days, as_of).where(F.col("host") != "")
    candidates = ranking.filter_threshold(counts, threshold, score="users_approx")
    return ranking.top_n_within(candidates, top_n, ["nation"], score="users_approx").select(
        "nation", "host", "users_approx", "rank"
    )
