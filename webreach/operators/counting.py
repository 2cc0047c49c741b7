"""The counting job: distinct users per nation and host over a window.

Plan shape: scan (window pushed into Parquet) -> host rule -> drop NULL
nation/host -> remove commas -> ``count_distinct(uid)`` per (nation, host).
Spark plans the distinct count as two aggregations: the first is keyed by
(nation, host, uid) and combines repeat visits before the shuffle, the second
counts map-side before shuffling on (nation, host). A hot user or a hot host
is therefore spread over many tasks, and the shuffle carries at most one row
per (nation, host, uid) per input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webreach.functions.fingerprint import uid_fingerprint
from webreach.functions.hosts import host_matches, url_host, with_default_scheme, without_commas
from webreach.functions.timebounds import hour_start
from webreach.sources.actions import scan_lookback

GROUP = ["nation", "host"]


def default_url_scheme(actions: DataFrame) -> DataFrame:
    """Each visit with ``http://`` put in front of a URL not starting with lower-case ``http``."""
    return actions.withColumn("url", with_default_scheme(F.col("url")))


def extract_hosts(actions: DataFrame) -> DataFrame:
    """Each visit with its ``host`` by the lenient rule (NULL when malformed)."""
    return actions.withColumn("host", url_host(F.col("url")))


def malformed_urls(actions: DataFrame) -> DataFrame:
    """Visits whose URL is present but gives no host; NULL URLs are not listed."""
    return extract_hosts(actions).where(F.col("url").isNotNull() & F.col("host").isNull()).drop("host")


def drop_incomplete(visits: DataFrame) -> DataFrame:
    """Keep visits whose nation and host are both present; empty strings pass."""
    return visits.where(F.col("nation").isNotNull() & F.col("host").isNotNull())


def clean_keys(visits: DataFrame) -> DataFrame:
    """Remove every comma from nation and host, so ``U,S`` and ``US`` merge."""
    return visits.withColumn("nation", without_commas(F.col("nation"))).withColumn(
        "host", without_commas(F.col("host"))
    )


def to_visits(actions: DataFrame) -> DataFrame:
    """Countable visits: host rule, NULL nation or host dropped, commas removed.

    Hosts come from exploding the rule's matches, so a malformed or NULL URL
    yields no row and the regex runs once per visit.
    """
    with_nation = actions.where(F.col("nation").isNotNull())
    visits = with_nation.select("*", F.explode(host_matches(F.col("url"))).alias("host"))
    return clean_keys(visits)


def window_visits(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    return to_visits(scan_lookback(actions, days, as_of))


def count_users(visits: DataFrame, user_col: str = "uid", by: list[str] | None = None) -> DataFrame:
    """Distinct users per group; repeat visits count once, NULL users never."""
    by = by or GROUP
    return (
        visits.where(F.col(user_col).isNotNull())
        .groupBy(*by)
        .agg(F.count_distinct(user_col).alias("users"))
    )


def collect_host_counts(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """``nation, host, users`` for the window; nation '' and host '' included."""
    return count_users(window_visits(actions, days, as_of))


def add_fingerprint(visits: DataFrame, user_col: str = "uid") -> DataFrame:
    return visits.withColumn("uid_hash", uid_fingerprint(F.col(user_col)))


def hashed_host_counts(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Window counts of distinct fingerprints, as the original job reported them.

    Visits are first reduced to distinct (nation, host, uid), so each id is
    hashed once per group rather than once per visit.
    """
    distinct_visits = window_visits(actions, days, as_of).select("nation", "host", "uid").distinct()
    return count_users(add_fingerprint(distinct_visits), user_col="uid_hash")


def nation_user_counts(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Per nation: distinct users and distinct hosts over the window's visits."""
    return window_visits(actions, days, as_of).groupBy("nation").agg(
        F.count_distinct("uid").alias("users"), F.count_distinct("host").alias("hosts")
    )


def multi_nation_users(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Users counted under two or more nations in the window, one row per (uid, nation).

    Rows are first reduced to visits per (uid, nation); the nation count per
    user is then taken over those few rows, so a user with millions of
    visits is still spread over many tasks by the first aggregation.
    """
    per_nation = window_visits(actions, days, as_of).groupBy("uid", "nation").agg(F.count(F.lit(1)).alias("visits"))
    per_user = per_nation.groupBy("uid").agg(F.count(F.lit(1)).alias("n_nations")).where(F.col("n_nations") >= 2)
    return per_nation.join(per_user, "uid").select("uid", "nation", "visits", "n_nations")


def hourly_host_users(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Distinct users per UTC hour, nation and host over the window."""
    visits = window_visits(actions, days, as_of).withColumn("hour", hour_start(F.col("ts")))
    return count_users(visits, by=["hour", *GROUP]).select("hour", *GROUP, "users")


def daily_host_users(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Distinct users per UTC day, nation and host over the window."""
    visits = window_visits(actions, days, as_of).withColumn("day", F.to_date("ts"))
    return count_users(visits, by=["day", *GROUP]).select("day", *GROUP, "users")
