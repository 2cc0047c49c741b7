"""The original jobs' own figures, for comparison with their old outputs.

Two behaviours of the old counting job are reproduced on request only:

- it counted distinct 31-bit fingerprints of user ids, so colliding users
  merged (``fingerprint_users``, ``hash_collisions``);
- its nation and host fields were never reset between records, so a visit
  without a nation or a readable URL took the last good value seen before it
  (``carry_forward_visits``). The result depends on how input is split; here the
  split is the UTC date of ``ts``, ordered by (ts, uid, nation, url).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webreach.functions.fingerprint import uid_fingerprint
from webreach.functions.hosts import url_host
from webreach.operators import counting
from webreach.operators.sequence import fill_forward
from webreach.sources.actions import scan_lookback

CARRY_ORDER = ["ts", "uid", "nation", "url"]


def fingerprint_users(actions: DataFrame) -> DataFrame:
    """Each distinct user id with its fingerprint."""
    return actions.select("uid").distinct().select("uid", uid_fingerprint(F.col("uid")).alias("uid_hash"))


def hash_collisions(actions: DataFrame) -> DataFrame:
    """Fingerprints shared by two or more distinct ids, with those ids sorted."""
    return (
        fingerprint_users(actions)
        .groupBy("uid_hash")
        .agg(F.count(F.lit(1)).alias("n_uids"), F.array_sort(F.collect_list("uid")).alias("uids"))
        .where(F.col("n_uids") >= 2)
    )


def carry_forward(
    visits: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    columns: tuple[str, ...] = ("nation", "host"),
) -> DataFrame:
    """Fill NULL ``columns`` with the last earlier non-NULL value within ``partition_by``.

    ``order_by`` should make the order total; the fill is range-partitioned, so a
    large partition is spread over many tasks.
    """
    return fill_forward(visits, partition_by, order_by, list(columns))


def carry_forward_visits(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Window visits whose missing nation or host takes the last earlier value of the day.

    Uses the range-partitioned ``fill_forward``, so a busy day is split over
    many tasks rather than filled by one.
    """
    rows = scan_lookback(actions, days, as_of).select(
        *CARRY_ORDER, url_host(F.col("url")).alias("host"), F.to_date("ts").alias("_day")
    )
    filled = fill_forward(rows, ["_day"], CARRY_ORDER, ["nation", "host"])
    return filled.select("ts", "uid", "nation", "host")


def compatible_counts(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Counts as the old job produced them: carried fields, distinct fingerprints."""
    visits = counting.clean_keys(counting.drop_incomplete(carry_forward_visits(actions, days, as_of)))
    distinct_visits = visits.select("nation", "host", "uid").distinct()
    return counting.count_users(counting.add_fingerprint(distinct_visits), user_col="uid_hash")
