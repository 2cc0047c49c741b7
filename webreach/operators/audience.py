"""Who the counted users are: ids that are always active, and users won and lost between periods.

Visits are reduced to one row per user and group first, which combines before
the shuffle, so a user or host with a large share of the log is spread over
many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webreach.functions.timebounds import in_window
from webreach.operators.counting import GROUP

HOURS = 24


def likely_agents(visits: DataFrame) -> DataFrame:
    """User ids with at least one UTC day on which every hour has a visit of theirs.

    ``full_days`` counts such days, and ``inflated`` the (nation, host) counts
    that hold one user more because of the id.
    """
    hour = F.expr("shiftleft(1, hour(ts))")
    daily = visits.groupBy("uid", F.to_date("ts").alias("_day")).agg(F.bit_count(F.bit_or(hour)).alias("_hours"))
    full = daily.where(F.col("_hours") == HOURS).groupBy("uid").agg(F.count(F.lit(1)).alias("full_days"))
    groups = visits.select("uid", *GROUP).distinct().join(full, "uid")
    return groups.groupBy("uid").agg(F.first("full_days").alias("full_days"), F.count(F.lit(1)).alias("inflated"))


def audience_turnover(visits: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per nation and host, users seen before ``start`` and in [start, end): ``stayed, lost, gained``."""
    now = in_window(F.col("ts"), start, end)
    users = visits.where(F.col("uid").isNotNull()).groupBy(*GROUP, "uid").agg(
        F.bool_or(now).alias("_now"), F.bool_or(~now).alias("_before")
    )
    return users.groupBy(*GROUP).agg(
        F.count_if(F.col("_now") & F.col("_before")).alias("stayed"),
        F.count_if(~F.col("_now")).alias("lost"),
        F.count_if(~F.col("_before")).alias("gained"),
    )


def reconcile_counts(saved: DataFrame, counts: DataFrame) -> DataFrame:
    """Groups whose saved users differ from the counted ones, or that only one side has.

    A group saved several times shows its smallest and largest value.
    """
    ranges = saved.groupBy(*GROUP).agg(F.min("users").alias("saved_min"), F.max("users").alias("saved_max"))
    both = ranges.join(counts.withColumnRenamed("users", "log_users"), GROUP, "full_outer")
    agree = (F.col("saved_min") == F.col("log_users")) & (F.col("saved_max") == F.col("log_users"))
    return both.where(~F.coalesce(agree, F.lit(False))).select(*GROUP, "saved_min", "saved_max", "log_users")
