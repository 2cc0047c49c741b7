"""Referrals: which hosts send users to which other hosts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webreach.functions.bytes import is_full_key, key_uid
from webreach.functions.hosts import host_matches, without_commas
from webreach.operators.counting import GROUP, count_users, to_visits
from webreach.sources.cells import ACTION_QUALIFIERS, pivot_cells, scan_key_range

REFERRER = {"ref": "referrer"}


def referred_visits(cells: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """The window's countable visits that came from another host, with that host as ``from_host``.

    Visits without a readable referrer are left out, and so are those where either
    host is empty. Hosts compare as they stand, so one in other case is another host.
    """
    events = scan_key_range(cells, days, as_of).where(is_full_key(F.col("row_key")))
    pivoted = pivot_cells(events, columns={**ACTION_QUALIFIERS, **REFERRER}).withColumn("uid", key_uid(F.col("row_key")))
    visits = to_visits(pivoted.where(F.col("referrer").isNotNull()))
    sent = visits.select("*", F.explode(host_matches(F.col("referrer"))).alias("from_host"))
    return sent.withColumn("from_host", without_commas(F.col("from_host"))).where("host != '' AND from_host != '' AND from_host != host")


def host_referrals(cells: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """``nation, host, from_host, users``: distinct users that each host sent. A user sent by several hosts counts for each."""
    return count_users(referred_visits(cells, days, as_of), by=[*GROUP, "from_host"])
