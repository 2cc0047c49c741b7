"""The typed action log: one logged page visit per row.

Schema: ``ts TIMESTAMP_NTZ, uid STRING, nation STRING, url STRING, logged_at
TIMESTAMP_NTZ`` (UTC). ``ts`` is the event time, ``logged_at`` when the row
reached the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.functions.timebounds import in_window, window_bounds

ACTION_COLUMNS = ["ts", "uid", "nation", "url", "logged_at"]


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_lookback(actions: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Events with ``as_of - days * 24 h <= ts < as_of``, all columns, repeats kept.

    A day is exactly 86,400 seconds. The bounds are TIMESTAMP_NTZ literals, so
    the filter reaches the Parquet scan (row groups outside the window are
    skipped) and does not depend on the session time zone. ``days = 0`` gives
    an empty range; negative ``days`` raises ``ValueError``.
    """
    lo, hi = window_bounds(days, as_of)
    return actions.where(in_window(F.col("ts"), lo, hi))
