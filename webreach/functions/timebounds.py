"""Look-back windows and time-zone-free timestamp expressions.

Event times are stored as TIMESTAMP_NTZ in UTC. Every bound here is built as a
TIMESTAMP_NTZ literal, so comparisons never pass through the session time zone
and Catalyst can push them into the Parquet scan as plain range filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)
EPOCH = dt.datetime(1970, 1, 1)

# The report date the jobs use when none is given: the end of the period the
# bundled action log covers (March 2026). Pass as_of=None to read the clock.
DEFAULT_AS_OF = "2026-04-01 00:00:00"


def resolve_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """Turn an as_of argument into a naive UTC datetime, read once.

    None means "now" in UTC, truncated to whole milliseconds like the log's
    row keys.
    """
    if as_of is None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return now.replace(microsecond=now.microsecond // 1000 * 1000)
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def check_days(days: int | float) -> None:
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")


def window_bounds(days: int | float, as_of: str | dt.datetime | None) -> tuple[dt.datetime, dt.datetime]:
    """[as_of - days * 24 h, as_of) as naive UTC datetimes."""
    check_days(days)
    hi = resolve_as_of(as_of)
    return hi - dt.timedelta(days=days), hi


def require_midnight(as_of: str | dt.datetime | None) -> dt.datetime:
    value = resolve_as_of(as_of)
    if value != dt.datetime(value.year, value.month, value.day):
        raise ValueError(f"as_of must be a UTC midnight, got {value}")
    return value


def ntz_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of spark.sql.session.timeZone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def in_window(ts: Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """lo <= ts < hi; the start is included and the end excluded."""
    return (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))


def epoch_millis(value: dt.datetime) -> int:
    delta = value - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP_NTZ without consulting the session zone."""
    return F.timestamp_add("MILLISECOND", ms, ntz_literal(EPOCH))


def ntz_epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ, from its date and clock fields.

    ``timestamp_diff`` reads TIMESTAMP_NTZ values in the session time zone
    (an hour off across a daylight-saving change); the date and field
    extractions used here never consult it.
    """
    day_ms = F.unix_date(F.to_date(ts)).cast("bigint") * 86_400_000
    clock_ms = F.hour(ts) * 3_600_000 + F.minute(ts) * 60_000
    return day_ms + clock_ms + (F.extract(F.lit("SECOND"), ts) * 1000).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end`` (both TIMESTAMP_NTZ)."""
    return ntz_epoch_millis(end) - ntz_epoch_millis(start)


def utc_day(ts: Column) -> Column:
    """Calendar date of a UTC TIMESTAMP_NTZ."""
    return F.to_date(ts)


def day_start(day: Column) -> Column:
    """A DATE as the TIMESTAMP_NTZ of its midnight."""
    return day.cast("timestamp_ntz")


def day_end(ts: Column) -> Column:
    """The UTC midnight that ends the calendar day of ts, as TIMESTAMP_NTZ.

    Day steps use date arithmetic, which never consults the session zone.
    """
    return day_start(F.date_add(F.to_date(ts), 1))


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    amount = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_add("SECOND", amount, ts)


def hour_start(ts: Column) -> Column:
    """ts truncated to its UTC hour, as TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))
