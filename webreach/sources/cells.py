"""Exports of the wide-column action store, one cell per row.

Schema: ``row_key BINARY, family STRING, qualifier STRING, version BIGINT,
value BINARY``. A row key is ``prefix | epoch ms (8 bytes, big-endian) | uid``;
family ``ua`` holds the nation (``nt``) and URL (``url``) of a page action.
Readers of the store see only the newest version of each cell, and two events
of one user in the same millisecond share a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webreach.functions.bytes import (
    is_full_key,
    key_bound,
    key_prefix,
    key_time,
    key_uid,
    utf8_text,
)
from webreach.functions.timebounds import epoch_millis, millis_to_ntz, window_bounds

PAGE_ACTIONS = 1
ACTION_FAMILY = "ua"
ACTION_QUALIFIERS = {"nt": "nation", "url": "url"}


def key_range(days: int, as_of: str | dt.datetime | None, prefix: int = PAGE_ACTIONS) -> tuple[bytes, bytes]:
    """[lo, hi) row keys of ``prefix`` whose time lies in the look-back window."""
    lo, hi = window_bounds(days, as_of)
    return key_bound(prefix, epoch_millis(lo)), key_bound(prefix, epoch_millis(hi))


def _in_key_range(row_key: Column, lo: bytes, hi: bytes) -> Column:
    return (row_key >= F.lit(bytearray(lo))) & (row_key < F.lit(bytearray(hi)))


def scan_key_range(cells: DataFrame, days: int, as_of: str | dt.datetime | None, prefix: int = PAGE_ACTIONS) -> DataFrame:
    """Cells whose key lies in the window's range under ``prefix``, unchanged.

    Binary columns compare as unsigned bytes, so this is the store's own key
    order; the bounds are literals and are pushed into the Parquet scan. Keys
    shorter than 9 bytes are kept when they compare inside the range.
    """
    lo, hi = key_range(days, as_of, prefix)
    return cells.where(_in_key_range(F.col("row_key"), lo, hi))


def prefix_cells(cells: DataFrame, prefix: int = PAGE_ACTIONS) -> DataFrame:
    """Cells of one key prefix, selected by a pushed-down key range."""
    lo = bytes([prefix])
    hi = bytes([prefix + 1]) if prefix < 255 else None
    cond = F.col("row_key") >= F.lit(bytearray(lo))
    if hi is not None:
        cond = cond & (F.col("row_key") < F.lit(bytearray(hi)))
    return cells.where(cond)


def pivot_cells(
    cells: DataFrame,
    family: str = ACTION_FAMILY,
    columns: dict[str, str] | None = None,
    with_logged_at: bool = False,
) -> DataFrame:
    """One row per row key with the newest value of each selected qualifier.

    Values are decoded as UTF-8 (invalid bytes become U+FFFD); a key without a
    cell for a qualifier gets NULL there. Keys with none of the qualifiers are
    absent. Repeated cell rows change nothing, since only the maximum version
    per column is kept; the aggregation is partial, so a key with very many
    versions is combined before the shuffle. ``with_logged_at`` adds the largest
    version among the selected newest cells, as a timestamp.
    """
    columns = columns or ACTION_QUALIFIERS
    selected = cells.where((F.col("family") == family) & F.col("qualifier").isin(list(columns)))
    aggs = [
        F.max_by("value", F.when(F.col("qualifier") == qualifier, F.col("version"))).alias(name)
        for qualifier, name in columns.items()
    ]
    if with_logged_at:
        aggs.append(F.max("version").alias("_newest"))
    pivoted = selected.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key")] + [utf8_text(F.col(name)).alias(name) for name in columns.values()]
    if with_logged_at:
        out.append(millis_to_ntz(F.col("_newest")).alias("logged_at"))
    return pivoted.select(*out)


def decode_row_keys(cells: DataFrame) -> DataFrame:
    """Distinct row keys of at least 9 bytes with prefix, event time and uid.

    Shorter keys are omitted (see ``short_row_keys``); a 9-byte key has the
    empty user id.
    """
    keys = cells.select("row_key").where(is_full_key(F.col("row_key"))).distinct()
    return keys.select(
        "row_key",
        key_prefix(F.col("row_key")).alias("prefix"),
        key_time(F.col("row_key")).alias("ts"),
        key_uid(F.col("row_key")).alias("uid"),
    )


def cells_to_actions(cells: DataFrame, keep_key: bool = False) -> DataFrame:
    """The typed action table: one row per page-action key with a nation or URL cell.

    Only prefix-1 keys of at least 9 bytes are events. ``logged_at`` is the
    newest version among the key's newest nation and URL cells.
    """
    events = pivot_cells(prefix_cells(cells).where(is_full_key(F.col("row_key"))), with_logged_at=True)
    cols = [
        key_time(F.col("row_key")).alias("ts"),
        key_uid(F.col("row_key")).alias("uid"),
        "nation",
        "url",
        "logged_at",
    ]
    if keep_key:
        cols = ["row_key"] + cols
    return events.select(*cols)


def window_actions_from_cells(cells: DataFrame, days: int, as_of: str | dt.datetime | None) -> DataFrame:
    """Events of the window read by key range, as the counting job saw them."""
    return cells_to_actions(scan_key_range(cells, days, as_of))


def short_row_keys(cells: DataFrame) -> DataFrame:
    """Row keys too short to hold a prefix and a time (under 9 bytes).

    One row per such key with its length and the number of distinct
    (family, qualifier, version) cells under it.
    """
    short = cells.where(~is_full_key(F.col("row_key")))
    cell_ids = short.select("row_key", "family", "qualifier", "version").distinct()
    return cell_ids.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells")).select(
        "row_key", F.length("row_key").cast("int").alias("key_bytes"), "cells"
    )


def hidden_cell_versions(cells: DataFrame) -> DataFrame:
    """Cell versions that readers of the newest version never see.

    The newest version per (row_key, family, qualifier) is an aggregate joined
    back on the full column key, whose groups are single store columns, so no
    group is large.
    """
    column_key = ["row_key", "family", "qualifier"]
    distinct_cells = cells.select(*column_key, "version", "value").dropDuplicates(column_key + ["version"])
    newest = cells.groupBy(*column_key).agg(F.max("version").alias("newest_version"))
    return (
        distinct_cells.join(newest, column_key)
        .where(F.col("version") < F.col("newest_version"))
        .select(*column_key, "version", "value", "newest_version")
    )
