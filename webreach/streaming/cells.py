"""Streaming decode of wide-column cells into the typed action table.

Cells of one row key may arrive in different micro-batches and in any order.
Each batch merges its own cells to the newest nation and URL cell of each key
and adds them to a table laid out by the day of the key's time. Reading the
table merges what several batches brought of one key, so a newer cell always
wins whatever the arrival order. No state is kept between batches, and the table
holds at most one row per key and batch. Keys shorter than 9 bytes are set aside
by a separate file-sink stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webreach.functions.bytes import is_full_key, key_time, key_uid, utf8_text
from webreach.functions.timebounds import millis_to_ntz
from webreach.sources.cells import ACTION_FAMILY, ACTION_QUALIFIERS, PAGE_ACTIONS, prefix_cells
from webreach.streaming.common import read_day_batches, write_day_batch

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("nt_value", T.BinaryType()),
        T.StructField("nt_version", T.LongType()),
        T.StructField("url_value", T.BinaryType()),
        T.StructField("url_version", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def merged_cells(cells: DataFrame) -> DataFrame:
    """Per page-action key, the newest nation and URL cell (value and version)."""
    events = prefix_cells(cells, PAGE_ACTIONS).where(
        is_full_key(F.col("row_key"))
        & (F.col("family") == ACTION_FAMILY)
        & F.col("qualifier").isin(list(ACTION_QUALIFIERS))
    )
    aggs = []
    for qualifier in ACTION_QUALIFIERS:
        version = F.when(F.col("qualifier") == qualifier, F.col("version"))
        aggs += [F.max_by("value", version).alias(f"{qualifier}_value"), F.max(version).alias(f"{qualifier}_version")]
    return events.groupBy("row_key").agg(*aggs)


class MergeCells:
    """``foreachBatch`` handler adding each batch's merged keys to their days."""

    def __init__(self, target: str):
        self.target = target

    def __call__(self, cells: DataFrame, batch_id: int) -> None:
        merged = merged_cells(cells).withColumn("day", F.to_date(key_time(F.col("row_key"))))
        write_day_batch(merged, self.target, batch_id, "day")


def action_table(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: the newest nation and URL cell of each key, decoded."""
    parts = read_day_batches(spark, target, MERGED_SCHEMA, "day")
    newest_cells = [
        column
        for q in ACTION_QUALIFIERS
        for column in (F.max_by(f"{q}_value", f"{q}_version").alias(f"{q}_value"), F.max(f"{q}_version").alias(f"{q}_version"))
    ]
    latest = parts.groupBy("row_key").agg(*newest_cells)
    newest = F.greatest("nt_version", "url_version")
    return latest.select(
        key_time(F.col("row_key")).alias("ts"),
        key_uid(F.col("row_key")).alias("uid"),
        utf8_text(F.col("nt_value")).alias("nation"),
        utf8_text(F.col("url_value")).alias("url"),
        millis_to_ntz(newest).alias("logged_at"),
    )
