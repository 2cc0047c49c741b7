"""Streaming distinct-user counts per time bucket (UTC day or hour), with lateness.

A row belongs to the bucket of its event time ``ts`` and is accepted while it
arrives (``logged_at``) before the bucket's end plus the allowed lateness L;
later rows go to a side output. Acceptance is a per-row rule, so results do not
depend on arrival order or batching.

State is the store of distinct visits per bucket, ``(bucket, keys..., uid)``,
laid out by day first and written once per micro-batch. Each batch adds only the
visits that no earlier batch stored, found by grouping them with the stored
visits of the days that the batch touches. Accepted rows of a batch lie within L (plus one
bucket) of their arrival, so the state read per batch is bounded by the
lateness rather than by the history. A bucket closes once the highest arrival
time seen passes its end plus L; its counts are then written, and written anew
if accepted rows that were read out of order reach it later. The
approximate variant stores a mergeable HyperLogLog sketch per group and batch
instead of the visits, so state per group stays a few KiB.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webreach.functions.hosts import without_commas
from webreach.operators.counting import to_visits
from webreach.functions.timebounds import add_seconds, day_start, hour_start, ntz_literal
from webreach.operators import ranking
from webreach.operators.approx import LG_K, estimate
from webreach.sources.actions import ACTION_COLUMNS
from webreach.sources.tables import read_written
from webreach.streaming.common import batch_folder, read_batches, read_day_batches, write_batch, write_day_batch

DEFAULT_LATENESS_DAYS = 2


@dataclass(frozen=True)
class Bucketing:
    """How rows map to buckets: the bucket label, its start and its length."""

    name: str
    unit: str  # "DAY" or "HOUR"

    def label(self, ts: Column) -> Column:
        return F.to_date(ts) if self.unit == "DAY" else hour_start(ts)

    def start(self, label: Column) -> Column:
        return label.cast("timestamp_ntz")

    def label_type(self) -> T.DataType:
        return T.DateType() if self.unit == "DAY" else T.TimestampNTZType()


DAILY = Bucketing("day", "DAY")
HOURLY = Bucketing("hour", "HOUR")


def _close(bucketing: Bucketing, label: Column, lateness_seconds: int) -> Column:
    if bucketing.unit == "DAY":
        end = day_start(F.date_add(label, 1))
    else:
        end = F.timestamp_add("HOUR", F.lit(1), label)
    return add_seconds(end, lateness_seconds)


def host_visits(rows: DataFrame) -> DataFrame:
    """Visits as the counting job counts them, without a time window."""
    return to_visits(rows)


def nation_visits(rows: DataFrame) -> DataFrame:
    """Active users per nation: the URL plays no part."""
    return rows.where(F.col("nation").isNotNull()).withColumn("nation", without_commas(F.col("nation")))


def replace_days(rows: DataFrame, root: str) -> None:
    """Write rows by ``_day``, replacing what the table held of these days."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(root)


class BucketCounter:
    """``foreachBatch`` handler keeping exact or sketched distinct users per bucket.

    Folders under ``root``: ``state`` (visits or sketches), ``buckets`` (each
    bucket's closing time, once), ``progress`` (highest arrival per batch),
    ``closed`` (counts of closed buckets, by day) and ``late`` (rows that missed
    their bucket). With ``top`` also ``ranking`` and ``nations``, the closed
    days' ranked hosts and the nations that have one.
    """

    def __init__(
        self,
        root: str,
        bucketing: Bucketing,
        keys: Sequence[str],
        to_visits,
        lateness_seconds: int = DEFAULT_LATENESS_DAYS * 86_400,
        approximate: bool = False,
        top: tuple[int, int] | None = None,
    ):
        self.root = root
        self.bucketing = bucketing
        self.keys = list(keys)
        self.to_visits = to_visits
        self.lateness_seconds = lateness_seconds
        self.approximate = approximate
        self.top = top

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def label(self) -> str:
        return self.bucketing.name

    def _key_schema(self) -> list[T.StructField]:
        return [T.StructField(self.label, self.bucketing.label_type())] + [
            T.StructField(k, T.StringType()) for k in self.keys
        ]

    def state_schema(self) -> T.StructType:
        tail = [T.StructField("sketch", T.BinaryType())] if self.approximate else [T.StructField("uid", T.StringType())]
        return T.StructType(self._key_schema() + tail + [T.StructField("_day", T.DateType())])

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(accepted rows with their bucket, late rows with their bucket)."""
        labelled = rows.withColumn(self.label, self.bucketing.label(F.col("ts")))
        on_time = F.col("logged_at") < _close(self.bucketing, F.col(self.label), self.lateness_seconds)
        return labelled.where(on_time), labelled.where(~on_time)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            accepted, late = self.split(batch)
            write_batch(late.select(*ACTION_COLUMNS, self.label), self.folder("late"), batch_id)
            accepted = accepted.withColumn("_day", F.to_date(self.bucketing.start(F.col(self.label))))
            buckets, days, latest = self._arrivals(batch)
            visits = self.to_visits(accepted)
            if self.approximate:
                new = visits.groupBy(self.label, *self.keys, "_day").agg(
                    F.hll_sketch_agg("uid", LG_K).alias("sketch")
                )
            else:
                new = self._unseen(spark, visits, days, batch_id)
            new = new.persist()
            self._record_buckets(spark, buckets, batch_id)
            previous, high = self._progress(spark, latest, batch_id)
            self._close_buckets(spark, batch_id, new, days, previous, high)
            # Last, as Spark drops cached rows that were read from a table once that table is written.
            write_day_batch(new, self.folder("state"), batch_id, "_day")
            new.unpersist()
        finally:
            batch.unpersist()

    def _arrivals(self, batch: DataFrame) -> tuple[list, list, dt.datetime | None]:
        """The buckets with accepted rows and their closing times, the days of these buckets, and the highest arrival time.

        One pass over the batch finds them all. A bucket has accepted rows if its first arrival is in time.
        """
        label = F.col(self.label)
        arrivals = (
            batch.groupBy(self.bucketing.label(F.col("ts")).alias(self.label))
            .agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
            .withColumn("close", _close(self.bucketing, label, self.lateness_seconds))
        )
        met = F.when(F.col("first") < F.col("close"), F.struct(label, "close", F.to_date(self.bucketing.start(label))))
        rows = arrivals.select(met, "last").collect()
        buckets = [tuple(bucket) for bucket, _ in rows if bucket is not None]
        latest = max((last for _, last in rows if last is not None), default=None)
        return [(name, close) for name, close, _ in buckets], sorted({day for _, _, day in buckets}), latest

    def _unseen(self, spark, visits: DataFrame, days: list, batch_id: int) -> DataFrame:
        """Distinct visits of this batch, which fall on ``days``, that no earlier batch stored."""
        prior = read_day_batches(spark, self.folder("state"), self.state_schema(), "_day", days, before=batch_id)
        cols = [self.label, *self.keys, "uid", "_day"]
        both = visits.select(*cols, F.lit(False).alias("_stored")).unionByName(
            prior.select(*cols, F.lit(True).alias("_stored"))
        )
        return both.groupBy(*cols).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored")

    def _bucket_schema(self) -> T.StructType:
        return T.StructType(self._key_schema()[:1] + [T.StructField("close", T.TimestampNTZType())])

    def _record_buckets(self, spark, buckets: list, batch_id: int) -> None:
        """Store the closing time of each bucket seen for the first time.

        Only batches that meet a new bucket write a record, so the table grows
        with the number of buckets (days or hours), not with the number of batches.
        """
        known = read_batches(spark, self.folder("buckets"), self._bucket_schema(), before=batch_id).select(self.label)
        fresh = spark.createDataFrame(buckets, self._bucket_schema()).join(known, self.label, "left_anti").collect()
        if fresh:
            write_batch(spark.createDataFrame(fresh, self._bucket_schema()), self.folder("buckets"), batch_id)

    def _progress(self, spark, latest: dt.datetime | None, batch_id: int):
        """The highest arrival times seen before and up to this batch, stored as a running maximum.

        Each batch stores the maximum so far, so a batch reads only the record
        of the batch before it; all records are read only when that one is missing.
        """
        schema = T.StructType([T.StructField("high", T.TimestampNTZType())])
        folder = self.folder("progress")
        record = read_written(spark, batch_folder(folder, batch_id - 1), schema).first()
        if record is None:
            record = read_batches(spark, folder, schema, before=batch_id).agg(F.max("high")).first()
        previous = record[0]
        high = max((v for v in (previous, latest) if v is not None), default=None)
        write_batch(spark.createDataFrame([(high,)], schema), folder, batch_id)
        return previous, high

    def _close_buckets(self, spark, batch_id: int, new: DataFrame, touched: list, previous, high) -> None:
        """Write the counts of the days with a bucket that this batch closes or adds to after its close.

        A day's output replaces the one written before, so it equals the final
        counts whatever the order in which rows arrive. ``new`` is what this batch
        stored; only what earlier batches stored is read back.
        """
        if high is None:
            return
        buckets = read_batches(spark, self.folder("buckets"), self._bucket_schema(), before=batch_id + 1)
        newly = F.lit(True) if previous is None else F.col("close") > ntz_literal(previous)
        day = F.to_date(self.bucketing.start(F.col(self.label)))
        due = buckets.where((F.col("close") <= ntz_literal(high)) & (newly | day.isin(touched)))
        days = [r[0] for r in due.select(day).distinct().collect()]
        if not days:
            return
        earlier = read_day_batches(spark, self.folder("state"), self.state_schema(), "_day", days, before=batch_id)
        state = earlier.unionByName(new.where(F.col("_day").isin(days)))
        closed = _close(self.bucketing, F.col(self.label), self.lateness_seconds) <= ntz_literal(high)
        counts = self.counts(state.where(closed)).withColumn("_day", day).persist()
        replace_days(counts, self.folder("closed"))
        if self.top is not None:
            ranked = self.rank(counts)
            replace_days(ranked, self.folder("ranking"))
            replace_days(ranked.select(self.label, "nation", "_day").distinct(), self.folder("nations"))
        counts.unpersist()

    def output_schema(self) -> T.StructType:
        measure = "users_approx" if self.approximate else "users"
        return T.StructType(self._key_schema() + [T.StructField(measure, T.LongType())])

    def counts(self, state: DataFrame) -> DataFrame:
        """Distinct users per (bucket, keys) from stored state."""
        by = [self.label, *self.keys]
        if self.approximate:
            return state.groupBy(*by).agg(F.hll_union_agg("sketch", True).alias("_m")).select(
                *by, estimate(F.col("_m")).alias("users_approx")
            )
        return state.groupBy(*by).agg(F.count(F.lit(1)).alias("users"))

    def rank(self, counts: DataFrame) -> DataFrame:
        top_n, threshold = self.top
        candidates = ranking.filter_threshold(counts.where(F.col("host") != ""), threshold)
        return ranking.top_n_within(candidates, top_n, [self.label, "nation"])

    def final_counts(self, spark) -> DataFrame:
        """Counts over everything stored: closed buckets and those still open."""
        return self.counts(read_day_batches(spark, self.folder("state"), self.state_schema(), "_day"))
