"""Streaming ingestion of the action log into a clean visit table.

Each micro-batch labels its rows the way ``validate_actions`` does: the first
copy of a distinct row (all five columns equal, NULLs equal) is checked for a
nation, a URL and a readable host; every further copy, in this batch or
seen in an earlier one, is a ``repeat``. Valid rows are appended to the clean
table, all others to the quarantine with their reason.

Rows seen in an earlier batch are found by grouping the batch together with the
first copies already stored (clean rows and non-repeat rejects). Both tables are laid out by the
UTC day of ``ts`` first, and only the folders of the days present in the
batch are listed and read.
Outputs are written per batch id, so a batch re-run after a stop replaces
its own output and the tables hold each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webreach.functions.hosts import url_host
from webreach.operators.quality import reject_reason
from webreach.session import shared_dir
from webreach.sources.actions import ACTION_COLUMNS
from webreach.streaming.common import read_day_batches, write_day_batch

ACTION_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("uid", T.StringType()),
        T.StructField("nation", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)
STORED_SCHEMA = T.StructType(ACTION_SCHEMA.fields + [T.StructField("reason", T.StringType()), T.StructField("day", T.DateType())])


class IngestBatch:
    """``foreachBatch`` handler appending to ``clean`` and ``quarantine``."""

    def __init__(self, clean: str, quarantine: str):
        self.clean = clean
        self.quarantine = quarantine

    def first_copies(self, spark, before: int, days: list) -> DataFrame:
        """First copies stored by earlier batches, for the given days."""
        clean = read_day_batches(spark, self.clean, STORED_SCHEMA, "day", days, before)
        rejected = read_day_batches(spark, self.quarantine, STORED_SCHEMA, "day", days, before)
        return clean.unionByName(rejected.where(F.col("reason") != "repeat")).select(*ACTION_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (
            batch.select(*ACTION_COLUMNS)
            .withColumn("day", F.to_date("ts"))
            .withColumn("_rid", F.monotonically_increasing_id())
            .persist()
        )
        try:
            days = [r[0] for r in rows.select("day").distinct().collect()]
            # Stored copies get an id below all others, so a row seen before keeps none of this batch.
            earlier = self.first_copies(spark, batch_id, days).withColumn("_rid", F.lit(-1))
            keepers = rows.drop("day").unionByName(earlier).groupBy(*ACTION_COLUMNS).agg(F.min("_rid").alias("_rid"))
            # Written out, as Spark drops cached rows that were read from a table once that table is written.
            shared_dir(spark)
            new_keepers = keepers.where(F.col("_rid") >= 0).select("_rid", F.lit(True).alias("_first")).checkpoint()
            labelled = rows.join(new_keepers, "_rid", "left").select(
                *ACTION_COLUMNS,
                "day",
                F.when(F.col("_first").isNull(), F.lit("repeat"))
                .otherwise(reject_reason(F.col("nation"), F.col("url"), url_host(F.col("url"))))
                .alias("reason"),
            ).persist()
            write_day_batch(labelled.where(F.col("reason").isNull()), self.clean, batch_id, "day")
            write_day_batch(labelled.where(F.col("reason").isNotNull()), self.quarantine, batch_id, "day")
            labelled.unpersist()
        finally:
            rows.unpersist()


def clean_table(spark, clean: str) -> DataFrame:
    return read_day_batches(spark, clean, STORED_SCHEMA, "day").select(*ACTION_COLUMNS)


def quarantine_table(spark, quarantine: str) -> DataFrame:
    return read_day_batches(spark, quarantine, STORED_SCHEMA, "day").select(*ACTION_COLUMNS, "reason")
