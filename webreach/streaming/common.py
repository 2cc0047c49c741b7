"""Shared pieces of the streaming jobs.

Jobs that keep their own tables write each micro-batch's output under
``<table>/batch=<id>``, replacing that folder when the same batch runs again
after a failure, so a restart from the checkpoint never duplicates rows.
Reads of a table made this way can exclude the running batch and later ones,
which keeps a rerun of a batch from seeing its own partial output.

Large tables that each batch reads back by day (stored visits, first copies)
are laid out day first, ``<table>/<day>=<date>/batch=<id>``, so a batch lists
and reads only the day folders it needs, however long the stream has run.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from webreach.session import table_path
from webreach.sources.tables import read_written


#: Input of one micro-batch unless a number of files is given, so that the first batch is not the whole log.
MAX_BATCH_BYTES = 64 << 30


def stream_table(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table: a folder of files, or one file.

    The schema is taken from the table once, since streaming sources do not
    infer it. A single-file table is read through its folder with a file-name
    filter.
    """
    path = table_path(tables, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, in as many micro-batches as the source needs, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


def write_day_batch(df: DataFrame, root: str, batch_id: int, day_col: str) -> None:
    """Write one micro-batch's rows under ``<root>/<day_col>=<date>/batch=<id>``.

    Dynamic partition overwrite replaces only this batch's folders, so a batch
    re-run after a stop replaces its own output and leaves the others alone.
    """
    (
        df.withColumn("batch", F.lit(int(batch_id)))
        .hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col, "batch")
        .parquet(root)
    )


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch", LongType())])


def _of_batches(rows: DataFrame, schema: StructType, before: int | None) -> DataFrame:
    kept = rows if before is None else rows.where(F.col("batch") < F.lit(int(before)))
    return kept.select(*schema.fieldNames())


def read_day_batches(
    spark: SparkSession,
    root: str,
    schema: StructType,
    day_col: str,
    days: Iterable[dt.date] | None = None,
    before: int | None = None,
) -> DataFrame:
    """Rows written by ``write_day_batch``, optionally of some days and batches only.

    With ``days`` only those day folders are listed (one glob over the day
    level), so the cost of a read follows the days asked for, not the history.
    """
    path = root
    if days is not None:
        # A NULL day is stored in Spark's default partition folder.
        wanted = sorted({"__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat() for d in days})
        if not wanted:
            return spark.createDataFrame([], schema)
        path = f"{root}/{day_col}={{{','.join(wanted)}}}"
    return _of_batches(read_written(spark, path, _with_batch(schema), root), schema, before)


def read_batches(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """All batches written under ``root`` (optionally only those before ``before``).

    ``schema`` gives the data columns; an empty table is returned while nothing
    has been written yet.
    """
    return _of_batches(read_written(spark, root, _with_batch(schema)), schema, before)
