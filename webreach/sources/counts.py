"""Saved count records: packed ``nation,host`` keys with a user count.

The counting job saves ``key STRING, value INT`` records for the ranking job.
The ranking job splits each key on commas after dropping trailing commas and
keeps only keys with exactly two fields, so ``US,`` (empty host) is never
ranked while ``,a.example`` ranks under the empty nation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.sources.runs import current_run


def _stripped(key: Column) -> Column:
    return F.rtrim(key, F.lit(","))


def _comma_count(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, ",", ""))


def is_unpackable(key: Column) -> Column:
    """True when the key, without trailing commas, has exactly one comma."""
    return _comma_count(_stripped(key)) == 1


def unpack_count_keys(pairs: DataFrame) -> DataFrame:
    """Typed ``nation, host, users`` rows for the keys that unpack.

    The nation may be empty; the host never is. Repeated records give repeated
    rows. No trimming or case change.
    """
    stripped = _stripped(F.col("key"))
    return pairs.where(is_unpackable(F.col("key"))).select(
        F.substring_index(stripped, ",", 1).alias("nation"),
        F.substring_index(stripped, ",", -1).alias("host"),
        F.col("value").cast("bigint").alias("users"),
    )


def count_record_rejects(pairs: DataFrame) -> DataFrame:
    """Records whose key does not unpack, with key and value unchanged."""
    return pairs.where(~is_unpackable(F.col("key"))).select("key", "value")


def pack_counts(counts: DataFrame) -> DataFrame:
    """Counts in the interchange form: ``nation,host`` key and a 32-bit value."""
    return counts.select(
        F.concat_ws(",", "nation", "host").alias("key"),
        F.col("users").cast("int").alias("value"),
    )


def read_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed ``nation, host, users`` counts saved by an earlier counting run.

    ``parquet`` reads the typed table; ``packed`` and ``sequence`` read count
    records and unpack their keys.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("nation", "host", F.col("users").cast("bigint"))
    if fmt == "packed":
        return unpack_count_keys(read_count_records(spark, path, "parquet"))
    return unpack_count_keys(read_count_records(spark, path, fmt))


def read_count_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read every part of saved count records.

    ``fmt="parquet"`` reads a ``key, value`` table; ``fmt="sequence"`` reads
    Hadoop SequenceFiles of Text keys and IntWritable values, those of the
    last finished run if ``path`` holds runs.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("key", F.col("value").cast("int").alias("value"))
    if fmt == "sequence":
        folder = current_run(spark, path) or path
        rdd = spark.sparkContext.sequenceFile(folder, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.IntWritable")
        return spark.createDataFrame(rdd, "key string, value int")
    raise ValueError(f"unknown count record format {fmt!r}")
