"""Conversion of captured legacy values (``legacy_values``) to UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webreach.session import table_path
from webreach.sources import legacy


def legacy_table(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "legacy_values"))


def transcode_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each value in a known charset converted to UTF-8 text."""
    return legacy.transcode_values(legacy_table(spark, tables))


def transcode_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Values that do not convert cleanly: unknown charset or invalid bytes."""
    return legacy.transcode_failures(legacy_table(spark, tables))
