"""Captured cell values with the charset they claim.

Schema: ``value_id BIGINT, field STRING, charset STRING, payload BINARY``.
Unknown charset names are rejected up front, per row, instead of failing the
job midway; UTF-8 rows are decoded JVM-side and only the rows in other
charsets cross into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webreach.functions.charsets import KNOWN_CHARSETS, charset_key, decode_legacy, decode_utf8, is_known_charset

DECODED_COLUMNS = ["value_id", "field", "charset", "text", "clean"]


def decode_values(values: DataFrame) -> DataFrame:
    """Rows with a known charset, decoded: ``text`` and whether it was ``clean``.

    Invalid or unmappable byte sequences become U+FFFD and make the row
    unclean. A NULL payload gives NULL text and counts as clean.
    """
    known = values.where(is_known_charset(F.col("charset")))
    is_utf8 = charset_key(F.col("charset")) == "utf-8"
    utf8 = known.where(is_utf8).withColumn("_d", decode_utf8(F.col("payload")))
    other = known.where(~is_utf8).withColumn("_d", decode_legacy(F.col("payload"), F.col("charset")))
    return utf8.unionByName(other).select(
        "value_id", "field", "charset", F.col("_d.text").alias("text"), F.col("_d.clean").alias("clean")
    )


def transcode_column(df: DataFrame, column: str, encoding: str) -> DataFrame:
    """Replace the binary ``column`` with its UTF-8 text, decoded from ``encoding``.

    An unknown charset is rejected before any row is read. Invalid byte
    sequences become U+FFFD.
    """
    key = encoding.lower()
    if key not in KNOWN_CHARSETS:
        raise ValueError(f"unknown charset {encoding!r}")
    payload = F.col(column)
    decoded = decode_utf8(payload) if key == "utf-8" else decode_legacy(payload, F.lit(key))
    return df.withColumn(column, decoded.getField("text"))


def transcode_values(values: DataFrame) -> DataFrame:
    """UTF-8 text of every value whose charset is known."""
    return decode_values(values).select("value_id", "field", "charset", "text")


def transcode_failures(values: DataFrame) -> DataFrame:
    """Values that do not convert cleanly, with ``unknown_charset`` or ``invalid_bytes``."""
    unknown = values.where(F.col("charset").isNull() | ~is_known_charset(F.col("charset"))).select(
        "value_id", "charset", F.lit("unknown_charset").alias("reason")
    )
    invalid = (
        decode_values(values)
        .where(~F.col("clean"))
        .select("value_id", "charset", F.lit("invalid_bytes").alias("reason"))
    )
    return unknown.unionByName(invalid)
