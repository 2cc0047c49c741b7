"""Decoding captured cell values from legacy charsets.

UTF-8 values are decoded JVM-side. Spark's ``decode`` only knows GBK, Shift_JIS
and windows-1252 behind session-wide legacy flags, and it fails the whole job on
the first invalid byte instead of reporting the row, so the other charsets go
through a small Arrow-batched pandas UDF that decodes each payload and says
whether it decoded cleanly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webreach.functions.bytes import utf8_text
from webreach.functions.hosts import ascii_lower

# Charset names the jobs accept (matched ignoring ASCII case), with the Python
# codec that decodes each one.
KNOWN_CHARSETS = {
    "utf-8": "utf-8",
    "iso-8859-1": "latin-1",
    "windows-1252": "cp1252",
    "gbk": "gbk",
    "shift_jis": "shift_jis",
    "utf-16be": "utf-16-be",
    "utf-16le": "utf-16-le",
}

DECODED_SCHEMA = T.StructType([T.StructField("text", T.StringType()), T.StructField("clean", T.BooleanType())])


def charset_key(charset: Column) -> Column:
    """The lookup form of a charset name: ASCII lower case."""
    return ascii_lower(charset)


def is_known_charset(charset: Column) -> Column:
    return charset_key(charset).isin(list(KNOWN_CHARSETS))


def _legacy_decoder():
    """The pandas UDF, built so that it is shipped to workers by value."""
    codecs = dict(KNOWN_CHARSETS)

    def decode_batch(payloads: pd.Series, charsets: pd.Series) -> pd.DataFrame:
        texts, clean = [], []
        for payload, charset in zip(payloads, charsets):
            if payload is None:
                texts.append(None)
                clean.append(True)
                continue
            raw = bytes(payload)
            try:
                texts.append(raw.decode(codecs[charset]))
                clean.append(True)
            except UnicodeDecodeError:
                texts.append(raw.decode(codecs[charset], errors="replace"))
                clean.append(False)
        return pd.DataFrame({"text": texts, "clean": clean})

    return F.pandas_udf(decode_batch, DECODED_SCHEMA)


def decode_legacy(payload: Column, charset: Column) -> Column:
    """struct(text, clean) for a payload in a known, non-UTF-8 charset."""
    return _legacy_decoder()(payload, charset_key(charset))


def decode_utf8(payload: Column) -> Column:
    """struct(text, clean) for a UTF-8 payload, computed JVM-side."""
    as_text = payload.cast("string")
    return F.struct(
        utf8_text(payload).alias("text"),
        F.coalesce(F.is_valid_utf8(as_text), F.lit(True)).alias("clean"),
    )
