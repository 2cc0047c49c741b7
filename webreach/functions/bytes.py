"""Byte-level helpers for the wide-column action store.

Row keys are ``prefix (1 byte) | epoch milliseconds (8 bytes, big-endian, signed)
| user id (UTF-8)``. Binary columns compare as unsigned bytes in Spark, which is
how the store orders its keys, so key ranges become plain pushed-down filters.
"""

from __future__ import annotations

import struct

from pyspark.sql import Column
from pyspark.sql import functions as F

from webreach.functions.timebounds import millis_to_ntz

KEY_HEADER_BYTES = 9


def key_bound(prefix: int, millis: int) -> bytes:
    """The row key that starts at ``millis`` under ``prefix``."""
    return bytes([prefix]) + struct.pack(">q", millis)


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def key_prefix(row_key: Column) -> Column:
    return F.conv(F.hex(F.substring(row_key, 1, 1)), 16, 10).cast("int")


def key_millis(row_key: Column) -> Column:
    """Bytes 1-8 of the key as a signed big-endian 64-bit integer."""
    return F.conv(F.hex(F.substring(row_key, 2, 8)), 16, -10).cast("bigint")


def key_time(row_key: Column) -> Column:
    return millis_to_ntz(key_millis(row_key))


def key_uid(row_key: Column) -> Column:
    """Bytes 9 onward as UTF-8; a 9-byte key gives the empty id."""
    return utf8_text(F.substring(row_key, KEY_HEADER_BYTES + 1, 2_147_483_647))


def is_full_key(row_key: Column) -> Column:
    return F.length(row_key) >= KEY_HEADER_BYTES
