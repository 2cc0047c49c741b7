"""The 31-bit user fingerprint of the original counting job.

The old job counted distinct fingerprints, not distinct ids: starting from 0 it
applied ``h = h * 131 + unit`` for each UTF-16 code unit of the id and kept the low
31 bits. Users whose fingerprints collide were counted once. The same value is
computed here with built-in expressions: the id is encoded as UTF-16BE, split
into 4-hex-digit code units and folded with ``aggregate``. Reducing modulo 2^31
at every step keeps the arithmetic inside BIGINT, so ANSI mode never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 131
MODULUS = 2**31


def utf16_units(value: Column) -> Column:
    """Array of the UTF-16 code units of a string, as BIGINT."""
    hex_units = F.regexp_extract_all(F.hex(F.encode(value, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    return F.transform(hex_units, lambda unit: F.conv(unit, 16, 10).cast("bigint"))


def uid_fingerprint(uid: Column) -> Column:
    """BKDR hash (seed 131) of the id's UTF-16 code units, kept to 31 bits."""
    return F.aggregate(
        utf16_units(uid),
        F.lit(0).cast("bigint"),
        lambda h, unit: (h * SEED + unit) % MODULUS,
    )
