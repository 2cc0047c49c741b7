"""Words, hashes and per-document mapping shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Odd multiplier of the polynomial window hashes, modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The UTF-8 words between ASCII blanks (space and \\x09 to \\x0D); none for a null text.

    ``lower`` folds the letters A to Z only.
    """
    raw = (text or "").encode("utf-8", "replace")
    return (raw.translate(_LOWER) if lower else raw).split()


def hash_words(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    column = np.empty(len(tokens), dtype=object)
    column[:] = tokens
    return pd.util.hash_array(column, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any few of them can serve as a key."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_windows(hashed: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``size`` consecutive hashed words."""
    n = len(hashed) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out = out * _BASE + hashed[j : j + n]
    return mix(out)


def map_rows(df: DataFrame, function: Callable[..., tuple | None], schema: str) -> DataFrame:
    """Apply ``function`` to each row's columns; it returns the new row, or None for no row.

    Rows travel in Arrow batches, and no batch outlives its turn.
    """
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = [batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns]
            rows = [row for row in map(function, *columns) if row is not None]
            yield pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in zip(names, zip(*rows))}, columns=names)

    return df.mapInPandas(run, schema)
