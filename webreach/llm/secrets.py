"""Secret scans: known forms of credentials, and strings too random to be words.

Three patterns find credentials by their form. What no pattern knows is found by
its randomness: a window slides over every long run of one character class, and
counts of the characters in it are kept up to date step by step, so its Shannon
entropy costs the same at every place. Windows above the class's limit merge
into a span. An allow-list then drops random-looking strings that are no secrets.

The base forms are never suppressed. An entropy span that touches one is dropped,
as that secret is reported already.

Null and empty texts have no spans. Texts are read whole, in time proportional
to their length. Repeated rows are each scanned. Offsets are code points, ends
exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.llm.texts import map_rows
from webreach.session import table_path

#: Credentials by form, in the order in which spans with one start are listed: name, pattern, group that holds the secret, its least length.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class CharacterClass:
    """Runs of one alphabet, and the entropy in bits from which a window of them counts as random."""

    name: str
    runs: re.Pattern
    window: int
    bits: float


#: Random hexadecimal digits have 3.4 bits in a window of 20, decimal digits at most 3.3 and 2.9 on average.
#: Random characters of the base-64 alphabet have 4.1 bits, words strung together 3.4.
CLASSES = (
    CharacterClass("random_hex", re.compile(r"[0-9A-Fa-f]{20,}"), 20, 3.0),
    CharacterClass("random_base64", re.compile(r"[A-Za-z0-9+/_-]{20,}"), 20, 3.8),
)
#: Strings that look random but are no secrets, matched against a whole span.
ALLOWED = tuple(
    re.compile(pattern)
    for pattern in (
        r"[^0-9]+",  # words, names in mixed case and paths
        r"[0-9_-]+",  # decimal numbers, telephone numbers and dates
        r"(?:[A-Za-z]*[0-9]{0,4}[/_-])+[A-Za-z]*[0-9]{0,4}",  # paths and names made of words, each with a short number
        r".*(?:0123456789|abcdefghij|ABCDEFGHIJ|EXAMPLE).*",  # alphabets and documentation keys
    )
)


def random_windows(run: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Merged places of the windows whose Shannon entropy is at least ``bits``.

    Entropy is log2(w) - sum(c * log2(c)) / w over the counts c of a window of w
    characters. A step changes two counts, and the sum follows from them.
    """
    term = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    most = (math.log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for k, new in enumerate(run):
        if k >= window:
            old = run[k - window]
            n = counts[old]
            total += term[n - 1] - term[n]
            counts[old] = n - 1
        n = counts.get(new, 0)
        total += term[n + 1] - term[n]
        counts[new] = n + 1
        if k >= window - 1 and total <= most:
            if k - window + 1 > end:
                if end > 0:
                    yield start, end
                start = k - window + 1
            end = k + 1
    if end > 0:
        yield start, end


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, by start and then in the order of the kinds."""
    text = text or ""
    order = [name for name, *_ in FORMS] + [c.name for c in CLASSES]
    spans = [(name, *m.span()) for name, pattern, group, least in FORMS for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = sorted((start, end) for _, start, end in spans)
    for kind in CLASSES:
        found = []
        for run in kind.runs.finditer(text):
            for start, end in random_windows(run[0], kind.window, kind.bits):
                if not any(pattern.fullmatch(run[0], start, end) for pattern in ALLOWED):
                    found.append((run.start() + start, run.start() + end))
        free = list(untouched(found, taken))
        spans += [(kind.name, *span) for span in free]
        taken = sorted(taken + free)
    return sorted(spans, key=lambda span: (span[1], order.index(span[0])))


def untouched(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans that share no character with any of ``taken``. Both are sorted by start."""
    k, reach = 0, 0
    for start, end in spans:
        while k < len(taken) and taken[k][0] < end:
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= start:
            yield start, end


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id`` and its ``spans`` of kind, start and end. Other columns play no part."""

    def scan(doc_id: int | None, text: str | None) -> tuple:
        return doc_id, [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text)]

    return map_rows(docs.select("doc_id", "text"), scan, f"doc_id bigint, spans {SPANS}")


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s.kind.isin(*kinds))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the number of secrets of each known form, a digest of their places, and all spans as text."""
    found = scan_secrets(spark.read.parquet(table_path(tables, "documents")))
    names = [name for name, *_ in FORMS]
    counts = [F.size(of_kinds(name)).cast("bigint").alias(f"n_{name}") for name in names]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*names)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
