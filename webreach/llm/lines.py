"""Line dedup: lines that stand earlier in the corpus, also with small changes, are removed.

Every line within a few word edits of an earlier line counts as its repeat, in
the same document or another one. Lines that near copies of whole documents
share can be left to a later step that drops such copies.

The edit join cuts each distinct line into one segment more than the edits
allowed, so at least one segment survives in any line near it. Segments are
indexed with the line's length and their number. A line probes the index for each
length it could match, at the few places to which the edits can have moved a
segment, and a banded bit-parallel edit distance verifies what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webreach.llm.texts import hash_words, mix, words
from webreach.session import table_path
from webreach.sources.tables import keep_table

#: Most word edits between a line and an earlier line, and words that the earlier line must have for each.
EDITS, WORDS_PER_EDIT = 2, 10
#: Most bits of the filter that spares most lines the join. A full filter costs time, not results.
FILTER_BITS = 1 << 26
#: Bits that a filter has at least for each one set, unless it has the most bits already.
SPARSE = 128
#: Words of 32 bits of the filter that travel together.
PAGE_WORDS = 1 << 14
#: What may stand around a line's text.
BLANKS = " \t\r\v\f"

_BASE = 0x9E3779B97F4A7C15
_UNDO = np.uint64(pow(_BASE, -1, 1 << 64))


def trimmed(line: Column) -> Column:
    """The line without the blanks around it. Only lines that have some are trimmed, as that walks over every character."""
    ends = [end for blank in BLANKS for end in (line.startswith(blank), line.endswith(blank))]
    return F.when(reduce(Column.__or__, ends), F.trim(line, F.lit(BLANKS))).otherwise(line)


def line_key(line: Column) -> Column:
    """Identity of a line's text without the blanks around it."""
    return F.xxhash64(trimmed(line), F.length(trimmed(line)))


def within_edits(a: list, b: list, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Bit k of ``reach[e]`` tells that e edits lead to the diagonal k - limit of the band.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    full = (1 << (2 * limit + 1)) - 1
    reach = [((1 << (e + 1)) - 1) << limit & full for e in range(limit + 1)]
    for i, word in enumerate(a):
        same = sum(1 << k for k in range(2 * limit + 1) if 0 <= i + k - limit < len(b) and b[i + k - limit] == word)
        before, reach = reach, [reach[0] & same]
        for e in range(1, limit + 1):
            reach.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & full)
        if not reach[limit]:
            return False
    return bool(reach[limit] >> (len(b) - len(a) + limit) & 1)


def edits_allowed(length: np.ndarray) -> np.ndarray:
    """Word edits allowed around an earlier line of so many words."""
    return np.minimum(length // WORDS_PER_EDIT, EDITS)


class LineHashes:
    """Hashes of the words of many lines, and their prefix sums, which give the hash of any segment at once."""

    def __init__(self, lines: list[list[bytes]]) -> None:
        self.size = np.array([len(line) for line in lines], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.words = hashed = hash_words([word for line in lines for word in line])
        power = np.full(len(hashed) + 1, _BASE, dtype=np.uint64)
        undo = np.full(len(hashed) + 1, _UNDO, dtype=np.uint64)
        power[:1] = undo[:1] = 1
        self.undo = np.multiply.accumulate(undo)
        self.sums = np.r_[np.uint64(0), np.cumsum(hashed * np.multiply.accumulate(power)[:-1])].astype(np.uint64)

    def segment(self, line: np.ndarray, start: np.ndarray, size: np.ndarray, length: np.ndarray, number: int) -> np.ndarray:
        """Index keys of segments: their words, with the length and segment number of the indexed line."""
        at = self.first[line] + start
        return mix((self.sums[at + size] - self.sums[at]) * self.undo[at] + (length * 4 + number).astype(np.uint64))


def segment_keys(hashes: LineHashes, probes: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line numbers and segment keys, and which keys index the line itself; by the others it probes for other lines.

    Without ``probes`` only the keys that index lines are computed.
    """
    found_lines, found_keys, found_own = [], [], []
    for longer in range(-EDITS, EDITS + 1) if probes else (0,):
        length = hashes.size - longer
        limit = edits_allowed(length)
        for number in range(EDITS + 1):
            for shift in range(-number, number + 1) if probes else (0,):
                # Edits before the segment move it, and the edits left must make up the rest of the difference.
                fits = (limit > 0) & (number <= limit) & (abs(longer) <= limit) & (abs(longer - shift) <= limit - number)
                line = np.flatnonzero(fits)
                start = number * length[line] // (limit[line] + 1)
                size = (number + 1) * length[line] // (limit[line] + 1) - start
                inside = (start + shift >= 0) & (start + shift + size <= hashes.size[line])
                line, start, size = line[inside], start[inside] + shift, size[inside]
                found_lines.append(line)
                found_keys.append(hashes.segment(line, start, size, length[line], number))
                found_own.append(np.full(len(line), longer == 0 and shift == 0))
    return np.concatenate(found_lines), np.concatenate(found_keys).view(np.int64), np.concatenate(found_own)


def word_marks(hashes: LineHashes) -> np.ndarray:
    """A 64-bit mark of each line, in which an edit of one word changes two bits at most: whether words of each of 64 classes are odd in number."""
    bits = np.uint64(1) << (hashes.words >> np.uint64(58))
    sums = np.r_[np.uint64(0), np.bitwise_xor.accumulate(bits)].astype(np.uint64)
    return (sums[hashes.first + hashes.size] ^ sums[hashes.first]).view(np.int64)


def split_lines(docs: DataFrame) -> DataFrame:
    """Every line with words, as ``doc_id, line_no, line``."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(trimmed(F.col("line")) != "")


def keyed_lines(docs: DataFrame) -> DataFrame:
    return split_lines(docs).select(line_key(F.col("line")).alias("key"), "doc_id", "line_no", "line")


def distinct_lines(docs: DataFrame) -> DataFrame:
    """``key`` and ``first`` place of every line."""
    return split_lines(docs).groupBy(line_key(F.col("line")).alias("key")).agg(F.min(F.struct("doc_id", "line_no")).alias("first"))


def batched_lines(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, LineHashes]]:
    """Batches with the hashes of their lines, each line once at its first place."""
    for batch in batches:
        batch = batch.sort_values(["doc_id", "line_no"]).drop_duplicates("key")
        for start in range(0, len(batch), 2048):
            part = batch.iloc[start : start + 2048]
            yield part, LineHashes([words(line) for line in part["line"]])


def folded(table: np.ndarray) -> np.ndarray:
    """The filter with as few classes as keep it sparse. Every machine gets a copy, so few values should not take much room."""
    while len(table) > 1:
        half = table[: len(table) // 2] | table[len(table) // 2 :]
        if int(np.bitwise_count(half).sum(dtype=np.int64)) * SPARSE > 32 * len(half):
            break
        table = half
    return table


def bit_filter(values: DataFrame) -> np.ndarray:
    """A bit for each class of 64-bit numbers, set if ``values`` has a ``value`` of the class. There are ``FILTER_BITS`` classes at most."""
    bits = values.select(F.pmod("value", F.lit(FILTER_BITS)).alias("bit"))
    filled = bits.groupBy(F.expr("bit div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits"))

    def pack(page: pd.DataFrame) -> pd.DataFrame:
        """One page of the filter as bytes, so that the driver gets no more than the filter's size."""
        at = page["word"].to_numpy(dtype=np.int64)
        table = np.zeros(PAGE_WORDS, dtype=np.uint32)
        table[at % PAGE_WORDS] = page["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
        return pd.DataFrame({"page": at[:1] // PAGE_WORDS, "data": [table.tobytes()]})

    table = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    for row in filled.groupBy(F.expr(f"word div {PAGE_WORDS}")).applyInPandas(pack, "page bigint, data binary").collect():
        table[row.page * PAGE_WORDS :][:PAGE_WORDS] = np.frombuffer(row.data, dtype=np.uint32)
    return folded(table)


def passes(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are of a class that the filter has."""
    bit = np.mod(values, 32 * len(table))
    return (table[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1


def may_be_among(value: Column, known: DataFrame) -> Column:
    """Whether a 64-bit number may be a ``value`` of ``known``: true for all of them and few others, so that the rest needs no shuffle."""
    table = known.sparkSession.sparkContext.broadcast(bit_filter(known))

    @F.pandas_udf("boolean")
    def listed(found: pd.Series) -> pd.Series:
        return pd.Series(passes(found.to_numpy(dtype=np.int64), table.value))

    return listed(value)


def shared_segments(lines: DataFrame) -> DataFrame:
    """Lines by segments that more than one distinct line has or probes for.

    Each row has the line's ``key``, first ``place`` and ``mark``, whether the
    segment indexes the line (``own``), and the earliest line that it indexes as ``hub``.
    """

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, hashes in batched_lines(batches):
            yield pd.DataFrame({"value": segment_keys(hashes, probes=False)[1]})

    spark = lines.sparkSession
    known = spark.sparkContext.broadcast(bit_filter(lines.mapInPandas(indexed, "value bigint")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, hashes in batched_lines(batches):
            at, keys, own = segment_keys(hashes)
            hit = own | passes(keys, known.value)
            found = part[["key", "doc_id", "line_no"]].assign(mark=word_marks(hashes))
            yield found.iloc[at[hit]].assign(segment=keys[hit], own=own[hit])

    rows = lines.mapInPandas(run, "segment bigint, key bigint, doc_id bigint, line_no int, mark bigint, own boolean")
    place = F.struct("doc_id", "line_no")
    group = Window.partitionBy("segment")
    hub = F.min(F.when(F.col("own"), F.struct(place.alias("place"), "key", "mark"))).over(group)
    several = F.min("key").over(group) != F.max("key").over(group)
    found = rows.withColumn("hub", hub).withColumn("several", several).where("hub IS NOT NULL AND several")
    return found.groupBy("segment", "key").agg(
        F.min(place).alias("place"), F.first("mark").alias("mark"), F.bool_or("own").alias("own"), F.first("hub").alias("hub")
    )


def lines_of(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and ``line`` of the lines that ``keys`` names. A filter spares most other lines the join."""
    found = lines.select("key", "line").where(may_be_among(F.col("key"), keys.select(F.col("key").alias("value"))))
    return found.join(keys.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min("line").alias("line"))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``earlier, key, place`` whose lines are within the allowed edits. ``place`` is the earlier line's."""
    both = pairs.join(texts, "key").withColumnRenamed("line", "later_line")
    both = both.join(texts.select(F.col("key").alias("earlier"), "line"), "earlier")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for earlier, later in zip(batch["line"], batch["later_line"]):
                known = words(earlier)
                near.append(within_edits(words(later), known, int(edits_allowed(np.int64(len(known))))))
            yield batch.loc[near, ["key", "doc_id", "line_no"]]

    near = both.select("key", "place.*", "line", "later_line").mapInPandas(run, "key bigint, doc_id bigint, line_no int")
    return near.select("key", F.struct("doc_id", "line_no").alias("first"))


def near_lines(docs: DataFrame) -> DataFrame:
    """Lines within the allowed edits of an earlier line: their ``key`` and the ``first`` place of such a line.

    Every line is compared with the earliest line of each segment group first.
    That settles lines of one template, however many there are. Only where an
    earlier line near it could still stand in a group, a line is compared with the
    group's others. Marks of near lines differ in a few bits, so one of as many
    parts and one more is equal, which splits large groups.
    """
    lines = keyed_lines(docs)
    shared = keep_table(shared_segments(lines), "line_dedup")
    texts = keep_table(lines_of(lines, shared), "line_dedup")

    alike = F.bit_count(F.col("mark").bitwiseXOR(F.col("hub.mark"))) <= 2 * EDITS
    to_hubs = shared.where((F.col("hub.place") < F.col("place")) & alike)
    first = keep_table(verified(to_hubs.select(F.col("hub.key").alias("earlier"), "key", "hub.place").distinct(), texts), "line_dedup")

    best = first.groupBy("key").agg(F.min("first").alias("best"))
    part = -(-64 // (2 * EDITS + 1))
    parts = F.explode(F.array(*[F.struct(F.lit(k).alias("part"), F.expr(f"shiftrightunsigned(mark, {k * part}) & {(1 << part) - 1}").alias("bits")) for k in range(2 * EDITS + 1)]))
    open_ = shared.join(best, "key", "left").withColumn("limit", F.coalesce("best", "place")).where(F.col("hub.place") < F.col("limit"))
    later = open_.select("segment", "key", "mark", "limit", parts.alias("at")).select("segment", "key", "mark", "limit", "at.*")
    others = shared.where(F.col("own") & (F.col("hub.key") != F.col("key")))
    others = others.select("segment", F.col("key").alias("earlier"), "place", F.col("mark").alias("other_mark"), parts.alias("at"))
    others = others.select("segment", "earlier", "place", "other_mark", "at.*")
    found = later.join(others, ["segment", "part", "bits"]).where((F.col("place") < F.col("limit")) & (F.col("key") != F.col("earlier")))
    found = found.where(F.bit_count(F.col("mark").bitwiseXOR(F.col("other_mark"))) <= 2 * EDITS)
    return first.unionAll(verified(found.select("earlier", "key", "place").distinct(), texts))


def repeated_lines(docs: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """For each document with repeated lines, ``doc_id`` and their numbers from 0 as ``removed``.

    ``copies`` gives the ``doc_id, component_id`` of documents in groups of copies. A
    line that stands first in another document of the same group is then no repeat.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    earliest = distinct_lines(known).unionAll(near_lines(known)).groupBy("key").agg(F.min("first").alias("first"))
    places = split_lines(known).select("doc_id", "line_no", line_key(F.col("line")).alias("key"))
    later = places.join(earliest, "key").where(F.struct("doc_id", "line_no") > F.col("first")).select("doc_id", "line_no", "first")
    if copies is not None:
        member, group = F.col("doc_id").alias("member"), F.min("component_id").alias("component")
        groups = keep_table(copies.where("doc_id IS NOT NULL").groupBy(member).agg(group), "line_dedup")
        own = later.join(groups, F.col("doc_id") == F.col("member"), "left").select("doc_id", "line_no", "first", F.col("component").alias("own"))
        both = own.join(groups, F.col("first.doc_id") == F.col("member"), "left")
        later = both.where("own IS NULL OR component IS NULL OR own != component OR doc_id = first.doc_id")
    return later.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))


def remove_repeated_lines(docs: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """The documents, with all their columns, without lines that stand earlier in the corpus.

    Places are ordered by ``doc_id`` and then by line. A document that loses all
    its lines with words is dropped, as nothing of its own is left. Null and empty texts, and
    rows with a null id, stay as they are. ``n_chars`` follows the text if there is one.
    ``copies`` is as for ``repeated_lines``.
    """
    removed = repeated_lines(docs, copies).select(F.col("doc_id").alias("_of"), F.col("removed").alias("_removed"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i))
    both = docs.join(removed, F.col("doc_id") == F.col("_of"), "left").withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    both = both.where(F.col("_removed").isNull() | (F.trim("text", F.lit(BLANKS + "\n")) != ""))
    if "n_chars" in docs.columns:
        both = both.withColumn("n_chars", F.when(F.col("_removed").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return both.select(*docs.columns)


def line_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document has, how many of them are repeats, and a digest of the lines kept."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    removed = repeated_lines(docs).withColumnRenamed("doc_id", "of")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.filter(lines, lambda line, i: ~F.array_contains(gone, i))
    return docs.join(removed, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id",
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(gone).cast("bigint").alias("n_removed"),
        F.sha2(F.array_join(kept, "\n"), 256).alias("kept_sha256"),
    )
