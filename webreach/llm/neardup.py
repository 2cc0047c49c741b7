"""MinHash near-dedup: one-permutation sketches, banded buckets and star-shaped candidate links.

A document's set holds its distinct five-word shingles. One hash per shingle
fills all bins of its sketch at once: the hash picks the bin, and the smallest
hash of each bin stays. Empty bins borrow from bins drawn by a hash that depends
on the bin alone, so equal sets keep equal sketches. Runs of bins form bands, and
documents that agree in a band share a bucket.

A bucket of n documents gives links to a few hubs, not n * n pairs. Sketches
rule out hopeless links, and the full sets confirm the rest. Two rounds are
made: the first links each bucket to its smallest id. The second takes only buckets whose
documents are still in different components, and links those outside the
bucket's first component to further hubs.

Documents of large buckets that are split even then, such as pages on one
template, are compared exactly. Two sets can only be alike enough if they share
one of their rarest shingles, so a join on those finds every pair left, and what
all the pages have in common brings none together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webreach.llm.lines import may_be_among
from webreach.llm.texts import hash_windows, hash_words, map_rows, mix, words
from webreach.session import shared_dir, table_path
from webreach.sources.tables import keep_table

SHINGLE = 5
BANDS, ROWS = 40, 5
BINS = BANDS * ROWS
#: Documents of a bucket that the others are linked to in the second round.
HUBS = 8
#: Least share of equal bins for a link to be checked on the full sets. At a similarity of 0.75, four standard deviations lie above it.
HOPEFUL = 0.62
#: Classes of shingles whose documents are counted together to tell rare shingles. Crowded classes cost time, not results.
CLASSES = 1 << 22


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, and one without words has none."""
    hashed = hash_words(words(text, lower=True))
    if not len(hashed):
        return hashed.astype(np.uint64)
    return np.unique(hash_windows(hashed, min(SHINGLE, len(hashed))))


def sketch(found: np.ndarray) -> np.ndarray:
    """One-permutation sketch of a non-empty set, with empty bins filled from bins drawn at random until one holds a value."""
    bins = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(bins, (found % np.uint64(BINS)).astype(np.int64), mix(found))
    full = np.bincount((found % np.uint64(BINS)).astype(np.int64), minlength=BINS) > 0
    out, empty, attempt = bins.copy(), np.flatnonzero(~full), 1
    while len(empty):
        drawn = (mix(empty.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(BINS)).astype(np.int64)
        hit = full[drawn]
        out[empty[hit]] = bins[drawn[hit]]
        empty, attempt = empty[~hit], attempt + 1
    return out


def profile(doc_id: int, text: str | None) -> tuple:
    """A document's set size, a key that equal sets share, its band keys, and a byte of each bin."""
    found = shingles(text)
    if not len(found):
        return doc_id, 0, None, None, None
    with np.errstate(over="ignore"):
        same = f"{len(found)}.{int(found.sum()):x}.{int(mix(found).sum()):x}"
        bins = sketch(found)
        bands = hash_windows(bins, ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)
    return doc_id, len(found), same, bands.view(np.int64), (bins & np.uint64(0xFF)).astype(np.uint8).tobytes()


def may_be_in(ids: DataFrame) -> Column:
    """Whether ``doc_id`` may be one of ``ids``: true for all of them and few others, so that the rest needs no shuffle."""
    return may_be_among(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), ids.toDF("value"))


def confirm(docs: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The links ``a, b`` whose full shingle sets are at least ``percent`` alike. Only texts that have links are shuffled."""
    links = keep_table(links, "near_copy_links")
    linked = may_be_in(links.select(F.explode(F.array("a", "b"))))
    texts = docs.select("doc_id", "text").where(linked).select(F.col("doc_id").alias("of"), "text")
    pairs = links.join(texts, F.col("a") == F.col("of")).select("a", "b", F.col("text").alias("text_a"))
    pairs = pairs.join(texts, F.col("b") == F.col("of")).select("a", "b", "text_a", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hub, found, kept = None, None, []
            for text_a, text_b in zip(batch["text_a"], batch["text"]):
                if text_a is not hub and text_a != hub:
                    hub, found = text_a, shingles(text_a)
                other = shingles(text_b)
                common = len(np.intersect1d(found, other, assume_unique=True))
                kept.append(100 * common >= percent * (len(found) + len(other) - common))
            yield batch.loc[kept, ["a", "b"]]

    return pairs.mapInPandas(run, "a bigint, b bigint")


def settled(edges: DataFrame) -> bool:
    """Whether every id has one root, and no root is linked further."""
    ends = edges.select(F.explode(F.array(F.struct("id", F.lit(1).alias("n")), F.struct(F.col("root").alias("id"), F.lit(0).alias("n")))).alias("e"))
    ids = ends.groupBy("e.id").agg(F.sum("e.n").alias("roots"), F.min("e.n").alias("is_id"))
    return not ids.where("roots > 1 OR (roots = 1 AND is_id = 0)").head(1)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as ``id, root``.

    In each round every id hands the smallest neighbour it knows to all its
    neighbours, and links to larger ids are replaced by links to that one. Links
    get fewer and shorter until each id is linked to its root alone.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id > root").distinct().checkpoint()
    while not settled(edges):
        # Large star: every neighbour above an id is linked to the id's smallest neighbour.
        both = edges.unionAll(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("low")).select(F.col("id").alias("at"), F.least("id", "low").alias("low"))
        large = both.where("root > id").join(least, F.col("id") == F.col("at")).select(F.col("root").alias("id"), F.col("low").alias("root"))
        # Small star: every neighbour below an id, and the id itself, are linked to its smallest neighbour.
        low = large.groupBy("id").agg(F.min("root").alias("low")).select(F.col("id").alias("at"), "low")
        joined = large.join(low, F.col("id") == F.col("at"))
        small = joined.select(F.explode(F.array(F.struct("id", F.col("low").alias("root")), F.struct(F.col("root").alias("id"), F.col("low").alias("root")))).alias("e"))
        edges = small.select("e.id", "e.root").where("id > root").distinct().checkpoint()
    return edges


def hopeful(links: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links whose set sizes allow the similarity, and whose sketches agree in enough bins."""
    of = sketches.select(F.col("doc_id").alias("of"), "n_shingles", "bins")
    left = links.join(of, F.col("a") == F.col("of")).select("a", "b", F.col("n_shingles").alias("n"), F.col("bins").alias("bins_a"))
    both = left.join(of, F.col("b") == F.col("of")).where(F.least("n", "n_shingles") * 100 >= F.greatest("n", "n_shingles") * percent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), dtype=np.uint8).reshape(-1, BINS) for c in ("bins_a", "bins"))
                yield batch.loc[(a == b).mean(axis=1) >= HOPEFUL * percent / 75, ["a", "b"]]

    return both.select("a", "b", "bins_a", "bins").mapInPandas(run, "a bigint, b bigint")


def class_ranks(texts: DataFrame) -> np.ndarray:
    """How often shingles of each class stand in the texts, as a byte that grows by 8 when the number doubles."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = np.concatenate([shingles(text) for text in batch["text"]]) % np.uint64(CLASSES)
                of, n = np.unique(found.astype(np.int64), return_counts=True)
                yield pd.DataFrame({"of": of, "n": n})

    counted = texts.select("text").mapInPandas(run, "of bigint, n bigint").groupBy("of").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    ranks = np.zeros(CLASSES, dtype=np.uint8)
    ranks[counted["of"].to_numpy(dtype=np.int64)] = np.minimum(np.round(8 * np.log2(counted["n"].to_numpy(dtype=np.float64))), 255)
    return ranks


def rare_pairs(texts: DataFrame, percent: int) -> DataFrame:
    """Every pair ``a, b`` of ``doc_id, root, text`` with different roots that can be ``percent`` alike.

    All sets are sorted in one order, rare shingles first. If two sets are alike
    enough, the first shingle they share stands so early in both that the rest
    can hold the overlap needed. The smaller set needs fewer of its shingles for this.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(class_ranks(texts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, root, text in zip(batch["doc_id"], batch["root"], batch["text"]):
                found = shingles(text)
                n = len(found)
                early = found[np.lexsort((found, ranks.value[(found % np.uint64(CLASSES)).astype(np.int64)]))][: n + 1 + -percent * n // 100]
                place = np.arange(len(early))
                smaller = place < n + 1 + -2 * percent * n // (100 + percent)
                yield pd.DataFrame({"shingle": early.view(np.int64), "doc_id": doc_id, "root": root, "n": n, "rest": n - place, "smaller": smaller})

    early = texts.select("doc_id", "root", "text").mapInPandas(run, "shingle bigint, doc_id bigint, root bigint, n bigint, rest bigint, smaller boolean").checkpoint()
    a, b = early.where("smaller").alias("a"), early.alias("b")
    fits = F.expr(
        f"a.shingle = b.shingle AND a.root != b.root AND (a.n < b.n OR a.n = b.n AND a.doc_id < b.doc_id) AND 100 * a.n >= {percent} * b.n"
        f" AND {100 + percent} * least(a.rest, b.rest) >= {percent} * (a.n + b.n)"
    )
    return a.join(b, fits).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def group_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Each document's ``doc_id, n_shingles`` and ``component_id``, the smallest id that links reach.

    Documents are linked if their shingle sets are at least ``percent`` alike. A
    document without words is linked with nothing, and so is one without an id.
    Equal sets count as one until the end, so copies add no links.
    """
    shared_dir(docs.sparkSession)
    schema = "doc_id bigint, n_shingles bigint, same string, bands array<bigint>, bins binary"
    profiles = map_rows(docs.select("doc_id", "text"), profile, schema).checkpoint()
    known = profiles.where("doc_id IS NOT NULL AND same IS NOT NULL")
    first = known.groupBy("same").agg(F.min("doc_id").alias("first_id"))
    members = known.select("doc_id", "same").join(first, "same").select("doc_id", "first_id").distinct().checkpoint()
    firsts = members.where("doc_id = first_id").select("first_id")
    sketches = known.join(firsts, F.col("doc_id") == F.col("first_id")).dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "bands", "bins").checkpoint()

    placed = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = placed.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("bucket", "hub")
    shared = placed.join(hubs, "bucket").select("bucket", "doc_id", "hub").checkpoint()
    stars = shared.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    sure = confirm(docs, hopeful(stars, sketches, percent), percent)
    roots = components(sure).select(F.col("id").alias("of"), "root")
    rooted_links = roots.select(F.col("root").alias("a"), F.col("of").alias("b"))

    rooted = shared.join(roots, F.col("doc_id") == F.col("of"), "left").select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    split = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket", "low")
    open_ = rooted.join(split, "bucket").checkpoint()
    drawn = open_.withColumn("turn", F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("bucket", "doc_id")))).where(F.col("turn") <= HUBS)
    further = drawn.select("bucket", F.col("doc_id").alias("hub"), F.col("root").alias("hub_root"))
    outside = open_.where("root != low").select("bucket", "doc_id", "root")
    more = outside.join(further, "bucket").where("root != hub_root").select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b")).distinct()
    late = confirm(docs, hopeful(more, sketches, percent), percent)
    final = components(rooted_links.unionAll(late)).select(F.col("id").alias("of"), "root")

    # Smaller buckets have had all their documents as hubs.
    regrouped = open_.select("bucket", "doc_id").join(final, F.col("doc_id") == F.col("of"), "left").select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    large = regrouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where(F.col("n") > HUBS).where("low < high")
    left = regrouped.join(large.select("bucket"), "bucket").select(F.col("doc_id").alias("of"), "root").distinct().checkpoint()
    if left.head(1):
        texts = docs.select("doc_id", "text").where(may_be_in(left.select("of")))
        texts = texts.join(left, F.col("doc_id") == F.col("of")).select("doc_id", "root", "text").checkpoint()
        last = confirm(texts, rare_pairs(texts, percent), percent)
        final = components(final.select(F.col("root").alias("a"), F.col("of").alias("b")).unionAll(last)).select(F.col("id").alias("of"), "root")

    rooted = members.join(final, F.col("first_id") == F.col("of"), "left").select(F.col("doc_id").alias("member"), F.coalesce("root", "first_id").alias("component"))
    return profiles.join(rooted, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def likely_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Documents in groups of likely copies, as ``doc_id, component_id``, told from their sketches alone.

    Texts are read once and never shuffled. The groups suit steps that treat copies
    with care; ``group_near_copies`` confirms every link.
    """
    schema = "doc_id bigint, n_shingles bigint, same string, bands array<bigint>, bins binary"
    profiles = keep_table(map_rows(docs.select("doc_id", "text"), profile, schema).where("doc_id IS NOT NULL AND same IS NOT NULL"), "likely_copies")
    equal = profiles.select("doc_id", "same").join(profiles.groupBy("same").agg(F.min("doc_id").alias("a")), "same").select("a", F.col("doc_id").alias("b"))
    equal = keep_table(equal.distinct(), "likely_copies")
    placed = profiles.select("doc_id", F.explode("bands").alias("bucket")).join(equal.where("a = b").select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
    hubs = placed.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("bucket", "a")
    stars = placed.withColumnRenamed("doc_id", "b").join(hubs, "bucket").where("a != b").select("a", "b").distinct()
    alike = hopeful(stars, profiles.dropDuplicates(["doc_id"]), percent)
    linked = components(equal.unionAll(alike))
    return linked.unionAll(linked.select("root", "root")).distinct().toDF("doc_id", "component_id")


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """The component of every document; the one with the smallest id is kept."""
    grouped = group_near_copies(spark.read.parquet(table_path(tables, "documents")))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents, with all their columns, without those that a smaller id of their component stands for.

    A filter over the ids to drop passes most other documents on as they are, so only
    the rest is shuffled to be compared with these ids.
    """
    gone = group_near_copies(docs, percent).where("doc_id != component_id").select(F.col("doc_id").alias("value"))
    gone = keep_table(gone, "near_copies")
    listed = may_be_in(gone)
    compared = docs.where(listed).join(gone, F.col("doc_id") == F.col("value"), "left_anti")
    return docs.where(~listed).unionAll(compared)
