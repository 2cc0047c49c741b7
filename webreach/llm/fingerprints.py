"""Document fingerprints: Merkle trees over paragraphs and sections.

A paragraph is a line of the text, and a section is eight paragraphs in a row.
Each paragraph is hashed, a section's hash is taken over its paragraphs' hashes,
and the root over the sections' hashes and the text's length. Two texts are equal
if their roots are. Otherwise the branches that differ show where they were
edited. Below the paragraphs, the tree keeps a short hash for every phrase of at
most four words, so that a small edit in a long paragraph stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webreach.operators.sequence import SLICE, range_slices
from webreach.session import table_path

SECTION = 8
PHRASE = r"(?:[^ \n]+ ?){1,4}"


def paragraph_hashes(text: Column) -> Column:
    """The leaves that a text's root is built on."""
    return F.transform(F.split(text, "\n"), lambda paragraph: F.sha2(paragraph, 256))


def root_hash(text: Column, paragraphs: Column) -> Column:
    """The root over the sections of a text's paragraph hashes, in hexadecimal digits."""
    starts = F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION))
    sections = F.transform(starts, lambda start: F.sha2(F.array_join(F.slice(paragraphs, start, F.lit(SECTION)), ""), 256))
    return F.sha2(F.concat(F.length(text).cast("string"), F.lit(":"), F.array_join(sections, "")), 256)


def phrase_hashes(text: Column) -> Column:
    """The distinct phrases of a text, hashed."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), lambda p: F.hash(F.rtrim(p))))


def likeness(root: Column, phrases: Column, other_root: Column, other_phrases: Column) -> Column:
    """Share of the two trees' phrases that both have: 1 for equal roots, 0 without a common phrase."""
    common = 2 * F.size(F.array_intersect(phrases, other_phrases)) / F.greatest(F.size(phrases) + F.size(other_phrases), F.lit(1))
    return F.when(root == other_root, 1.0).otherwise(common.cast("double"))


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add each text's tree: ``paragraphs``, ``fingerprint`` (the root) and ``phrases``. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    with_leaves = docs.withColumn("text", text).withColumn("paragraphs", paragraph_hashes(F.col("text")))
    return with_leaves.withColumns(
        {"fingerprint": root_hash(F.col("text"), F.col("paragraphs")), "phrases": phrase_hashes(F.col("text"))}
    )


def successors(docs: DataFrame) -> DataFrame:
    """Pairs ``doc_id, next_id, need``: the next document by id, after the last the first, and a quarter of the length.

    The ids are cut into range slices. Each slice finds its own successors, and
    its last id takes the first id of the following slice.
    """
    ids = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("n_chars"))
    cut = range_slices(ids, [F.asc("doc_id")])
    edges = cut.groupBy(SLICE).agg(F.min("doc_id").alias("first_id"))
    following = edges.select(F.col(SLICE).alias("slice"), F.lead("first_id").over(Window.orderBy("first_id")).alias("following"))
    first = edges.agg(F.min("first_id").alias("wrapped"))
    own = F.lead("doc_id").over(Window.partitionBy(SLICE).orderBy("doc_id"))
    return (
        cut.withColumn("own", own)
        .join(following, F.col(SLICE) == F.col("slice"))
        .join(first)
        .select("doc_id", F.coalesce("own", "following", "wrapped").alias("next_id"), F.floor(F.col("n_chars") / 4).cast("int").alias("need"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited text and with the next document.

    The edited text is the text with its last quarter replaced by as many code
    points from the start of the next document by ``doc_id`` (after the last, the
    first). ``first_change`` is the number of the first paragraph whose branch
    differs, null if the roots are equal. Ids must be unique and not null; rows
    with a null id have no place in the order and are left out.
    """
    texts = docs.select("doc_id", "text")
    links = successors(docs).select(F.col("doc_id").alias("id"), "next_id", "need")
    following = fingerprint(texts.join(links, F.col("doc_id") == F.col("next_id")))
    heads = following.select(
        "id",
        "need",
        F.expr("substring(text, 1, need)").alias("head"),
        F.col("fingerprint").alias("next_fingerprint"),
        F.col("phrases").alias("next_phrases"),
    )
    trees = fingerprint(texts.join(heads, F.col("doc_id") == F.col("id")))
    both = trees.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        *[F.col(c).alias(f"old_{c}") for c in ("paragraphs", "fingerprint", "phrases")],
        "next_fingerprint",
        "next_phrases",
        F.concat(F.expr("substring(text, 1, length(text) - need)"), "head").alias("text"),
    )
    edited = fingerprint(both)
    pairs = F.arrays_zip(F.col("old_paragraphs").alias("a"), F.col("paragraphs").alias("b"))
    changed = F.array_position(F.transform(pairs, lambda p: p["a"].eqNullSafe(p["b"])), False)
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("text", 256).alias("edited_sha256"),
        F.col("old_fingerprint").alias("fingerprint"),
        F.col("fingerprint").alias("edited_fingerprint"),
        likeness(F.col("old_fingerprint"), F.col("old_phrases"), F.col("fingerprint"), F.col("phrases")).alias("near_edited"),
        likeness(F.col("old_fingerprint"), F.col("old_phrases"), F.col("next_fingerprint"), F.col("next_phrases")).alias("near_next"),
        F.nullif(changed, F.lit(0)).alias("first_change"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(spark.read.parquet(table_path(tables, "documents")))
