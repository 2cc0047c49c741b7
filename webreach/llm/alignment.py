"""Aligns the tokens of two tokenizers, and counts which tokens stand for each other.

Both token sequences of a document spell the same bytes. Where tokens of both end
at one byte, a group ends; tokens whose byte ranges overlap are linked.

Documents are worked on in blocks of bounded size, as Arrow columns. Token lists
are flattened and keep their parent index. Running sums of the token lengths,
restarted with each document, give the ends. An Acero hash join on (document, end)
finds the shared ends, and each stretch between neighbouring ends is one link.
``Table.group_by`` counts the links of a block, and Spark merges these partial
counts. They then go back to the blocks that hold the pair, so a pair that every
document holds is looked up once per block.

A null or empty text has no tokens, nor has one that a tokenizer does not give
back byte for byte. Such documents have zeros and an empty string. Very long texts
are a block of their own. Repeated rows each count. Other columns play no part.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from webreach.llm.tokens import byte_symbols
from webreach.session import job_dir, table_path

#: The split pattern that byte-level vocabularies of this kind imply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes of a block. Only a longer document makes a larger block.
BLOCK_BYTES = 1_000_000
#: A pair of token ids as one number: first id * PAIR + second id.
PAIR = 1 << 31

BLOCKS = (
    "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "codes array<int>, times array<int>, pairs array<bigint>, docs array<int>"
)
#: The Arrow form of ``BLOCKS``.
_ARROW = {"bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}
SCHEMA = pa.schema([(part.split(" ")[0], _ARROW[part.split(" ")[1]]) for part in BLOCKS.split(", ")])
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class ByteLevel:
    """A byte-level vocabulary (.json), whose texts get a space in front."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte = {symbol: value for value, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, entry)): number for entry, number in vocabulary.items()}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.entries = entry_column({number: entry for entry, number in ranks.items()})
        self.decimals = pa.array(map(str, range(len(self.entries))), pa.large_string())

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(" " + text, disallowed_special=())
        except ValueError:  # its pattern matcher gives up on very long runs of white space
            return np.array(self.plain.encode(" " + text, add_special_tokens=False).ids, dtype=np.uint32)


class Pieces:
    """A vocabulary of pieces (.model), which puts a space in front by itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {k: self.model.id_to_piece(k) for k in range(self.model.get_piece_size())}
        self.entries = entry_column(
            {k: bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode() for k, piece in pieces.items()}
        )
        self.decimals = pa.array(map(str, range(len(self.entries))), pa.large_string())

    def encode(self, text: str) -> np.ndarray:
        return self.model.encode_as_numpy(text)


def entry_column(entries: dict[int, bytes]) -> pa.Array:
    """The bytes of each token id, in order; an unused id has none."""
    return pa.array([entries.get(k, b"") for k in range(max(entries) + 1)], pa.large_binary())


@lru_cache(4)
def tokenizer(path: str) -> ByteLevel | Pieces:
    """The worker's tokenizer for a vocabulary file, kept between batches."""
    return ByteLevel(path) if path.endswith(".json") else Pieces(path)


def spelled(tokens: ByteLevel | Pieces, ids: Sequence[np.ndarray]) -> list[memoryview]:
    """The bytes that each document's tokens spell."""
    entries = tokens.entries.take(pa.array(np.concatenate(ids)))
    offsets = np.frombuffer(entries.buffers()[1], dtype=np.int64)
    data = memoryview(entries.buffers()[2]).cast("B")
    cuts = offsets[np.cumsum([0, *map(len, ids)])]
    return [data[start:end] for start, end in zip(cuts, cuts[1:])]


def token_ends(tokens: ByteLevel | Pieces, ids: Sequence[np.ndarray], side: str) -> pa.Table:
    """Every token with its document, the byte in the document at which it ends, and its id."""
    lists = pa.LargeListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)])), pa.array(np.concatenate(ids).astype(np.int64)))
    flat, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
    running = pc.cumulative_sum(pc.binary_length(tokens.entries).take(flat)).to_numpy()
    offsets = lists.offsets.to_numpy()
    before = np.concatenate([[0], running])[offsets[:-1]]
    return pa.table({"doc": doc, "end": running - before[doc.to_numpy()], side: flat})


def joined(parts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """Neighbouring texts joined to one text per list."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), parts), pa.scalar(separator, pa.large_string()))


def group_ids(tokens: ByteLevel | Pieces, ids: pa.ChunkedArray, bounds: np.ndarray) -> pa.Array:
    """One side's token ids in each group, as text. ``bounds`` are the groups' last rows, and rows without a token are null."""
    offsets = np.concatenate([[0], np.cumsum(ids.is_valid().to_numpy())[bounds]])
    return joined(tokens.decimals.take(ids.drop_null().combine_chunks()), offsets, ",")


def align_texts(texts: Sequence[str], first: ByteLevel | Pieces, second: ByteLevel | Pieces) -> tuple[list[tuple | None], np.ndarray, np.ndarray]:
    """Aligns both tokenizers' tokens of a few texts.

    For each text with tokens: tokens of both, groups, links, the groups' digest,
    and the codes and frequencies of its distinct linked pairs; None for others.
    A code is a place in the pairs that follow, which come with the number of
    texts that hold them.
    """
    a, b = [first.encode(t) for t in texts], [second.encode(t) for t in texts]
    plain = [b" " + t.encode("utf-8", "replace") for t in texts]
    same = [k for k, (t, x, y) in enumerate(zip(plain, spelled(first, a), spelled(second, b))) if t == x == y] if texts else []
    results: list[tuple | None] = [None] * len(texts)
    if not same:
        return results, np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = [a[k] for k in same], [b[k] for k in same]
    left, right = token_ends(first, a, "a"), token_ends(second, b, "b")
    ends = left.join(right, ["doc", "end"], join_type="full outer", use_threads=False)
    order = np.argsort(ends["doc"].to_numpy() * (1 + max(map(len, plain))) + ends["end"].to_numpy(), kind="stable")
    ends = ends.take(pa.array(order)).combine_chunks()
    docs = ends["doc"].to_numpy()
    # A token covers every stretch that ends before it does.
    pairs = pc.fill_null_backward(ends["a"]).to_numpy() * PAIR + pc.fill_null_backward(ends["b"]).to_numpy()
    links = pa.table({"doc": docs, "pair": pairs}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    counts = links.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
    distinct = counts["pair"].to_numpy()
    links = links.sort_by("doc")
    codes, times = np.searchsorted(distinct, links["pair"].to_numpy()), links["count_all"].to_numpy()

    bounds = np.flatnonzero(ends["a"].is_valid().to_numpy() & ends["b"].is_valid().to_numpy())
    groups = pc.binary_join_element_wise(group_ids(first, ends["a"], bounds), group_ids(second, ends["b"], bounds), pa.scalar("|", pa.large_string()))
    numbers = np.arange(len(same) + 1)
    group_cuts, code_cuts = np.searchsorted(docs[bounds], numbers), np.searchsorted(links["doc"].to_numpy(), numbers)
    lines = joined(groups, group_cuts, ";")
    n_links = np.diff(np.searchsorted(docs, numbers))
    for n, k in enumerate(same):
        own = slice(code_cuts[n], code_cuts[n + 1])
        digest = hashlib.sha256(lines[n].as_buffer()).hexdigest()
        results[k] = (len(a[n]), len(b[n]), int(group_cuts[n + 1] - group_cuts[n]), int(n_links[n]), digest, codes[own], times[own])
    return results, distinct, counts["count_all"].to_numpy()


def text_blocks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of a batch in runs of at most ``size`` bytes, or of one longer text."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0))
    start, held = 0, 0
    for k, length in enumerate(lengths):
        if held and held + length > size:
            yield batch["doc_id"][start:k].to_pylist(), batch["text"][start:k].to_pylist()
            start, held = k, 0
        held += length
    yield batch["doc_id"][start:].to_pylist(), batch["text"][start:].to_pylist()


def aligned_blocks(docs: DataFrame, first: str, second: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with its alignment and link codes, and one per block with the pairs that the codes stand for."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for ids, texts in text_blocks(batch, block_bytes):
                held = [k for k, text in enumerate(texts) if text]
                found, pairs, counts = align_texts([texts[k] for k in held], tokenizer(first), tokenizer(second))
                rows: list[tuple] = [(0, 0, 0, 0, "", [], [])] * len(ids)
                for k, row in zip(held, found):
                    rows[k] = row or rows[k]
                columns = [[block] * (len(ids) + 1), [*ids, None], *([*column, None] for column in zip(*rows))]
                columns += [[None] * len(ids) + [pairs], [None] * len(ids) + [counts]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)
                block += 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, BLOCKS)


def pair_counts(partial: DataFrame) -> DataFrame:
    """Documents that hold each pair, and whether no other pair of its first id has more. ``partial`` has counts per block."""
    totals = partial.groupBy("pair").agg(F.sum("docs").alias("docs"))
    # One window holds the pairs of one id, at most as many as the second vocabulary has entries.
    most = F.max("docs").over(Window.partitionBy(F.expr(f"pair div {PAIR}")))
    return totals.select("pair", "docs", (F.col("docs") == most).alias("best"))


def count_links(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """One block's documents with their links' counts summed. ``counts`` has the block's codes with their corpus-wide counts."""
    total, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
    code = counts["code"].to_numpy()
    total[code], best[code] = counts["total"].to_numpy(), counts["best"].to_numpy()
    lists = docs["codes"].combine_chunks()
    codes, times = lists.flatten().to_numpy(), docs["times"].combine_chunks().flatten().to_numpy()
    cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    sums = {}
    for name, values in (("n_best", best), ("count_sum", total)):
        running = np.concatenate([[0], np.cumsum(values[codes] * times)])
        sums[name] = pa.array(np.diff(running[cuts]), pa.int64())
    named = [part.split(" ")[0] for part in ALIGNED.split(", ")]
    return pa.table({name: sums[name] if name in sums else docs[name] for name in named})


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Each document's tokens in both vocabularies, groups and links, with the corpus-wide counts of its linked pairs.

    ``first`` and ``second`` are vocabulary files that every executor can open.
    ``n_best`` counts the links whose pair is the most frequent of its first id,
    and ``count_sum`` adds the pair's count over all links. The texts are encoded
    once: the blocks are kept in the shared folder for the second step.
    """
    spark = docs.sparkSession
    kept = job_dir(spark, "token_alignment", fresh=True)
    aligned_blocks(docs, first, second).write.option("compression", "zstd").parquet(kept)
    held = spark.read.parquet(kept).where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("code", "held"))
    partial = held.select("block", "code", F.col("held.pairs").alias("pair"), F.col("held.docs").alias("docs"))
    counts = partial.join(pair_counts(partial).withColumnRenamed("docs", "total"), "pair").select("block", "code", "total", F.col("best").cast("int").alias("best"))
    rows = spark.read.parquet(kept).where("pairs IS NULL").drop("pairs", "docs")
    return rows.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(count_links, ALIGNED)


def alignment_report(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Alignment of all documents between the byte-level and the piece vocabulary in a folder of vocabularies."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables, "documents"))
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
