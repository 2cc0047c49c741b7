"""Substring dedup: passages whose words already stood in an earlier place are removed.

Every window of 20 consecutive words gets a Rabin-Karp hash. Windows with an
equal hash are counted together, and all but the earliest of them are repeats.
Repeated windows of a document that touch or overlap merge into one removal
interval.

Most windows are unique, and sending all of them through a shuffle would cost
several times the input. Each document therefore first sends anchors: of the
fifteen six-word hashes in a window, the smallest. Two equal windows have the
same anchor, so only windows whose anchor occurs twice can repeat, and only
those are counted. No repeat is lost by this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webreach.llm.texts import hash_windows, hash_words, map_rows, words
from webreach.session import shared_dir, table_path

WINDOW = 20


def anchors(hashed: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the anchor of every window of ``window`` words. Equal windows have equal anchors."""
    size = max(1, window // 3)
    grams = hash_windows(hashed, size)
    span = window - size + 1
    if len(grams) < span:
        return np.empty(0, dtype=np.int64), grams[:0]
    near = np.lib.stride_tricks.sliding_window_view(grams, span)
    at = near.argmin(axis=1) + np.arange(len(near))
    return at, grams[at]


def distinct_anchors(text: str | None, window: int) -> np.ndarray:
    """The hash at each place of a text that is the anchor of some window."""
    at, found = anchors(hash_words(words(text)), window)
    return signed(found[np.unique(at, return_index=True)[1]])


def signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def merge_windows(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal intervals covered by windows of ``size`` words that begin at ``starts``."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > size)
    return [(int(a), int(b) + size) for a, b in zip(starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]])]


def find_windows(texts: DataFrame, window: int) -> DataFrame:
    """Windows that may repeat, as ``doc_id, start, length, settled, key``.

    ``texts`` has ``doc_id, text`` and the document's ``repeated`` anchors. Where
    documents of one batch share a window, only its earliest place stays open
    with its hash as the key; the later ones are settled as repeats and come merged, with the
    document as the key. A passage that many documents share thus reaches the count once per batch.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, starts, keys = [], [], []
            for doc_id, text, repeated in zip(batch["doc_id"], batch["text"], batch["repeated"]):
                hashed = hash_words(words(text))
                candidate = np.flatnonzero(np.isin(signed(anchors(hashed, window)[1]), np.asarray(repeated, dtype=np.int64)))
                owners.append(np.full(len(candidate), doc_id, dtype=np.int64))
                starts.append(candidate)
                keys.append(signed(hash_windows(hashed, window)[candidate]))
            owner, start, key = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (owners, starts, keys))
            order = np.lexsort((start, owner, key))
            again = np.r_[False, np.diff(key[order]) == 0] if len(key) else np.empty(0, dtype=bool)
            # In the order of the texts, neighbouring rows are alike and compress well.
            open_, later = np.sort(order[~again]), order[again]
            yield pd.DataFrame({"doc_id": owner[open_], "start": start[open_], "length": window, "settled": False, "key": key[open_]})
            settled = pd.DataFrame({"doc_id": owner[later], "start": start[later]}).groupby("doc_id")["start"]
            merged = [(doc_id, a, b - a) for doc_id, group in settled for a, b in merge_windows(group.to_numpy(), window)]
            if merged:
                yield pd.DataFrame(merged, columns=["doc_id", "start", "length"]).assign(settled=True, key=lambda rows: rows["doc_id"])

    return texts.mapInPandas(run, "doc_id bigint, length bigint, settled boolean, key bigint, start bigint")


def repeated_intervals(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document with repeats, ``doc_id`` and the word intervals ``removed`` that stand earlier elsewhere."""
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    found = map_rows(
        texts, lambda doc_id, text: (doc_id, distinct_anchors(text, window)), "doc_id bigint, anchors array<bigint>"
    ).checkpoint()
    places = found.select("doc_id", F.explode("anchors").alias("anchor"))
    twice = places.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = places.join(twice, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated"))
    windows = find_windows(texts.join(shared, "doc_id").select("doc_id", "text", "repeated"), window)
    turn = F.rank().over(Window.partitionBy("settled", "key").orderBy("doc_id", "start"))
    removed = windows.withColumn("turn", turn).where("settled OR turn > 1")
    return removed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("removed"))


def keep_words(tokens: list[bytes], removed: list | None) -> list[bytes]:
    """The words outside all removed intervals."""
    if removed is None or not len(removed):
        return tokens
    gone = np.zeros(len(tokens) + 1, dtype=np.int64)
    for interval in removed:
        gone[interval["start"]] += 1
        gone[interval["start"] + interval["length"]] -= 1
    return [token for token, inside in zip(tokens, np.cumsum(gone)) if not inside]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same document. Returns ``doc_id, n_words, n_removed`` and the kept words,
    joined by one blank, as ``text``. Windows are judged on the input. A null
    text has no words. Ids are unique; rows with a null id are kept as they are.
    """
    removed = repeated_intervals(docs, window).withColumnRenamed("doc_id", "of")
    texts = docs.select("doc_id", "text")
    both = texts.where("doc_id IS NOT NULL").join(removed, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "removed")
    both = both.unionByName(texts.where("doc_id IS NULL"), allowMissingColumns=True)

    def cut(doc_id: int | None, text: str | None, intervals: list | None) -> tuple:
        tokens = words(text)
        kept = keep_words(tokens, intervals)
        return doc_id, len(tokens), len(tokens) - len(kept), b" ".join(kept).decode("utf-8")

    return map_rows(both, cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document are repeats, and a digest of what is kept."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(tables, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
