"""Benchmark decontamination: documents that hold a benchmark item, also with a few words changed.

A document is compared with an item through windows of the item's size in words.
The CGK embedding reads a window along a random walk: a random bit for each step and
word tells whether to move on. Windows a few edits apart soon walk in step again,
so their embeddings differ in few places. Samples of these places serve as keys,
many times over, until a window within the allowed edits shares a key with its
item almost surely. The exact edit distance confirms each pair found.

Most windows share too few word pairs with an item to be within its allowed
edits. Each edit breaks at most two pairs, so counting pairs rules such windows out
before they are embedded, and loses none.

Short items are searched for word for word: prose holds something close to them by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.llm.texts import hash_windows, mix, words
from webreach.session import table_path

#: Share of an item's words that may be edited.
EDITS = 0.2
#: Items with fewer words must stand in a document unchanged.
EDITABLE = 8
#: Walks of the embedding, samples drawn from each, and places in a sample.
WALKS, SAMPLES, PLACES = 32, 8, 1
#: Items that are compared in one pass over the documents.
BLOCK = 20_000
#: Words of the windows that are embedded at once.
EMBEDDED = 160_000
_EDGE = b".,;:!?\"'()[]{}"


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without the punctuation around them."""
    return [word.strip(_EDGE) for word in words(text, lower=True)]


def allowed_edits(size: int | np.ndarray) -> int | np.ndarray:
    return size // round(1 / EDITS)


def edit_distance(a: list, b: list) -> int:
    """Insertions, deletions and substitutions between two sequences, a column of the table held in two numbers."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) >> 1
    up, down, distance = full, 0, len(a)
    if not a:
        return len(b)
    for word in b:
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(level | up) & full, up & level
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1 | 1) & full, right_down << 1 & full
        up, down = right_down | ~(level | right_up) & full, right_up & level
    return distance


def embed(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sample keys of the CGK embeddings of word windows, one column for each sample.

    ``windows`` holds word numbers, filled up with -1. A window of n words is read
    for 3 n steps, and its keys don't depend on how far it is filled up.
    """
    rows, steps = np.arange(len(windows)), 3 * windows.shape[1]
    padded = mix(np.c_[windows, np.full(len(windows), -1)].astype(np.int64).view(np.uint64))
    keys = []
    for walk in range(WALKS):
        random = np.random.default_rng(walk)
        samples = random.random((SAMPLES, PLACES))
        coins = random.integers(0, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        at, read = np.zeros(len(windows), dtype=np.int64), np.empty((steps, len(windows)), dtype=np.uint64)
        for step in range(steps):
            read[step] = padded[rows, at]
            at += (read[step] * coins[step] >> np.uint64(63)).astype(np.int64)
            np.minimum(at, windows.shape[1], out=at)
        for sample, drawn in enumerate(samples):
            key = (sizes * (WALKS * SAMPLES) + walk * SAMPLES + sample).astype(np.uint64)
            for place in drawn:
                key = mix(key + read[(place * 3 * sizes).astype(np.int64), rows])
            keys.append(key)
    return np.stack(keys, axis=1)


def embedded(windows: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of windows and their sample keys, in blocks of like length, so that a long window doesn't widen the others."""
    sizes = np.array([len(window) for window in windows], dtype=np.int64)
    lengths = np.ceil(np.log2(sizes)).astype(np.int64)
    for length in np.unique(lengths):
        alike = np.flatnonzero(lengths == length)
        for part in np.array_split(alike, len(alike) * (1 << int(length)) // EMBEDDED + 1):
            if len(part):
                filled = np.full((len(part), sizes[part].max()), -1, dtype=np.int64)
                for row, i in enumerate(part):
                    filled[row, : sizes[i]] = windows[i]
                yield part, embed(filled, sizes[part])


class LeakFinder:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        told = [(item_id, plain_words(text)) for item_id, text in items if any(map(str.isalnum, text))]
        self.number = {word: i for i, word in enumerate(dict.fromkeys(w for _, tokens in told for w in tokens), start=1)}
        self.items = [(item_id, self.code(tokens)) for item_id, tokens in told if len(tokens) >= EDITABLE]
        self.short: dict[int, dict[bytes, list[int]]] = {}
        for item_id, tokens in told:
            if len(tokens) < EDITABLE:
                self.short.setdefault(len(tokens), {}).setdefault(self.code(tokens).tobytes(), []).append(item_id)
        self.short_keys = {n: np.sort(hash_windows(np.frombuffer(b"".join(same), dtype=np.uint64), n)[::n]) for n, same in self.short.items()}
        self.sizes = np.array([len(coded) for _, coded in self.items], dtype=np.int64)
        self.least = self.sizes - 1 - 2 * allowed_edits(self.sizes)
        pairs = [self.pairs(coded) for _, coded in self.items]
        self.known, self.item_pairs = np.unique(np.concatenate(pairs) if pairs else np.empty(0, np.int64), return_inverse=True)
        self.first_pair = np.cumsum(self.sizes - 1) - (self.sizes - 1)
        blocks = list(embedded([coded for _, coded in self.items]))
        keys = np.concatenate([keys.ravel() for _, keys in blocks]) if blocks else np.empty(0, np.uint64)
        owner = np.concatenate([part for part, _ in blocks]) if blocks else np.empty(0, np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], np.repeat(owner, WALKS * SAMPLES)[order]

    def code(self, tokens: list[bytes]) -> np.ndarray:
        """Numbers of words, 0 for those that no item has."""
        return np.fromiter((self.number.get(word, 0) for word in tokens), dtype=np.int64, count=len(tokens))

    def pairs(self, coded: np.ndarray) -> np.ndarray:
        """A number for each pair of neighbouring words, 0 if no item has one of them."""
        return np.where((coded[:-1] > 0) & (coded[1:] > 0), coded[:-1] * (len(self.number) + 1) + coded[1:], 0)

    def candidates(self, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes of the windows that share enough word pairs with an item of their size."""
        pairs = self.pairs(coded)
        place = np.searchsorted(self.known, pairs)
        place[place == len(self.known)] = 0
        shared = np.flatnonzero((pairs > 0) & (self.known[place] == pairs)) if len(self.known) else np.empty(0, np.int64)
        found = {(0, 0)}
        if self.items and len(shared) >= self.least.min():
            present = np.zeros(len(self.known), dtype=bool)
            present[place[shared]] = True
            held = np.add.reduceat(present[self.item_pairs].astype(np.int64), self.first_pair)
            for item in np.flatnonzero(held >= self.least):
                size, first = self.sizes[item], self.first_pair[item]
                own = np.zeros(len(pairs) + 1, dtype=np.int64)
                own[1:][shared[np.isin(place[shared], self.item_pairs[first : first + size - 1])]] = 1
                upto = np.cumsum(own)
                if size <= len(coded):
                    starts = np.flatnonzero(upto[size - 1 :] - upto[: len(upto) - size + 1] >= self.least[item])
                    found.update((int(start), int(size)) for start in starts)
        found.discard((0, 0))
        both = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
        return both[:, 0], both[:, 1]

    def unchanged(self, coded: np.ndarray) -> Iterator[tuple[int, int]]:
        """Short items that stand in a text word for word, and the first word of each place."""
        for size, same in self.short.items():
            hashed = hash_windows(coded.view(np.uint64), size)
            for start in np.flatnonzero(np.isin(hashed, self.short_keys[size])).tolist():
                for item_id in same.get(coded[start : start + size].tobytes(), ()):
                    yield item_id, start

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """For each text and item found in it: number of the text, item id, first word and edits of the nearest window."""
        windows: list[np.ndarray] = []
        places: list[tuple[int, int]] = []
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i, text in enumerate(texts):
            coded = self.code(plain_words(text))
            for item_id, start in self.unchanged(coded):
                best[i, item_id] = min(best.get((i, item_id), (0, start)), (0, start))
            for start, size in zip(*(found.tolist() for found in self.candidates(coded))):
                windows.append(coded[start : start + size])
                places.append((i, start))
        for part, keys in embedded(windows):
            low, high = np.searchsorted(self.keys, keys.ravel(), "left"), np.searchsorted(self.keys, keys.ravel(), "right")
            many = high - low
            hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            row = np.repeat(np.arange(len(keys)).repeat(keys.shape[1]), many)
            for pair in np.unique(row * len(self.items) + self.owner[hit]):
                row, item = divmod(int(pair), len(self.items))
                window, (item_id, numbers) = windows[part[row]], self.items[item]
                if len(window) != len(numbers):
                    continue
                edits = edit_distance(numbers.tolist(), window.tolist())
                if edits <= allowed_edits(len(window)):
                    i, start = places[part[row]]
                    best[i, item_id] = min(best.get((i, item_id), (edits, start)), (edits, start))
        return [(i, item_id, at, edits) for (i, item_id), (edits, at) in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, start_word, edits``, one row per document and item.

    Items are a query set. They go to the tasks in blocks of ``BLOCK``, and each
    block passes over all documents, so their number is not bounded. Items
    without an id or without a letter or digit are not searched for, and those
    with fewer than ``EDITABLE`` words are found unchanged only.
    A null or empty text holds no item.
    """
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    found = None
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator()
    for block in batched(rows, BLOCK) if benchmark.head(1) else ():
        finder = docs.sparkSession.sparkContext.broadcast(LeakFinder([(row.item_id, row.text) for row in block]))

        def run(batches: Iterator[pd.DataFrame], finder=finder) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = finder.value.find(batch["text"].tolist())
                yield pd.DataFrame([(batch["doc_id"].iloc[i], *rest) for i, *rest in hits], columns=["doc_id", "item_id", "start_word", "edits"])

        leaks = texts.mapInPandas(run, "doc_id bigint, item_id bigint, start_word bigint, edits bigint")
        found = leaks if found is None else found.unionAll(leaks)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, start_word bigint, edits bigint")
    return found


def leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return find_leaks(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item is found. Rows with a null id stay."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id")).distinct()
    return docs.join(leaked, "doc_id", "left_anti")
