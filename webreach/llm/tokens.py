"""Token counts by a transducer compiled from a byte-pair vocabulary.

The tokenizer splits text into pieces at white space and at changes of character
class, and merges each piece into tokens. Here both steps run as one
deterministic machine. A state stands for what has been read of a piece, and each
transition carries the number of tokens that it emits: all of the piece's tokens
where the piece ends, none before. Transitions are compiled when a text first
takes them.

A prefix of a piece ends in exactly one token whose merge with the token before
it is stable, so the state after one more symbol follows from the states before
it, without merging the piece again.

White space returns the machine to its start from any state. The state map of a
chunk between blanks is therefore constant, and maps compose, in any grouping,
by adding their counts. That is how words are summed and cached.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.llm.texts import map_rows
from webreach.session import table_path

#: Runs without white space as Unicode defines it.
CHUNK = regex.compile(r"[^\t-\r \x85\xa0  -     　]+")
#: States and chunks held by one worker before it starts afresh.
HELD = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others for code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TokenCounter:
    """Counts the tokens that a byte-pair vocabulary with word ends gives for a text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        model = told["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocabulary = model["vocab"]
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        special = [regex.escape(t["content"]) for t in told["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.pieces = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = dict(enumerate(byte_symbols()))
        self.stable = lru_cache(HELD)(self._stable)
        self.chunks: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        """Forget the compiled states but the start, which has read nothing."""
        self.moves: dict[int, int] = {}  # by state * 512 + symbol, as symbols are code points below 512
        self.ends: dict[int, int] = {}
        self.read: list[tuple[int, str, str, int]] = [(0, "", "", 0)]  # state before, symbol, last token, tokens so far

    def _merge(self, symbols: list[str]) -> list[str]:
        """Merge neighbours by rank, the leftmost of the lowest first."""
        none = len(self.ranks)
        while len(symbols) > 1:
            ranks = [self.ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
            rank = min(ranks)
            if rank == none:
                break
            at = ranks.index(rank)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _stable(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when their symbols are merged together."""
        ends = bool(self.end) and right.endswith(self.end) and len(right) > len(self.end)
        symbols = [*left, *(right[: -len(self.end)] if ends else right)]
        if ends:
            symbols[-1] += self.end
        return self._merge(symbols) == ([left, right] if left else [right])

    def _last_token(self, state: int, symbol: str) -> tuple[str, int]:
        """The token that ends the piece once ``symbol`` is read, and the number of tokens up to it."""
        token = symbol
        while True:
            before, read, last, tokens = self.read[state]
            if token in self.vocabulary and self.stable(last, token):
                return token, tokens + 1
            if not state:
                raise ValueError(f"the vocabulary lacks a symbol of {token!r}")
            state, token = before, read + token

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece, given in byte symbols."""
        state = 0
        for symbol in piece[:-1]:
            key = state * 512 + ord(symbol)
            after = self.moves.get(key)
            if after is None:
                after = self.moves[key] = len(self.read)
                self.read.append((state, symbol, *self._last_token(state, symbol)))
            state = after
        key = state * 512 + ord(piece[-1])
        emitted = self.ends.get(key)
        if emitted is None:
            emitted = self.ends[key] = self._last_token(state, piece[-1] + self.end)[1]
        if len(self.read) > HELD:
            self._restart()
        return emitted

    def count_chunk(self, chunk: str) -> int:
        """Tokens of a run without white space. Special strings in it are one token each."""
        if chunk.isascii() and chunk.isalpha():
            return self.count_piece(chunk.lower())
        total, start = 0, 0
        for match in [*self.special.finditer(chunk), None]:
            plain = unicodedata.normalize("NFC", chunk[start : match.start() if match else None])
            plain = plain.replace("Σ", "σ").lower()
            for piece in self.pieces.findall(plain):
                total += self.count_piece(piece.encode("utf-8", "replace").decode("latin-1").translate(self.symbols))
            if match:
                total, start = total + 1, match.end()
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for a null text."""
        total = 0
        for chunk in CHUNK.findall(text or ""):
            n = self.chunks.get(chunk)
            if n is None:
                if len(self.chunks) >= HELD:
                    self.chunks.clear()
                n = self.chunks[chunk] = self.count_chunk(chunk)
            total += n
        return total


@lru_cache(1)
def counter(path: str) -> TokenCounter:
    """The worker's counter, compiled once and kept between batches."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's ``doc_id, n_bytes`` and ``n_tokens``. ``vocabulary`` is a file that every executor can open."""
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "text")
    return map_rows(
        rows, lambda doc_id, n_bytes, text: (doc_id, n_bytes, counter(vocabulary).count(text)), "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def token_counts(spark: SparkSession, tables: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of all documents, and whether each is longer than ``limit`` tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(table_path(tables, "documents")), path).withColumn("over_limit", F.col("n_tokens") > limit)
