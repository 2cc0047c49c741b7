"""Token alignment against a plain walk over both token sequences."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from webreach.llm import alignment
from webreach.llm.tokens import byte_symbols


def walked(text, first, second):
    """Links and groups of one text by walking both token sequences at once; None without tokens."""
    byte = {symbol: value for value, symbol in enumerate(byte_symbols())}
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    spelled_a = [bytes(byte[c] for c in first.id_to_token(k)) for k in a]
    pieces = [second.id_to_piece(k) for k in b]
    spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
    if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return None
    links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, len(spelled_a[0]), len(spelled_b[0])
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a:
            groups[-1][0].append(a[i])
            i += 1
        if step_b:
            groups[-1][1].append(b[j])
            j += 1
        if i == len(a):
            return len(a), len(b), links, groups
        if step_a and step_b:
            groups.append(([], []))
        end_a, end_b = end_a + len(spelled_a[i]) * step_a, end_b + len(spelled_b[j]) * step_b


def test_alignment_matches_a_walk_over_the_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    texts = ["The tokens of two tokenizers.", "The tokens of two tokenizers.", "Größe\r\n\té 你好 😀 ½ ①", "a <|endoftext|> b <s> </s> <unk> <0x0A>", "▁ is read as a blank"]
    texts += [None, "", " ", "  two  blanks ", "x" * 3000, " " * 200_000 + "end", "tokens " * 5000, "\n", *(f"number {k} of the tokens" for k in range(40))]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id bigint, text string, block string, codes int")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs.repartition(3), *paths).collect()}

    walks = [walked(t or "", first, second) for t in texts]
    held = Counter(pair for walk in walks if walk for pair in set(walk[2]))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    assert walks[4] is None and walks[3]
    for k, walk in enumerate(walks):
        if walk is None:
            assert found[k] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, links, groups = walk
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sums = sum(held[pair] == best[pair[0]] for pair in links), sum(held[pair] for pair in links)
        assert found[k] == (n_a, n_b, len(groups), len(links), *sums, hashlib.sha256(text.encode()).hexdigest())


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0
