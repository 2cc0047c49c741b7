"""Line dedup on many lines of one template, long documents and odd line ends. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from webreach.llm import lines, neardup
from webreach.llm.texts import words

DOCS = "doc_id bigint, text string"


def distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_repeats_match_brute_force(spark):
    """Lines of few templates with up to four edits each, so that groups hold near lines and others."""
    draw = random.Random(12)
    templates = [[f"t{t}w{k}" for k in range(size)] for t, size in enumerate((9, 10, 12, 19, 20, 21, 30))]
    rows = []
    for doc_id in range(120):
        text = []
        for _ in range(3):
            line = list(draw.choice(templates))
            for _ in range(draw.randrange(5)):
                at = draw.randrange(len(line))
                line[at : at + draw.randrange(2)] = [draw.choice("abcdef")][: draw.randrange(2)]
            text.append(" ".join(line))
        rows.append((doc_id, "\n".join(text)))
    places = [((doc_id, k), words(line)) for doc_id, text in rows for k, line in enumerate(text.split("\n"))]
    want = set()
    for n, (place, line) in enumerate(places):
        for _, earlier in places[:n]:
            if line == earlier or distance(line, earlier) <= min(len(earlier) // 10, 2):
                want.add(place)
                break
    found = {(r.doc_id, k) for r in lines.repeated_lines(spark.createDataFrame(rows, DOCS)).collect() for k in r.removed}
    assert found == want and len(want) > 100


def test_template_lines_meet_one_line_each(spark, monkeypatch):
    """Two thousand documents share a line that differs in a number only."""
    pairs = []
    verified = lines.verified
    monkeypatch.setattr(lines, "verified", lambda found, texts: pairs.append(found.count()) or verified(found, texts))
    rows = [(k, " ".join([*(f"w{j}" for j in range(12)), f"no{k}", *(f"w{j}" for j in range(13, 24))])) for k in range(2000)]
    removed = lines.repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in removed} == set(range(1, 2000))
    assert sum(pairs) <= 3 * 2000


def test_long_document_and_line_ends(spark):
    text = "\r\n\r\n".join(f"line {k} of a long document with these ten words {k * 7}" for k in range(24_000))
    docs = spark.createDataFrame([(1, text), (2, "own line\r\n\r\nline 5 of a long document with these ten words 35\r\n\r\nlast")], DOCS)
    kept = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert kept[2] == "own line\r\n\r\n\r\nlast"
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_blanks_around_lines(spark):
    texts = [a + text + b for text in ("", "a", "\u00a0two  words") for a in ("", " ", "\t\v ", "\r") for b in ("", "\f", " \r")]
    rows = spark.createDataFrame([(text,) for text in texts], "line string").select("line", lines.trimmed(F.col("line")).alias("text")).collect()
    assert [r.text for r in rows] == [text.strip(lines.BLANKS) for text in texts]


def test_index_keys_need_no_probes():
    """The filter of indexed segments is made without the many keys that lines only probe for."""
    hashes = lines.LineHashes([[b"w%d" % (k * n) for k in range(n)] for n in (0, 3, 10, 19, 20, 57)])
    at, keys, own = lines.segment_keys(hashes)
    index_at, index_keys, all_own = lines.segment_keys(hashes, probes=False)
    assert all_own.all() and len(index_keys) == 2 + 2 + 3 + 3 < len(keys) / 3
    assert sorted(zip(index_at, index_keys)) == sorted(zip(at[own], keys[own]))


def test_only_keys_leave_spark_to_find_lines(spark):
    """Python gets the keys of all lines, not their texts."""
    docs = spark.createDataFrame([(1, "one line\nanother"), (2, "one line\nlast")], DOCS)
    found = lines.keyed_lines(docs)
    texts = lines.lines_of(found, found.where("line = 'one line'"))
    assert [r.line for r in texts.collect()] == ["one line"]
    assert "MapInPandas" not in texts._jdf.queryExecution().toString()


def test_filter_is_as_large_as_its_values_need(spark):
    """Every machine gets a copy of the filter, so a few values must not take megabytes."""
    draw = np.random.default_rng(3)
    values = draw.integers(-(2**63), 2**63 - 1, 1000)
    table = lines.bit_filter(spark.createDataFrame([(int(v),) for v in values], "value bigint"))
    assert table.nbytes <= 32 * len(values)
    assert lines.passes(values, table).all()
    assert lines.passes(draw.integers(-(2**63), 2**63 - 1, 100_000), table).mean() < 0.01
    assert not lines.passes(values, lines.bit_filter(spark.createDataFrame([], "value bigint"))).any()


def test_shingle_classes_take_a_byte_each(spark):
    texts = spark.createDataFrame([("a b c d e",)] * 40 + [("f g h i j",)] * 3 + [("k l m n o",)], "text string")
    ranks = neardup.class_ranks(texts)
    assert ranks.nbytes == neardup.CLASSES
    often, some, once = (ranks[int(neardup.shingles(text)[0]) % neardup.CLASSES] for text in ("a b c d e", "f g h i j", "k l m n o"))
    assert often > some > once == 0
