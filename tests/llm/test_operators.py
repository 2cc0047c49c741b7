"""Each text operator against a brute-force version, an exact count or held-out accuracy, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from webreach.llm import fingerprints, leaks, lines, mixing, neardup, pages, passages, tokens, toxicity, urls
from webreach.llm.texts import words

DOCS = "doc_id bigint, text string, source string, removed string"


def prose(seed: int, n: int) -> list[str]:
    """Words made up for the test."""
    return [f"w{(seed * 7919 + k * 104729) % 99991}" for k in range(n)]


def corpus(spark):
    """Texts with copies, near copies, shared passages, and null, empty, blank and very long ones."""
    draw = random.Random(4)
    texts: list[str | None] = [" ".join(prose(i, 80)) for i in range(20)]
    for i in range(12):
        changed = prose(i % 3, 80)
        changed[draw.randrange(80)] = "other"
        texts.append(" ".join(changed))
    texts += [texts[0], texts[0], " ".join(prose(50, 30) + prose(5, 80)[20:50]), " ".join(["again"] * 70), " ".join(prose(60, 20000)), None, "", " \n\t", "one", "ÉÀ two"]
    rows = [(3 * i, text, None if i % 7 == 0 else f"s{i % 3}", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), {row[0]: row[1] for row in rows}


def test_passages_match_brute_force(spark):
    docs, texts = corpus(spark)
    seen, want = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens_, gone = words(text), set()
        for k in range(len(tokens_) - 19):
            key = tuple(tokens_[k : k + 20])
            gone.update(range(k, k + 20) if key in seen else ())
            seen.add(key)
        want[doc_id] = (len(tokens_), len(gone), b" ".join(t for k, t in enumerate(tokens_) if k not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 100


def test_near_copies_match_brute_force(spark):
    docs, texts = corpus(spark)
    sets = {}
    for doc_id, text in texts.items():
        tokens_ = words(text, lower=True)
        sets[doc_id] = {tuple(tokens_[k : k + 5]) for k in range(max(1, len(tokens_) - 4))} if tokens_ else set()
    root = {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.group_near_copies(docs).collect()}
    assert got == {doc_id: (len(sets[doc_id]), root[doc_id]) for doc_id in texts}


def test_near_copies_among_many_pages_of_one_template(spark, monkeypatch):
    """Pages just under the limit alike, of which some pairs also share a few words of their own. One hub leaves most pairs to the exact step."""
    monkeypatch.setattr(neardup, "HUBS", 1)
    template, pages_ = prose(1, 304), 2000
    own = [[f"p{i}x{k}" for k in range(52)] for i in range(pages_)]
    pairs = [(i, pages_ - 1 - i) for i in range(0, pages_ // 2, 5)]
    for a, b in pairs:
        own[b][:4] = own[a][:4]
    docs = spark.createDataFrame([(i, " ".join(template + words_)) for i, words_ in enumerate(own)], "doc_id bigint, text string")
    got = {(r.component_id, r.doc_id) for r in neardup.group_near_copies(docs).collect() if r.component_id != r.doc_id}
    assert got == set(pairs)


def test_mix_reaches_targets(spark):
    docs, texts = corpus(spark)
    rows = mixing.queue_documents(docs).withColumn("taken", mixing.taken_in_pass(0) + mixing.taken_in_pass(1)).collect()
    assert len(rows) == len(texts)
    total = sum(len(words(text)) for text in texts.values())
    assert abs(sum({r.source: r.target for r in rows}.values()) - min(2, 1.5) * total) < 1
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)


def test_mix_is_sorted_and_keeps_clashing_columns(spark):
    rows = [(i, " ".join(prose(i, 30)), f"s{i % 3}", 0, "a", "b", "c") for i in range(30)] + [(None, "no id", None, 0, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars int, mix_time string, mix_words string, size string")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == ["doc_id", "text", "source", "n_chars", "mix_words", "size", "mix_time"]
    found = mixed.collect()
    assert [r.mix_time for r in found] == sorted(r.mix_time for r in found)
    assert abs(sum(len(words(r.text)) for r in found) - 1.5 * 902) <= 4
    assert all(r.n_chars in (0, len(r.text)) for r in found)


def test_fingerprints(spark):
    docs, texts = corpus(spark)
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    ids = sorted(texts)
    for k, doc_id in enumerate(ids):
        text, following = texts[doc_id] or "", texts[ids[(k + 1) % len(ids)]] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[doc_id].fingerprint == rows[doc_id].edited_fingerprint) == (edited == text)
    assert len({r.fingerprint for r in rows.values()}) == len({text or "" for text in texts.values()})
    assert rows[3].near_edited > 0.6 > rows[3].near_next


def test_token_counts_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, counter, draw = Tokenizer.from_file(path), tokens.TokenCounter(path), random.Random(1)
    letters = "abcdeiaousSTR'’\"!.,1239 ½²ÉéßΣσİıñ<|>你好का\n\t\x1c\x85\xa0​😀"
    texts = ["".join(draw.choices(letters, k=draw.randrange(30))) for _ in range(3000)]
    texts += ["", "x" * 3000, "the<|endoftext|>end", "'s'll'LL don't'VE"]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(None) == 0


def test_main_text(spark):
    html = (
        "<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy now</div><article><h1>Head &amp; line</h1>"
        "<p>First <b>bold</b>\n text.<p>Second.</p><div class='comments'><p>Nice!</p></div></article><footer>(c) x</footer></body></html>"
    )
    table = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x")], "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
    assert got == {1: "Head & line\nFirst bold text.\nSecond.", 2: "", 3: ""}


@pytest.mark.parametrize(
    "html",
    [
        "<body><div class='content has-sidebar'><article><p>One two three.</p></article><div class='sidebar'>Links</div></div></body>",
        "<body><form><div><p>One two <span class='ad'>Buy</span>three.</p></div></form></body>",
        "<body><form><nav>Home</nav><main><p>One two three.</p></main></form><div class='comments'><p>Far more words than the text has.</p></div></body>",
    ],
)
def test_wrappers_do_not_hide_main_text(html):
    assert pages.main_text(html, {"div.aside": 50.0, "form.aside": 50.0}) == "One two three."


@pytest.mark.parametrize(
    ("url", "want"),
    [
        ("http://WWW.Example.com/en/1?x", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        ("https://blog.example.com/en/2#t", ("blog.example.com", "/en/2", "example.com/en/", "block")),
        ("https://a.com/de/", ("a.com", "/de/", "com/", "allow")),
        ("https://a.com", ("a.com", "", None, "allow")),
        ("https://a.net/es/1", ("a.net", "/es/1", "net/es/", "block")),
        ("https://spam-farm.example.org/en/", ("spam-farm.example.org", "/en/", None, "block")),
        ("no scheme", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_url_rules(url, want):
    index = urls.index_rules([*urls.SITE_RULES, *map(urls.word_rule, urls.SPAM_WORDS)], {"com": 9, "example": 8})
    host, path = urls.split_url(url)
    assert (host, path, *urls.judge(host, path, index)) == want


def test_leaks_with_edits():
    draw = random.Random(3)
    items = [(i, " ".join(prose(1000 + i, 20 + i))) for i in range(40)]
    finder = leaks.LeakFinder([*items, (98, " ".join(prose(2000, 3000))), (99, "too short")])
    texts = []
    for _, text in items:
        changed = text.split()
        for place in draw.sample(range(len(changed)), len(changed) // 10):
            changed[place] = "other"
        texts.append(" ".join(prose(7, 40) + changed + prose(8, 40)))
    found = {(i, item) for i, item, _, _ in finder.find([*texts, None, "", " ".join(prose(9, 500))])}
    assert found <= {(i, i) for i in range(40)}
    assert len(found) >= 38


def test_short_items_are_found_unchanged(spark):
    """Short items match word for word only. A very long item, an empty one and one of punctuation change nothing for the others."""
    long = " ".join(prose(5, 4000))
    texts = [(1, "so What is, the answer? yes"), (2, "what is an answer"), (3, None), (4, ""), (5, f"start {long} end"), (6, "a - b"), (7, "(Paris)"), (None, "paris")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("item_id", F.lit("clashing"))
    items = [(1, "What is the answer"), (2, "paris"), (3, long), (4, ""), (5, None), (6, "-"), (None, "what is"), (7, "Paris!")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {tuple(r) for r in leaks.find_leaks(docs, benchmark).where("doc_id IS NOT NULL").collect()}
    assert found == {(1, 1, 1, 0), (5, 3, 1, 0), (7, 2, 0, 0), (7, 7, 0, 0)}
    assert {r.doc_id for r in leaks.drop_leaks(docs, benchmark).collect()} == {2, 3, 4, 6, None}
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == leaks.find_leaks(docs.limit(0), benchmark).count() == 0


def test_edit_distances_agree():
    draw = random.Random(2)
    for _ in range(2000):
        a, b = (draw.choices("abc", k=draw.randrange(9)) for _ in range(2))
        table = np.arange(len(b) + 1)
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(table[j] + 1, row[-1] + 1, table[j - 1] + (x != y)))
            table = np.array(row)
        assert leaks.edit_distance(a, b) == table[-1]
        assert [lines.within_edits(a, b, k) for k in range(3)] == [table[-1] <= k for k in range(3)]


def test_near_lines_go(spark):
    line = prose(3, 24)
    near = [*line[:10], "other", *line[11:]]
    rows = [(i, " ".join(prose(100 + i, 20)) + "\n" + " ".join(line if i < 7 else near)) for i in range(9)] + [(50, None), (51, ""), (52, " ".join(line))]
    kept = {r.doc_id: r.text for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept[0] == rows[0][1] and kept[50] is None and kept[51] == "" and 52 not in kept
    assert all("\n" not in kept[i] for i in range(1, 9))


def test_changed_and_rare_repeats_go(spark):
    """A line whose every copy has another number, one that two documents share, and one repeated in its own document."""
    line, shared = prose(3, 24), " ".join(prose(4, 12))
    own = [" ".join(prose(100 + i, 20)) for i in range(9)]
    rows = [(i, "\n".join([own[i], " ".join([*line[:10], f"no{i}", *line[11:]])])) for i in range(7)] + [(7, f"{own[7]}\n{shared}\n{own[7]}"), (8, f"{own[8]}\n{shared}")]
    kept = {r.doc_id: r.text for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept == {0: rows[0][1], **{i: own[i] for i in range(1, 9)}, 7: f"{own[7]}\n{shared}"}


def test_toxicity_fit_needs_little_room_besides_its_rows():
    """The fit runs in one process, so its steps must not copy all features several times."""
    draw = np.random.default_rng(5)
    rows = [(np.sort(draw.choice(2000, 300, replace=False)).astype("<i4"), draw.random(300).astype("<f4")) for _ in range(6000)]
    toxic = draw.integers(0, 2, len(rows))
    tracemalloc.start()
    model = toxicity.fit(rows, toxic, np.arange(2000), draw.normal(size=2000), steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(places.nbytes + shares.nbytes for places, shares in rows)
    assert np.isfinite(model.weights).all() and model.weights.any()


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out")
    right, rows = scored.agg(F.sum((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*")).first()
    assert right / rows > 0.9
