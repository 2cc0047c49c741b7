"""The pipeline's stages on small made-up documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def write_tables(spark, folder: str, rows: list[tuple], items: list[tuple]) -> None:
    docs = spark.createDataFrame([(i, t, "en", s, len(t or ""), "extra") for i, t, s in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("idiot" in (t or ""))) for i, t, _ in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def prose(seed: int, n: int = 60) -> str:
    return " ".join(f"w{(seed * 7919 + k * 104729) % 99991}" for k in range(n))


def test_stages_filter_and_keep_columns(spark, out):
    item = prose(5000, 30)
    rows = [(i, prose(i), f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, prose(200 + i) + " idiot idiot idiot idiot idiot idiot", "s0") for i in range(40)]  # insults made up for the test
    rows += [(200, prose(1) + " end", "s1"), (201, prose(300) + " " + item, "s2"), (202, None, None), (203, "", "s1")]
    write_tables(spark, out, rows, [(1, item), (2, None)])
    docs = spark.read.parquet(f"{out}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, out)
        assert docs.columns[:6] == ["doc_id", "text", "lang", "source", "n_chars", "score"]
        docs = docs.checkpoint()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = set(range(40))
    assert clean <= kept["toxicity"] and not kept["toxicity"] & set(range(100, 140))
    assert kept["line_dedup"] == kept["toxicity"]
    assert kept["near_dedup"] == kept["line_dedup"] - {200}
    assert kept["decontamination"] == kept["near_dedup"] - {201}
    assert kept["mixing"] <= kept["decontamination"] - {202, 203}


def test_empty_tables(spark, out):
    write_tables(spark, out, [], [])
    assert corpus_pipeline.run(spark, out).count() == 0


def test_frequent_line_stays_once(spark, out):
    docs = spark.createDataFrame([(i, f"{prose(i)}\nall rights reserved") for i in range(8)], "doc_id bigint, text string")
    kept = corpus_pipeline.dedupe_lines(spark, docs, out)
    assert [r.doc_id for r in kept.where(F.col("text").contains("reserved")).collect()] == [0]
    assert kept.count() == 8
