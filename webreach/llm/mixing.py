"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order and repeats the queue a
bounded number of times. A document's virtual finish time is the words its
source has queued up to its end, divided by the source's weight. The mix is the
global order of these times, cut where the word budget is spent. Sources whose
queue runs dry stop there, and the others share what is left by their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webreach.operators.sequence import positions
from webreach.session import shared_dir, table_path

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which each source's shuffled queue is cut, so that a large source is summed by many tasks.
PARTS = 4096


def source_targets(sources: DataFrame, budget: float, repeats: int) -> DataFrame:
    """Add each source's ``target`` words: its share of ``budget`` by ``weight``, at most ``repeats`` times its size.

    ``sources`` has ``source, source_size, weight``. The budget ends at one
    virtual time, found in rounds: sources that cannot fill their share are
    capped, and the rest is shared anew until no further source is capped. Each
    round is one aggregation to a single row.
    """
    cap = F.col("source_size") * repeats
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        row = sources.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if row[0] == capped or not row[2]:
            level = level if row[2] else math.inf
            break
        capped, level = row[0], (budget - row[1]) / row[2]
    share = cap.cast("double") if math.isinf(level) else F.least(cap.cast("double"), F.col("weight") * level)
    return sources.withColumn("target", share)


def queue_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5, repeats: int = 2) -> DataFrame:
    """Place every document in its source's queue.

    Returns ``doc_id, source, size, source_size, target, weight, start``, where
    ``size`` counts words and ``start`` is the number of words queued before the
    document. Sources by code point, null last, take ``weights`` in turn.
    ``budget`` is in multiples of all words. A null text has no words, and a
    null source is a source of its own. Repeated rows queue one by one.
    """
    shared_dir(docs.sparkSession)
    order = F.xxhash64(F.lit(17), "doc_id")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sized = sized.withColumns({"order": order, "part": F.pmod(F.shiftrightunsigned(order, 20), F.lit(PARTS))}).checkpoint()
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words")).checkpoint()
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    sources = positions(parts.groupBy("source").agg(F.sum("words").alias("source_size")), [], [F.asc_nulls_last("source")])
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    sources = sources.select("source", "source_size", turn.cast("double").alias("weight")).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(sources, budget * total, repeats).withColumnRenamed("source", "whose")
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
        .join(targets, F.col("source").eqNullSafe(F.col("whose")))
        .select("doc_id", "source", "size", "source_size", "target", "weight", (F.col("before") + F.col("within")).alias("start"))
    )


def taken_in_pass(number: int | Column) -> Column:
    """Words that the mix takes from a queued document in a pass over its source's queue, counted from 0."""
    left = F.round("target").cast("bigint") - F.col("start") - F.col("source_size") * number
    return F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("bigint")


def finish_time(number: int | Column) -> Column:
    """Virtual time at which a queued document ends in a pass."""
    return (F.col("start") + F.col("size") + F.col("source_size") * number) / F.col("weight")


def mix_report(spark: SparkSession, tables: str, repeats: int = 2) -> DataFrame:
    """How many words of each document the mix takes, in the order in which the mix first reaches it."""
    queued = queue_documents(spark.read.parquet(table_path(tables, "documents")), repeats=repeats)
    taken = sum((taken_in_pass(n) for n in range(1, repeats)), taken_in_pass(0))
    return queued.select("doc_id", "size", "source_size", "target", taken.alias("taken"), finish_time(0).alias("finish_time")).orderBy(
        "finish_time", "doc_id"
    )


def mix_documents(docs: DataFrame, repeats: int = 2) -> DataFrame:
    """The mixed corpus: one row for each time a document is taken, with the documents' columns.

    The rows are sorted by ``mix_time``, which replaces a column of that name.
    The text that a source's budget ends in keeps its first words, joined by
    blanks, and ``n_chars`` follows it if there is one. Documents without words
    are in no mix. Rows that share a ``doc_id`` are taken alike.
    """
    queued = queue_documents(docs, repeats=repeats).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    taken = queued.withColumns({"mix_words": taken_in_pass(F.col("pass")), "mix_time": finish_time(F.col("pass"))}).where("mix_words > 0")
    plan = taken.dropDuplicates(["doc_id", "pass"]).select(F.col("doc_id").alias("mix_id"), "mix_words", F.col("size").alias("mix_size"), "mix_time")
    rows = docs.select(F.col("doc_id").alias("row_id"), F.struct(*docs.columns).alias("row"))
    is_cut = F.col("mix_words") < F.col("mix_size")
    first = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), 1, F.col("mix_words").cast("int")), " ")
    columns = {name: F.col("row")[name] for name in docs.columns if name.lower() != "mix_time"}
    columns["text"] = F.when(is_cut, first).otherwise(F.col("row.text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_cut, F.length(first).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    mixed = rows.join(plan, F.col("row_id").eqNullSafe(F.col("mix_id")))
    return mixed.select(*[column.alias(name) for name, column in columns.items()], "mix_time").orderBy("mix_time", "doc_id")
