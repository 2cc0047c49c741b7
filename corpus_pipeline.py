"""A training corpus from raw documents, in five stages that each filter what the one before kept.

Toxic documents go first. Then repeated lines are cut down to
one place, near copies to one document, and documents that hold benchmark items
go. The last stage mixes the sources to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webreach.llm.leaks import drop_leaks
from webreach.llm.lines import remove_repeated_lines
from webreach.llm.mixing import mix_documents
from webreach.llm.neardup import drop_near_copies, likely_copies
from webreach.llm.toxicity import drop_toxic
from webreach.session import job_dir, table_path


def filter_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the labelled ones, calls toxic."""
    labelled = spark.read.parquet(table_path(tables, "documents"))
    return drop_toxic(docs, spark.read.parquet(table_path(tables, "labels")), labelled)


def dedupe_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep repeated lines in their first place only. Near copies stay whole, so that the next stage finds them."""
    return remove_repeated_lines(docs, likely_copies(docs))


def dedupe_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and cut the sources' documents to their target weights."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's result is written to the shared folder and read back, so a lost
    executor repeats work of one stage at most.
    """
    docs = spark.read.parquet(table_path(tables, "documents"))
    folder = job_dir(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
