"""Writers for counts, rankings, nation lists and text exports.

Every writer replaces what the previous run left at its path (Spark's
overwrite mode). Text outputs are plain ``text`` writes of one pre-joined
column, never CSV, so empty fields are not quoted and nothing is escaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webreach.operators.sequence import positions
from webreach.sources.counts import pack_counts
from webreach.sources.runs import replace_run


def write_counts(counts: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save the counts table for the ranking job, replacing the previous run's.

    ``parquet`` keeps the typed ``nation, host, users`` table; ``packed``
    writes the interchange records (``nation,host`` key, 32-bit count) as a
    table. ``sequence`` writes them as Hadoop SequenceFiles of Text keys and
    IntWritable values, the form that older ranking jobs read. Hadoop refuses a
    folder that exists, so these go to a new folder under ``path``, which
    replaces the previous one once it is complete; ``sources.runs.current_run``
    names it. ``read_counts`` reads every format back.
    """
    if fmt == "parquet":
        counts.write.mode("overwrite").parquet(path)
    elif fmt == "packed":
        pack_counts(counts).write.mode("overwrite").parquet(path)
    elif fmt == "sequence":
        records = pack_counts(counts).rdd.map(tuple)
        replace_run(counts.sparkSession, path, records.saveAsSequenceFile)
    else:
        raise ValueError(f"unknown counts format {fmt!r}")


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``nation,host,users`` lines with their 1-based position in the file.

    Lines are ordered by nation (code point order, '' first), then by rank.
    """
    lines = ranking.select(
        "nation", "rank", F.concat_ws(",", "nation", "host", F.col("users").cast("string")).alias("line")
    )
    numbered = positions(lines, [], [F.col("nation").asc(), F.col("rank").asc()], name="line_no")
    return numbered.select("line_no", "line")


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Write the ranking as one newline-terminated text file, best first per nation.

    A ranking holds at most (nations x N) rows, so a single ordered file is
    written by a single task.
    """
    lines = ranking.select(
        "nation", "rank", F.concat_ws(",", "nation", "host", F.col("users").cast("string")).alias("line")
    )
    lines.repartition(1).sortWithinPartitions("nation", "rank").select("line").write.mode("overwrite").text(path)


def write_nations(nations: DataFrame, path: str) -> None:
    """Write one nation per line, in code point order."""
    nations.repartition(1).sortWithinPartitions("nation").select("nation").write.mode("overwrite").text(path)


def write_report(ranking: DataFrame, out_dir: str) -> None:
    """The ranking under ``out_dir/ranking`` and the ranked nations under ``out_dir/nations``.

    The ranking is computed once and kept for both writes.
    """
    kept = ranking.persist()
    try:
        write_ranking(kept, f"{out_dir}/ranking")
        write_nations(kept.select("nation").distinct(), f"{out_dir}/nations")
    finally:
        kept.unpersist()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text output with their ``line_no`` from 1 and the ``offset`` of their first byte.

    The output is its data files joined in name order. Only line feeds end lines,
    so a carriage return stays in its line. Files are read in splits, and the
    lines and bytes of each split are summed first: a line's place is its place in
    the split plus what the splits before it hold.
    """
    split = ["file", "start"]
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
            (F.octet_length("value") + 1).cast("bigint").alias("bytes"),
        )
    )
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("_lines"), F.sum("bytes").alias("_bytes"))
    sizes = sizes.select(*split, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_lines", "_bytes")])
    within = Window.partitionBy(*split).orderBy("at")
    return lines.select(
        *split, "line", F.row_number().over(within).alias("_no"), (F.sum("bytes").over(within) - F.col("bytes")).alias("_offset")
    ).join(sizes, split).select(
        (F.col("_no") + F.col("_lines")).alias("line_no"), (F.col("_offset") + F.col("_bytes")).alias("offset"), "line"
    )


def export_lines(pairs: DataFrame, path: str | None = None, sep: str = "===") -> DataFrame:
    """``key===value`` lines for every record; written CRLF-terminated when a path is given."""
    lines = pairs.select(F.concat_ws(sep, F.col("key"), F.col("value").cast("string")).alias("line"))
    if path is not None:
        lines.write.mode("overwrite").option("lineSep", "\r\n").text(path)
    return lines


def export_key_values(pairs: DataFrame, path: str, sep: str = "===") -> None:
    """Write every ``key, value`` record of every part as a CRLF-terminated text line."""
    export_lines(pairs, path, sep)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write rejected rows (with their reason) as Parquet, replacing the old set."""
    rows.write.mode("overwrite").parquet(path)
