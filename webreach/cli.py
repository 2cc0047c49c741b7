"""Command-line runs of the batch jobs.

    python -m webreach report TABLES OUT_DIR TOP_N DAYS THRESHOLD [--as-of TIME]
    python -m webreach counts TABLES COUNTS_DIR DAYS [--as-of TIME] [--format parquet|packed]
    python -m webreach rank COUNTS_DIR OUT_DIR TOP_N THRESHOLD [--format parquet|packed|sequence]
    python -m webreach dump RECORDS OUT_DIR [--format parquet|sequence]

``report`` runs both halves and keeps the counts, the ranking file and the
nation list under OUT_DIR. ``counts`` runs the counting half alone and
``rank`` the ranking half alone, on counts saved earlier. ``dump`` writes
every saved record as a CRLF-terminated ``key===value`` line. Every command
replaces what an earlier run left in its output folder. Without ``--as-of``
the window ends at the current UTC time, read once at the start.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from webreach.operators import counting, ranking
from webreach.plans import report
from webreach.session import build_session
from webreach.sinks.files import export_key_values, write_counts, write_report
from webreach.sources.counts import read_count_records, read_counts


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="webreach", description="Web audience reports on Spark.")
    commands = top.add_subparsers(dest="command", required=True)

    run = commands.add_parser("report", help="count and rank: each nation's top hosts")
    run.add_argument("tables")
    run.add_argument("out_dir")
    run.add_argument("top_n", type=int)
    run.add_argument("days", type=int)
    run.add_argument("threshold", type=int)
    run.add_argument("--as-of", dest="as_of")

    count = commands.add_parser("counts", help="the counting half alone")
    count.add_argument("tables")
    count.add_argument("counts_dir")
    count.add_argument("days", type=int)
    count.add_argument("--as-of", dest="as_of")
    count.add_argument("--format", default="parquet", choices=["parquet", "packed"])

    rank = commands.add_parser("rank", help="the ranking half alone, on saved counts")
    rank.add_argument("counts_dir")
    rank.add_argument("out_dir")
    rank.add_argument("top_n", type=int)
    rank.add_argument("threshold", type=int)
    rank.add_argument("--format", default="parquet", choices=["parquet", "packed", "sequence"])

    dump = commands.add_parser("dump", help="saved records as key===value lines")
    dump.add_argument("records")
    dump.add_argument("out_dir")
    dump.add_argument("--format", default="parquet", choices=["parquet", "sequence"])
    return top


def run(argv: Sequence[str], spark: SparkSession | None = None) -> DataFrame:
    """Run one command and return what it wrote, read back or as computed."""
    args = parser().parse_args(list(argv))
    spark = spark or build_session(app_name=f"webreach-{args.command}")
    if args.command == "report":
        return report.top_hosts_report(
            spark, args.tables, args.top_n, args.days, args.threshold, args.as_of, args.out_dir
        )
    if args.command == "counts":
        counts = counting.collect_host_counts(report.actions_table(spark, args.tables), args.days, args.as_of)
        write_counts(counts, args.counts_dir, args.format)
        return spark.read.parquet(args.counts_dir)
    if args.command == "rank":
        ranked = ranking.top_hosts(read_counts(spark, args.counts_dir, args.format), args.top_n, args.threshold)
        write_report(ranked, args.out_dir)
        return ranked
    records = read_count_records(spark, args.records, args.format)
    export_key_values(records, args.out_dir)
    return spark.read.text(args.out_dir)


def main(argv: Sequence[str] | None = None) -> int:
    run(sys.argv[1:] if argv is None else argv)
    return 0
