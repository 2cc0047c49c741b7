"""The ranking job run alone on saved count records (``count_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webreach.functions.timebounds import DEFAULT_AS_OF
from webreach.operators import ranking
from webreach.plans.report import DAYS, THRESHOLD, TOP_N, AsOf, window_counts
from webreach.session import table_path, tables_dir
from webreach.sinks.files import export_lines, write_counts, write_quarantine, write_report
from webreach.sources import counts as count_source


def count_records(spark: SparkSession, tables: str, fmt: str = "parquet") -> DataFrame:
    return count_source.read_count_records(spark, table_path(tables, "count_records"), fmt)


def unpack_count_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Packed ``nation,host`` keys split into typed columns; other keys dropped."""
    return count_source.unpack_count_keys(count_records(spark, tables))


def count_record_rejects(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Saved records whose key does not unpack, quarantined without failing the job."""
    rejects = count_source.count_record_rejects(count_records(spark, tables))
    if quarantine is not None:
        write_quarantine(rejects, quarantine)
    return rejects


def rank_saved_counts(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    threshold: int = THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank each nation's top hosts from saved records; each record is a candidate.

    A (nation, host) saved in several records can be ranked several times,
    as the original ranking job did with several exports read together.
    """
    report = ranking.top_hosts(count_source.unpack_count_keys(count_records(spark, tables)), top_n, threshold)
    if out_dir is not None:
        write_report(report, out_dir)
    return report


def ranked_nations_from_saved_counts(
    spark: SparkSession, tables: str, top_n: int = TOP_N, threshold: int = THRESHOLD
) -> DataFrame:
    """Nations with at least one ranked host in the saved-records ranking."""
    return ranking.ranked_nations(rank_saved_counts(spark, tables, top_n, threshold))


def export_count_records(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Every saved record as a ``key===value`` line; files use CRLF line ends."""
    return export_lines(count_records(spark, tables), path)


def report_through_saved_counts(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = ranking.DEFAULT_THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """The report as two jobs: one saves the window's counts, the other ranks from the saved files alone.

    The counts go to ``out_dir/counts`` as SequenceFiles, the ranking lines and
    the nation list beside them. Each run replaces what the one before it left
    there. Every folder of tables has an ``out_dir`` of its own by default.
    """
    out_dir = out_dir or tables_dir(spark, "report_through_saved_counts", tables)
    write_counts(window_counts(spark, tables, days, as_of), f"{out_dir}/counts", "sequence")
    report = ranking.top_hosts(count_source.read_counts(spark, f"{out_dir}/counts", "sequence"), top_n, threshold)
    write_report(report, out_dir)
    return report
