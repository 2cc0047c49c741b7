"""Jobs over the wide-column store export (``action_cells``).

The store is read the way the original counting job scanned it: by the
window's row-key range under prefix 1, so the Parquet scan skips row groups
outside it, then cells are pivoted to one event per key and decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.functions.timebounds import DEFAULT_AS_OF
from webreach.operators import counting, ranking, referrals
from webreach.operators.history import write_days
from webreach.plans.report import DAYS, THRESHOLD, TOP_N, AsOf
from webreach.sources.tables import read_table
from webreach.sinks.files import write_counts, write_quarantine, write_report
from webreach.sources import cells as cell_source


def cells_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "action_cells")


def scan_key_range(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Cells of prefix 1 whose key time lies in the window, all columns unchanged."""
    return cell_source.scan_key_range(cells_table(spark, tables), days, as_of)


def pivot_cells(spark: SparkSession, tables: str) -> DataFrame:
    """One row per row key with its newest nation and URL cells, decoded."""
    return cell_source.pivot_cells(cells_table(spark, tables))


def decode_row_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Each row key of 9 bytes or more decoded into prefix, event time and user id."""
    return cell_source.decode_row_keys(cells_table(spark, tables))


def short_row_keys(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Row keys too short to decode, with their length and cell count."""
    bad = cell_source.short_row_keys(cells_table(spark, tables))
    if quarantine is not None:
        write_quarantine(bad, quarantine)
    return bad


def hidden_cell_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Cell versions below the newest of their column, which readers never see."""
    return cell_source.hidden_cell_versions(cells_table(spark, tables))


def cells_to_actions(
    spark: SparkSession, tables: str, out: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The typed action table, one row per event key.

    With ``out`` the table is written partitioned by the UTC date of ``ts``;
    a rerun replaces exactly the dates it writes (dynamic partition
    overwrite). With ``quarantine`` keys shorter than 9 bytes are set aside.
    """
    cells = cells_table(spark, tables)
    actions = cell_source.cells_to_actions(cells)
    if quarantine is not None:
        write_quarantine(cell_source.short_row_keys(cells), quarantine)
    if out is None:
        return actions
    write_days(actions.withColumn("day", F.to_date("ts")), out)
    return spark.read.parquet(out).select("ts", "uid", "nation", "url", "logged_at")


def collect_host_counts_from_cells(
    spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF, counts_path: str | None = None
) -> DataFrame:
    """The counting job over the store export: distinct users per nation and host."""
    events = cell_source.window_actions_from_cells(cells_table(spark, tables), days, as_of)
    counts = counting.count_users(counting.to_visits(events))
    if counts_path is not None:
        write_counts(counts, counts_path)
        return spark.read.parquet(counts_path)
    return counts


def host_referrals(spark: SparkSession, tables: str, days: int = DAYS, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Which hosts send users to which other hosts, per nation, from the referrers that only the store keeps."""
    return referrals.host_referrals(cells_table(spark, tables), days, as_of)


def top_hosts_from_cells(
    spark: SparkSession,
    tables: str,
    top_n: int = TOP_N,
    days: int = DAYS,
    threshold: int = THRESHOLD,
    as_of: AsOf = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """The report as the original jobs ran it: key-range scan, decode, count, rank."""
    counts = collect_host_counts_from_cells(
        spark, tables, days, as_of, counts_path=None if out_dir is None else f"{out_dir}/counts"
    )
    report = ranking.top_hosts(counts, top_n, threshold)
    if out_dir is not None:
        write_report(report, out_dir)
    return report
