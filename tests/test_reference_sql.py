"""Every job with a reference SQL statement returns exactly its rows (as a multiset).

The session runs in a non-UTC time zone on purpose: results must not depend on it.
"""

from __future__ import annotations

import re

import pytest

from compare import data_dir, diff, duckdb_rows, spark_rows
from webreach.plans import (
    cells,
    compat,
    compat_sql,
    history,
    report,
    report_sql,
)


#: Rankings that stay empty on small tables at the default threshold of 1000 users.
RANKED = [
    (report.top_hosts_report, report_sql.TOP_HOSTS_REPORT),
    (report.ranked_nations, report_sql.RANKED_NATIONS),
    (report.ranking_text_lines, report_sql.RANKING_TEXT_LINES),
    (report.ties_at_cut, report_sql.TIES_AT_CUT),
    (report.global_top_hosts, report_sql.GLOBAL_TOP_HOSTS),
    (report.multi_window_top_hosts, report_sql.MULTI_WINDOW_TOP_HOSTS),
    (report.host_share_of_nation, report_sql.HOST_SHARE_OF_NATION),
    (report.rank_movers, report_sql.RANK_MOVERS),
    (compat.top_hosts_compatible, compat_sql.COMPATIBLE_TOP_HOSTS),
    (cells.top_hosts_from_cells, None),
]


@pytest.mark.parametrize("job,sql", RANKED, ids=[job.__name__ for job, _ in RANKED])
def test_ranking_matches_reference_sql_at_a_low_threshold(spark, job, sql):
    folder = data_dir("sf0.01")
    got = spark_rows(job(spark, folder, top_n=5, threshold=2))
    assert got
    if sql is None:
        actions = cells.collect_host_counts_from_cells(spark, folder).where("host != '' AND users > 2").collect()
        best = {}
        for row in sorted(actions, key=lambda r: (-r.users, r.host)):
            best.setdefault(row.nation, []).append(row)
        expected = {(n, r.host, r.users, i) for n, rows in best.items() for i, r in enumerate(rows[:5], start=1)}
        assert set(got) == expected
        return
    lowered = re.sub(r"rank (<=|=|>) 100\b", r"rank \1 5", re.sub(r"users > 1000\b", "users > 2", sql))
    expected = duckdb_rows(lowered, folder)[1]
    assert got == expected, diff(got, expected)
