"""Reference SQL (DuckDB) for the jobs over saved count records (top 100, more than 1000)."""

from __future__ import annotations

from webreach.plans.report_sql import WINDOW_COUNTS

_UNPACKED = """unpacked AS (
  SELECT key, value, rtrim(key, ',') AS k FROM count_records
)"""

UNPACKED_COUNT_KEYS = f"""WITH {_UNPACKED}
SELECT split_part(k, ',', 1) AS nation, split_part(k, ',', 2) AS host, CAST(value AS BIGINT) AS users
FROM unpacked WHERE length(k) - length(replace(k, ',', '')) = 1"""

COUNT_RECORD_REJECTS = f"""WITH {_UNPACKED}
SELECT key, value FROM unpacked WHERE length(k) - length(replace(k, ',', '')) <> 1"""

SAVED_COUNTS_RANKING = f"""SELECT nation, host, users,
       row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
FROM ({UNPACKED_COUNT_KEYS}) c WHERE users > 1000 QUALIFY rank <= 100"""

SAVED_COUNTS_NATIONS = f"SELECT DISTINCT nation FROM ({SAVED_COUNTS_RANKING}) r"

COUNT_RECORD_LINES = "SELECT key || '===' || CAST(value AS VARCHAR) AS line FROM count_records"

# The window's report above one user; keys without a host do not unpack.
REPORT_THROUGH_SAVED_COUNTS = f"""WITH {WINDOW_COUNTS}
SELECT nation, host, users, row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
FROM counts WHERE host <> '' AND users > 1 QUALIFY rank <= 100"""
