"""Reference SQL (DuckDB) for the cell-export jobs that need no text decoding."""

from __future__ import annotations

import datetime as dt

from webreach.functions.bytes import key_bound
from webreach.functions.timebounds import epoch_millis

# Row-key bounds of the 30-day window before 2026-04-01 under prefix 1.
_LO = key_bound(1, epoch_millis(dt.datetime(2026, 3, 2))).hex().upper()
_HI = key_bound(1, epoch_millis(dt.datetime(2026, 4, 1))).hex().upper()

KEY_RANGE_CELLS = f"""SELECT row_key, family, qualifier, version, value FROM action_cells
WHERE row_key >= unhex('{_LO}') AND row_key < unhex('{_HI}')"""

SHORT_ROW_KEYS = """SELECT row_key, CAST(octet_length(row_key) AS INTEGER) AS key_bytes, count(*) AS cells
FROM (SELECT DISTINCT row_key, family, qualifier, version FROM action_cells WHERE octet_length(row_key) < 9) c
GROUP BY row_key"""

HIDDEN_CELL_VERSIONS = """SELECT DISTINCT c.row_key, c.family, c.qualifier, c.version, c.value, m.newest_version
FROM action_cells c
JOIN (SELECT row_key, family, qualifier, max(version) AS newest_version FROM action_cells GROUP BY ALL) m
  ON c.row_key = m.row_key AND c.family = m.family AND c.qualifier = m.qualifier
WHERE c.version < m.newest_version"""
