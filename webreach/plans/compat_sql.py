"""Reference SQL (DuckDB) for the fingerprint and carried-field jobs (30 days to 2026-04-01)."""

from __future__ import annotations

from webreach.plans.report_sql import HOSTED_ACTIONS, WINDOW_30_DAYS

# The 31-bit fingerprint: h = h * 131 + unit over the UTF-16 code units of the
# id; a character above U+FFFF contributes its two surrogate units.
USER_FINGERPRINTS = """fingerprints AS (
  SELECT uid, list_reduce(
           list_prepend(CAST(0 AS BIGINT), flatten(list_transform(range(1, length(uid) + 1), lambda i:
             CASE WHEN unicode(substr(uid, i, 1)) > 65535
                  THEN [CAST(55296 + ((unicode(substr(uid, i, 1)) - 65536) >> 10) AS BIGINT),
                        CAST(56320 + ((unicode(substr(uid, i, 1)) - 65536) & 1023) AS BIGINT)]
                  ELSE [CAST(unicode(substr(uid, i, 1)) AS BIGINT)] END))),
           lambda h, u: (h * 131 + u) % 2147483648) AS uid_hash
  FROM (SELECT DISTINCT uid FROM user_actions) ids
)"""

FINGERPRINT_USERS = f"WITH {USER_FINGERPRINTS} SELECT uid, uid_hash FROM fingerprints"

HASH_COLLISIONS = f"""WITH {USER_FINGERPRINTS}
SELECT uid_hash, count(*) AS n_uids, list_sort(list(uid)) AS uids
FROM fingerprints GROUP BY uid_hash HAVING count(*) >= 2"""

HASHED_HOST_COUNTS = f"""WITH {HOSTED_ACTIONS}, {USER_FINGERPRINTS},
visits AS (
  SELECT uid, replace(nation, ',', '') AS nation, replace(host, ',', '') AS host
  FROM hosted WHERE nation IS NOT NULL AND host IS NOT NULL AND {WINDOW_30_DAYS}
)
SELECT nation, host, count(DISTINCT uid_hash) AS users
FROM visits JOIN fingerprints USING (uid) GROUP BY nation, host"""

CARRIED_VISITS = f"""carried AS (
  SELECT ts, uid,
         last_value(nation IGNORE NULLS) OVER day_order AS nation,
         last_value(host IGNORE NULLS) OVER day_order AS host
  FROM hosted WHERE {WINDOW_30_DAYS}
  WINDOW day_order AS (PARTITION BY CAST(ts AS DATE)
                       ORDER BY ts ASC NULLS FIRST, uid ASC NULLS FIRST, nation ASC NULLS FIRST, url ASC NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CARRY_FORWARD_VISITS = f"WITH {HOSTED_ACTIONS}, {CARRIED_VISITS} SELECT ts, uid, nation, host FROM carried"

COMPATIBLE_TOP_HOSTS = f"""WITH {HOSTED_ACTIONS}, {CARRIED_VISITS}, {USER_FINGERPRINTS},
counts AS (
  SELECT replace(nation, ',', '') AS nation, replace(host, ',', '') AS host, count(DISTINCT uid_hash) AS users
  FROM carried JOIN fingerprints USING (uid)
  WHERE nation IS NOT NULL AND host IS NOT NULL
  GROUP BY 1, 2
)
SELECT nation, host, users, row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
FROM counts WHERE host <> '' AND users > 1000 QUALIFY rank <= 100"""
