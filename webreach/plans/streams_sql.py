"""Reference SQL (DuckDB) for the final tables of the streaming jobs (lateness 2 days)."""

from __future__ import annotations

from webreach.plans.report_sql import HOSTED_ACTIONS

CLEAN_ACTIONS = f"""WITH {HOSTED_ACTIONS}
SELECT DISTINCT ts, uid, nation, url, logged_at FROM hosted
WHERE nation IS NOT NULL AND url IS NOT NULL AND host IS NOT NULL"""

_ACCEPTED_DAILY_VISITS = f"""{HOSTED_ACTIONS},
accepted AS (
  SELECT CAST(ts AS DATE) AS day, replace(nation, ',', '') AS nation, replace(host, ',', '') AS host, uid
  FROM hosted
  WHERE nation IS NOT NULL AND host IS NOT NULL AND logged_at < CAST(ts AS DATE) + INTERVAL 3 DAY
)"""

DAILY_STREAM_COUNTS = f"""WITH {_ACCEPTED_DAILY_VISITS}
SELECT day, nation, host, count(DISTINCT uid) AS users FROM accepted GROUP BY ALL"""

DAILY_STREAM_TOP_HOSTS = f"""WITH {_ACCEPTED_DAILY_VISITS},
counts AS (SELECT day, nation, host, count(DISTINCT uid) AS users FROM accepted GROUP BY ALL)
SELECT day, nation, host, users, row_number() OVER (PARTITION BY day, nation ORDER BY users DESC, host) AS rank
FROM counts WHERE host <> '' AND users > 10 QUALIFY rank <= 100"""

DAILY_STREAM_NATIONS = f"SELECT DISTINCT day, nation FROM ({DAILY_STREAM_TOP_HOSTS}) ranked"

LATE_STREAM_ROWS = """SELECT ts, uid, nation, url, logged_at, CAST(ts AS DATE) AS day FROM user_actions
WHERE logged_at >= CAST(ts AS DATE) + INTERVAL 3 DAY"""

MALFORMED_STREAM_ROWS = f"""WITH {HOSTED_ACTIONS}
SELECT ts, uid, nation, url, logged_at FROM hosted WHERE url IS NOT NULL AND host IS NULL"""

HOURLY_NATION_USERS = """SELECT date_trunc('hour', ts) AS hour, replace(nation, ',', '') AS nation, count(DISTINCT uid) AS users
FROM user_actions
WHERE nation IS NOT NULL AND logged_at < date_trunc('hour', ts) + INTERVAL 1 HOUR + INTERVAL 2 DAY
GROUP BY ALL"""
