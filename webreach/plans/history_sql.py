"""Reference SQL (DuckDB) for the daily and history jobs."""

from __future__ import annotations

from webreach.plans.report_sql import HOSTED_ACTIONS, WINDOW_VISITS

DAILY_HOST_USERS = f"""WITH {WINDOW_VISITS}
SELECT CAST(ts AS DATE) AS day, nation, host, count(DISTINCT uid) AS users FROM visits GROUP BY ALL"""

HOURLY_HOST_USERS = f"""WITH {WINDOW_VISITS}
SELECT date_trunc('hour', ts) AS hour, nation, host, count(DISTINCT uid) AS users FROM visits GROUP BY ALL"""

# Visits of March 2026, the days the daily store loads by default.
_MARCH_VISITS = f"""{HOSTED_ACTIONS},
march AS (
  SELECT CAST(ts AS DATE) AS day, replace(nation, ',', '') AS nation, replace(host, ',', '') AS host, uid
  FROM hosted
  WHERE nation IS NOT NULL AND host IS NOT NULL
    AND ts >= TIMESTAMP '2026-03-01 00:00:00' AND ts < TIMESTAMP '2026-04-01 00:00:00'
)"""

DAILY_USER_SETS = f"WITH {_MARCH_VISITS} SELECT DISTINCT day, nation, host, uid FROM march"

# Daily report (top 100, one day, more than 10 users) for each midnight from 2 March to 1 April 2026.
BACKFILLED_DAILY_RANKINGS = f"""WITH {_MARCH_VISITS},
counts AS (
  SELECT CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS as_of, nation, host, count(DISTINCT uid) AS users
  FROM march GROUP BY ALL
)
SELECT as_of, nation, host, users,
       row_number() OVER (PARTITION BY as_of, nation ORDER BY users DESC, host) AS rank
FROM counts WHERE host <> '' AND users > 10 QUALIFY rank <= 100"""

RANK_STREAKS = f"""WITH backfill AS ({BACKFILLED_DAILY_RANKINGS}),
listed AS (SELECT DISTINCT nation, host, as_of FROM backfill),
islands AS (
  SELECT *, as_of - row_number() OVER (PARTITION BY nation, host ORDER BY as_of) * INTERVAL 1 DAY AS island
  FROM listed
),
runs AS (SELECT nation, host, island, count(*) AS len, min(as_of) AS start FROM islands GROUP BY ALL),
ordered AS (
  SELECT *, sum(len) OVER (PARTITION BY nation, host) AS total,
         row_number() OVER (PARTITION BY nation, host ORDER BY len DESC, start) AS pick
  FROM runs
)
SELECT nation, host, CAST(len AS INTEGER) AS streak, start AS streak_start, CAST(total AS INTEGER) AS days_listed
FROM ordered WHERE pick = 1"""

# Distinct users of the 30 days before each midnight from 2 March to 1 April 2026.
ROLLING_HOST_USERS = f"""WITH {HOSTED_ACTIONS},
days AS (
  SELECT DISTINCT replace(nation, ',', '') AS nation, replace(host, ',', '') AS host, uid, CAST(ts AS DATE) AS day
  FROM hosted WHERE nation IS NOT NULL AND host IS NOT NULL
),
reports AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-04-01', INTERVAL 1 DAY)) AS as_of)
SELECT as_of, nation, host, count(DISTINCT uid) AS users
FROM reports JOIN days ON day < as_of AND day >= as_of - INTERVAL 30 DAY GROUP BY ALL"""
