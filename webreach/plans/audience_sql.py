"""Reference SQL (DuckDB) for the audience jobs at their default parameters."""

from __future__ import annotations

from webreach.plans.report_sql import HOSTED_ACTIONS, WINDOW_30_DAYS, WINDOW_COUNTS, WINDOW_VISITS
from webreach.plans.saved_sql import UNPACKED_COUNT_KEYS

LIKELY_AGENTS = f"""WITH {WINDOW_VISITS},
days AS (SELECT uid, CAST(ts AS DATE) AS day FROM visits GROUP BY ALL HAVING count(DISTINCT hour(ts)) = 24),
agents AS (SELECT uid, count(*) AS full_days FROM days GROUP BY uid),
seen AS (SELECT DISTINCT uid, nation, host FROM visits)
SELECT a.uid, a.full_days, count(*) AS inflated FROM agents a JOIN seen s ON a.uid = s.uid GROUP BY ALL"""

# The last 7 days against the 7 days before them.
AUDIENCE_TURNOVER = f"""WITH {WINDOW_VISITS},
users AS (
  SELECT nation, host, uid, bool_or(ts >= TIMESTAMP '2026-03-25 00:00:00') AS here,
         bool_or(ts < TIMESTAMP '2026-03-25 00:00:00') AS earlier
  FROM visits WHERE ts >= TIMESTAMP '2026-03-18 00:00:00' GROUP BY ALL
)
SELECT nation, host, count(*) FILTER (here AND earlier) AS stayed, count(*) FILTER (NOT here) AS lost,
       count(*) FILTER (NOT earlier) AS gained
FROM users GROUP BY nation, host"""

RECONCILED_COUNTS = f"""WITH {WINDOW_COUNTS},
saved AS (SELECT nation, host, min(users) AS saved_min, max(users) AS saved_max FROM ({UNPACKED_COUNT_KEYS}) k GROUP BY ALL),
logged AS (SELECT nation, host, users AS log_users FROM counts WHERE host <> '')
SELECT coalesce(s.nation, l.nation) AS nation, coalesce(s.host, l.host) AS host, saved_min, saved_max, log_users
FROM saved s FULL OUTER JOIN logged l ON s.nation = l.nation AND s.host = l.host
WHERE saved_min IS DISTINCT FROM log_users OR saved_max IS DISTINCT FROM log_users"""

# Pairs of hosts with more than 10 common users.
AUDIENCE_OVERLAP = f"""WITH {WINDOW_VISITS},
audience AS (SELECT DISTINCT nation, host, uid FROM visits WHERE host <> ''),
sizes AS (SELECT nation, host, count(*) AS users FROM audience GROUP BY ALL),
pairs AS (
  SELECT a.nation, a.host AS host_a, b.host AS host_b, count(*) AS shared
  FROM audience a JOIN audience b ON a.nation = b.nation AND a.uid = b.uid AND a.host < b.host
  GROUP BY ALL HAVING count(*) > 10
)
SELECT p.*, shared / (a.users + b.users - shared) AS similarity
FROM pairs p JOIN sizes a ON a.nation = p.nation AND a.host = host_a
             JOIN sizes b ON b.nation = p.nation AND b.host = host_b"""

# Sessions end after half an hour without a visit.
VISIT_SESSIONS = f"""WITH {HOSTED_ACTIONS},
visits AS (
  SELECT DISTINCT ts, uid, nation, url, replace(host, ',', '') AS host
  FROM hosted WHERE nation IS NOT NULL AND host IS NOT NULL AND {WINDOW_30_DAYS}
),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS starts FROM visits
),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT uid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS visits, count(DISTINCT host) AS hosts
FROM numbered GROUP BY uid, n"""

# The 4 weeks before 1 April 2026, numbered from 1.
_WEEKLY = f"""{WINDOW_VISITS},
weekly AS (
  SELECT DISTINCT nation, host, uid, CAST(floor(epoch(ts - TIMESTAMP '2026-03-04') / 604800) AS INTEGER) + 1 AS week
  FROM visits WHERE ts >= TIMESTAMP '2026-03-04'
)"""

RETENTION_COHORTS = f"""WITH {_WEEKLY},
firsts AS (SELECT nation, host, uid, min(week) AS first_week FROM weekly GROUP BY ALL),
sizes AS (SELECT nation, host, first_week, count(*) AS users FROM firsts GROUP BY ALL),
rows AS (SELECT *, unnest(range(0, 5 - first_week)) AS weeks_later FROM sizes)
SELECT r.nation, r.host, r.first_week, CAST(r.weeks_later AS INTEGER) AS weeks_later, r.users,
       count(w.uid) AS returned, count(w.uid) / r.users AS rate
FROM rows r JOIN firsts f ON f.nation = r.nation AND f.host = r.host AND f.first_week = r.first_week
LEFT JOIN weekly w ON w.nation = f.nation AND w.host = f.host AND w.uid = f.uid AND w.week = r.first_week + r.weeks_later
GROUP BY r.nation, r.host, r.first_week, r.weeks_later, r.users"""

# Each hour of the 4 weeks before 1 April 2026 against the same hour of every week.
AUDIENCE_ANOMALIES = f"""WITH {WINDOW_VISITS},
hourly AS (
  SELECT nation, host, CAST(floor(epoch(ts - TIMESTAMP '2026-03-04') / 3600) AS INTEGER) AS h, count(DISTINCT uid) AS users
  FROM visits WHERE ts >= TIMESTAMP '2026-03-04' AND host <> '' GROUP BY ALL
),
slots AS (SELECT DISTINCT nation, host, h % 168 AS slot FROM hourly),
filled AS (
  SELECT s.nation, s.host, s.slot, w.week, coalesce(u.users, 0) AS users
  FROM slots s CROSS JOIN (SELECT unnest(range(4)) AS week) w
  LEFT JOIN hourly u ON u.nation = s.nation AND u.host = s.host AND u.h = s.slot + 168 * w.week
),
usual AS (SELECT *, median(users) OVER (PARTITION BY nation, host, slot) AS usual FROM filled),
spread AS (SELECT *, median(abs(users - usual)) OVER (PARTITION BY nation, host, slot) AS spread FROM usual)
SELECT TIMESTAMP '2026-03-04' + to_hours(CAST(slot + 168 * week AS BIGINT)) AS hour, nation, host, users, usual, spread
FROM spread WHERE abs(users - usual) > 3 * greatest(1, spread, sqrt(usual))"""
