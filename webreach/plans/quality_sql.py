"""Reference SQL (DuckDB) for the data-quality jobs."""

from __future__ import annotations

from webreach.plans.report_sql import HOSTED_ACTIONS, WINDOW_30_DAYS

_ASCII_UPPER = "translate({x}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
_ASCII_LOWER = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

VALIDATED_ACTIONS = f"""WITH {HOSTED_ACTIONS}
SELECT ts, uid, nation, url, logged_at,
       CASE WHEN row_number() OVER (PARTITION BY ts, uid, nation, url, logged_at) > 1 THEN 'repeat'
            WHEN nation IS NULL THEN 'null_nation'
            WHEN url IS NULL THEN 'null_url'
            WHEN host IS NULL THEN 'malformed_url' END AS reason
FROM hosted"""

DEDUPED_ACTIONS = """SELECT ts, uid, nation, url, min(logged_at) AS logged_at
FROM user_actions GROUP BY ts, uid, nation, url"""

LATE_ACTIONS = """SELECT ts, uid, nation, url, logged_at, run_at, epoch_ms(logged_at) - epoch_ms(run_at) AS delay_ms
FROM (SELECT *, CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS run_at FROM user_actions) a
WHERE logged_at >= run_at"""

LATE_RESTATEMENT = f"""WITH {HOSTED_ACTIONS},
visits AS (
  SELECT uid, replace(nation, ',', '') AS nation, replace(host, ',', '') AS host, logged_at
  FROM hosted WHERE nation IS NOT NULL AND host IS NOT NULL AND {WINDOW_30_DAYS}
),
now AS (SELECT nation, host, count(DISTINCT uid) AS users FROM visits GROUP BY ALL),
seen AS (SELECT nation, host, count(DISTINCT uid) AS users FROM visits
         WHERE logged_at < TIMESTAMP '2026-04-01 00:00:00' GROUP BY ALL)
SELECT n.nation, n.host, coalesce(s.users, 0) AS users_seen, n.users AS users_now,
       n.users - coalesce(s.users, 0) AS delta
FROM now n LEFT JOIN seen s ON n.nation = s.nation AND n.host = s.host
WHERE n.users <> coalesce(s.users, 0)"""

NATION_CODE_VARIANTS = f"""SELECT norm_nation, list_sort(list(DISTINCT nation)) AS variants, count(*) AS rows
FROM (SELECT nation, regexp_replace({_ASCII_UPPER.format(x='nation')}, '[,\\x00-\\x20]', '', 'g') AS norm_nation
      FROM user_actions WHERE nation IS NOT NULL) n
GROUP BY norm_nation HAVING count(DISTINCT nation) >= 2"""

HOST_CASE_VARIANTS = f"""WITH {HOSTED_ACTIONS},
hosts AS (SELECT replace(host, ',', '') AS host, uid FROM hosted WHERE host IS NOT NULL)
SELECT norm_host, list_sort(list(DISTINCT host)) AS variants, count(DISTINCT uid) AS users
FROM (SELECT host, uid, rtrim({_ASCII_LOWER.format(x='host')}, '.') AS norm_host FROM hosts) h
GROUP BY norm_host HAVING count(DISTINCT host) >= 2"""
