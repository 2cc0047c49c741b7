"""Reference SQL (DuckDB) for the report jobs at their default parameters.

Each constant states, over the raw tables, what the job of the same topic
returns: top 100, 30 days, more than 1000 users, as of 2026-04-01 00:00. The
tests compare the Spark jobs with these.
"""

from __future__ import annotations

from webreach.functions.hosts import HOST_PATTERN

# Every logged visit with its host by the lenient rule (NULL when malformed).
HOSTED_ACTIONS = f"""
hosted AS (
  SELECT ts, uid, nation, url, logged_at,
         CASE WHEN regexp_matches(u, '{HOST_PATTERN}') THEN regexp_extract(u, '{HOST_PATTERN}', 1) END AS host
  FROM (SELECT *, regexp_replace(CASE WHEN url LIKE 'http%' THEN url ELSE 'http://' || url END,
                                 '[\\x00-\\x20]+$', '') AS u
        FROM user_actions) prepared
)"""

WINDOW_30_DAYS = "ts >= TIMESTAMP '2026-03-02 00:00:00' AND ts < TIMESTAMP '2026-04-01 00:00:00'"

# Countable visits of the 30-day window: nation and host present, commas removed.
WINDOW_VISITS = f"""{HOSTED_ACTIONS},
visits AS (
  SELECT ts, uid, replace(nation, ',', '') AS nation, replace(host, ',', '') AS host, logged_at
  FROM hosted WHERE nation IS NOT NULL AND host IS NOT NULL AND {WINDOW_30_DAYS}
)"""

WINDOW_COUNTS = f"""{WINDOW_VISITS},
counts AS (SELECT nation, host, count(DISTINCT uid) AS users FROM visits GROUP BY nation, host)"""

SCAN_LOOKBACK = f"SELECT ts, uid, nation, url, logged_at FROM user_actions WHERE {WINDOW_30_DAYS}"

EXTRACT_HOSTS = f"WITH {HOSTED_ACTIONS} SELECT ts, uid, nation, url, host FROM hosted"

MALFORMED_URLS = (
    f"WITH {HOSTED_ACTIONS} SELECT ts, uid, nation, url FROM hosted "
    f"WHERE url IS NOT NULL AND host IS NULL AND {WINDOW_30_DAYS}"
)

HOST_COUNTS = f"WITH {WINDOW_COUNTS} SELECT nation, host, users FROM counts"

RANK_HOSTS = f"""WITH {WINDOW_COUNTS}
SELECT nation, host, users, row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
FROM counts WHERE host <> ''"""

TOP_HOSTS_REPORT = f"""WITH {WINDOW_COUNTS}
SELECT nation, host, users, row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
FROM counts WHERE host <> '' AND users > 1000
QUALIFY rank <= 100"""

RANKED_NATIONS = f"SELECT DISTINCT nation FROM ({TOP_HOSTS_REPORT}) report"

RANKING_TEXT_LINES = f"""SELECT row_number() OVER (ORDER BY nation, rank) AS line_no,
       nation || ',' || host || ',' || CAST(users AS VARCHAR) AS line
FROM ({TOP_HOSTS_REPORT}) report"""

PACKED_COUNTS = f"WITH {WINDOW_COUNTS} SELECT nation || ',' || host AS key, CAST(users AS INTEGER) AS value FROM counts"

TIES_AT_CUT = f"""WITH {WINDOW_COUNTS},
ranked AS (SELECT nation, host, users, row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
           FROM counts WHERE host <> ''),
cut AS (SELECT nation, users AS cut_users FROM ranked WHERE rank = 100)
SELECT r.nation, r.host, r.users FROM ranked r JOIN cut ON r.nation = cut.nation
WHERE r.rank > 100 AND r.users = cut.cut_users AND r.users > 1000"""

THRESHOLD_PROFILE = f"""WITH {WINDOW_COUNTS}
SELECT nation, CAST(t.threshold AS INTEGER) AS threshold, count(*) FILTER (WHERE users > t.threshold) AS hosts
FROM counts CROSS JOIN (VALUES (1), (10), (100), (1000)) t(threshold)
WHERE host <> ''
GROUP BY nation, t.threshold"""

GLOBAL_TOP_HOSTS = f"""WITH {WINDOW_VISITS},
hosts AS (SELECT host, count(DISTINCT uid) AS users FROM visits WHERE host <> '' GROUP BY host)
SELECT host, users, row_number() OVER (ORDER BY users DESC, host) AS rank
FROM hosts WHERE users > 1000 QUALIFY rank <= 100"""

NATION_USER_COUNTS = f"""WITH {WINDOW_VISITS}
SELECT nation, count(DISTINCT uid) AS users, count(DISTINCT host) AS hosts FROM visits GROUP BY nation"""

# The report with the nation's distinct users (empty host included) and the host's share.
HOST_SHARE_OF_NATION = f"""WITH {WINDOW_COUNTS},
audience AS (SELECT nation, count(DISTINCT uid) AS nation_users FROM visits GROUP BY nation),
ranked AS (
  SELECT nation, host, users, row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
  FROM counts WHERE host <> '' AND users > 1000 QUALIFY rank <= 100
)
SELECT r.nation, r.host, r.users, r.rank, a.nation_users, CAST(r.users AS DOUBLE) / a.nation_users AS share
FROM ranked r JOIN audience a ON r.nation = a.nation"""

# Users with countable visits under two or more nations in the window.
MULTI_NATION_USERS = f"""WITH {WINDOW_VISITS},
per_nation AS (SELECT uid, nation, count(*) AS visits FROM visits GROUP BY uid, nation),
per_user AS (SELECT uid, count(*) AS n_nations FROM per_nation GROUP BY uid HAVING count(*) >= 2)
SELECT p.uid, p.nation, p.visits, u.n_nations FROM per_nation p JOIN per_user u ON p.uid = u.uid"""

MULTI_WINDOW_TOP_HOSTS = f"""WITH {HOSTED_ACTIONS},
visits AS (
  SELECT ts, uid, replace(nation, ',', '') AS nation, replace(host, ',', '') AS host
  FROM hosted WHERE nation IS NOT NULL AND host IS NOT NULL
),
counts AS (
  SELECT d.days, nation, host, count(DISTINCT uid) AS users
  FROM visits JOIN (VALUES (1), (7), (30)) d(days)
    ON ts >= TIMESTAMP '2026-04-01 00:00:00' - d.days * INTERVAL 1 DAY AND ts < TIMESTAMP '2026-04-01 00:00:00'
  GROUP BY d.days, nation, host
)
SELECT CAST(days AS INTEGER) AS days, nation, host, users,
       row_number() OVER (PARTITION BY days, nation ORDER BY users DESC, host) AS rank
FROM counts WHERE host <> '' AND users > 1000 QUALIFY rank <= 100"""

RANK_MOVERS = f"""WITH {HOSTED_ACTIONS},
visits AS (
  SELECT ts, uid, replace(nation, ',', '') AS nation, replace(host, ',', '') AS host
  FROM hosted WHERE nation IS NOT NULL AND host IS NOT NULL
),
now AS (
  SELECT nation, host, users, row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
  FROM (SELECT nation, host, count(DISTINCT uid) AS users FROM visits
        WHERE ts >= TIMESTAMP '2026-03-02 00:00:00' AND ts < TIMESTAMP '2026-04-01 00:00:00' GROUP BY ALL) c
  WHERE host <> '' AND users > 1000 QUALIFY rank <= 100
),
before AS (
  SELECT nation, host, users, row_number() OVER (PARTITION BY nation ORDER BY users DESC, host) AS rank
  FROM (SELECT nation, host, count(DISTINCT uid) AS users FROM visits
        WHERE ts >= TIMESTAMP '2026-03-01 00:00:00' AND ts < TIMESTAMP '2026-03-31 00:00:00' GROUP BY ALL) c
  WHERE host <> '' AND users > 1000 QUALIFY rank <= 100
)
SELECT coalesce(n.nation, b.nation) AS nation, coalesce(n.host, b.host) AS host,
       n.rank AS rank_now, n.users AS users_now, b.rank AS rank_before, b.users AS users_before,
       b.rank - n.rank AS change
FROM now n FULL OUTER JOIN before b ON n.nation = b.nation AND n.host = b.host"""

RUN_COUNTERS = f"""WITH {WINDOW_COUNTS},
report AS (SELECT * FROM ({TOP_HOSTS_REPORT}) r)
SELECT
  (SELECT count(*) FROM user_actions) AS rows_read,
  (SELECT count(*) FROM hosted WHERE {WINDOW_30_DAYS}) AS rows_in_window,
  (SELECT count(*) FROM hosted WHERE {WINDOW_30_DAYS} AND url IS NULL) AS null_url,
  (SELECT count(*) FROM hosted WHERE {WINDOW_30_DAYS} AND url IS NOT NULL AND host IS NULL) AS malformed_url,
  (SELECT count(*) FROM hosted WHERE {WINDOW_30_DAYS} AND nation IS NULL) AS null_nation,
  (SELECT count(*) FROM hosted WHERE {WINDOW_30_DAYS} AND nation IS NOT NULL AND host IS NOT NULL) AS visits,
  (SELECT count(*) FROM counts) AS groups,
  (SELECT count(*) FROM report) AS ranked,
  (SELECT count(DISTINCT nation) FROM report) AS nations_ranked"""
