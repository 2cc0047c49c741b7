"""webreach: web-audience analytics over action logs, as Spark jobs.

Given a log of page visits, webreach selects a look-back window, reads the host
of each URL, counts distinct users per nation and host, and ranks each
nation's most popular hosts above a minimum audience. It also reads exports of
the wide-column action store, saves and reloads packed counts, sets malformed
input aside, writes text reports, and keeps daily and streaming counts.

Modules:

- ``functions``: column expressions (host rule, fingerprints, bytes, times).
- ``sources``: readers of the action log, cell exports, saved counts, legacy values.
- ``operators``: DataFrame-to-DataFrame steps (counting, ranking, quality, ...).
- ``plans``: whole jobs over a folder of tables, one function per report.
- ``streaming``: Structured Streaming jobs over the same data.
- ``sinks``: writers of counts, rankings, nation lists and exports.
"""
