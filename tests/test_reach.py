"""Reach plans and audience overlap against brute force, with ids made up to visit every host."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from compare import shuffled_rows
from webreach.operators import reach

VISITS = "nation string, host string, uid string"


def made_up_visits(always: int) -> list[tuple[str, str, str]]:
    draw = random.Random(9)
    rows = []
    for nation, users in (("US", 400), ("fr", 60), ("", 5)):
        hosts = [f"h{k:02}.test" for k in range(40)]
        for k in range(users):
            rows += [(nation, host, f"u{k}") for host in draw.choices(hosts[: 5 + k % 35], weights=range(5 + k % 35, 0, -1), k=draw.randrange(1, 9))]
        rows += [(nation, host, f"always{k}") for k in range(always) for host in hosts]
    return [*rows, *rows[:50], ("US", "", "u1"), ("US", "h00.test", None)]


def audiences(rows):
    found = defaultdict(lambda: defaultdict(set))
    for nation, host, uid in rows:
        if host and uid is not None:
            found[nation][host].add(uid)
    return found


def greedy(rows, max_hosts):
    plan = set()
    for nation, hosts in audiences(rows).items():
        reached = set()
        for step in range(1, max_hosts + 1):
            host = min(hosts, key=lambda h: (-len(hosts[h] - reached), h))
            new = len(hosts[host] - reached)
            if not new:
                break
            reached |= hosts[host]
            plan.add((nation, step, host, new, len(reached)))
    return plan


def overlaps(rows, threshold):
    return {
        (nation, a, b, len(hosts[a] & hosts[b]), round(len(hosts[a] & hosts[b]) / len(hosts[a] | hosts[b]), 9))
        for nation, hosts in audiences(rows).items()
        for a, b in combinations(sorted(hosts), 2)
        if len(hosts[a] & hosts[b]) > threshold
    }


@pytest.mark.parametrize("max_hosts", [3, 12])
def test_reach_plan_matches_brute_force(spark, max_hosts):
    rows = made_up_visits(1)
    found = reach.reach_plan(spark.createDataFrame(rows, VISITS), max_hosts).collect()
    assert set(map(tuple, found)) == greedy(rows, max_hosts)
    assert len(found) == len(set(found))


@pytest.mark.parametrize(("always", "threshold"), [(1, 0), (1, 2), (3, 3), (6, 3), (2, 10)])
def test_overlap_matches_brute_force(spark, always, threshold):
    rows = made_up_visits(always)
    found = reach.audience_overlap(spark.createDataFrame(rows, VISITS), threshold).collect()
    assert {(*row[:4], round(row.similarity, 9)) for row in found} == overlaps(rows, threshold)
    assert len(found) == len(set(found))


def test_ids_on_every_host_pair_no_hosts_up(spark):
    """Without common users but ten ids that visit all of 3000 hosts, there is nothing to find, and no pair is formed."""
    ids, hosts = spark.range(10).selectExpr("concat('always', id) AS uid"), spark.range(3000).selectExpr("concat('h', id) AS host")
    own = hosts.selectExpr("host", "explode(sequence(1, 3)) AS k").selectExpr("host", "concat(host, '-', k) AS uid")
    visits = hosts.crossJoin(ids).unionByName(own).selectExpr("'US' AS nation", "host", "uid")
    assert reach.audience_overlap(visits, 10).count() == 0


def test_lookups_shuffle_no_row_for_each_pair_and_user(spark):
    """Of 12 ids that visit all of 100 hosts, each host sets 10 aside. The 4,950 pairs are not sent to each of these."""
    visits = spark.range(12).crossJoin(spark.range(100).toDF("host")).selectExpr("'US' AS nation", "concat('h', host) AS host", "concat('u', id) AS uid")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = reach.audience_overlap(visits, 10)
        rows = shuffled_rows(found)
        assert 4950 <= rows < 10 * 4950
        assert {(row.shared, row.similarity) for row in found.collect()} == {(12, 1.0)} and found.count() == 4950
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_empty_log(spark):
    visits = spark.createDataFrame([], VISITS)
    assert reach.reach_plan(visits, 3).count() == 0
    assert reach.audience_overlap(visits, 3).count() == 0
