"""Referrals against a plain-Python reading of the cells, and on cells made up for the test."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from compare import data_dir
from webreach.functions.bytes import key_bound
from webreach.functions.hosts import HOST_PATTERN, TRAILING_BLANKS
from webreach.functions.timebounds import epoch_millis
from webreach.operators.referrals import host_referrals
from webreach.plans import cells

CELLS = "row_key binary, family string, qualifier string, version bigint, value binary"
LOW, HIGH = dt.datetime(2026, 3, 2), dt.datetime(2026, 4, 1)


def host(url: str) -> str | None:
    found = re.match(HOST_PATTERN, (url if url.startswith("http") else "http://" + url).rstrip(TRAILING_BLANKS))
    return found and found[1].replace(",", "")


def brute_force(rows) -> dict:
    newest: dict = {}
    for key, family, qualifier, version, value in rows:
        if family == "ua" and len(key) >= 9 and key_bound(1, epoch_millis(LOW)) <= bytes(key) < key_bound(1, epoch_millis(HIGH)):
            slot = newest.setdefault(bytes(key), {})
            slot[qualifier] = max(slot.get(qualifier, (version, b"")), (version, bytes(value)))
    users: dict = {}
    for key, slot in newest.items():
        if {"nt", "url", "ref"} <= slot.keys():
            nation, url, referrer = (slot[q][1].decode("utf-8", "replace") for q in ("nt", "url", "ref"))
            at, sender = host(url), host(referrer)
            if at and sender and at != sender:
                users.setdefault((nation.replace(",", ""), at, sender), set()).add(key[9:].decode("utf-8", "replace"))
    return {group: len(found) for group, found in users.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_referrals_match_brute_force(spark, scale):
    folder = data_dir(scale)
    want = brute_force(spark.read.parquet(f"{folder}/action_cells.parquet").collect())
    got = cells.host_referrals(spark, folder).collect()
    assert {(r.nation, r.host, r.from_host): r.users for r in got} == want
    assert len(got) == len(want) > 0
    counts = {(r.nation, r.host): r.users for r in cells.collect_host_counts_from_cells(spark, folder).collect()}
    assert all(r.users <= counts[r.nation, r.host] for r in got)


def test_newest_referrer_counts_once_per_user(spark):
    rows = []

    def visit(uid: str, minute: int, url: str, *referrers: str) -> None:
        key = key_bound(1, epoch_millis(LOW + dt.timedelta(minutes=minute))) + uid.encode()
        rows.extend([(key, "ua", "nt", 1, b"U,S"), (key, "ua", "url", 1, url.encode())])
        rows.extend((key, "ua", "ref", version, referrer.encode()) for version, referrer in enumerate(referrers))

    visit("a", 1, "http://shop.com/1", "http://old.com", "http://news.com/x")
    visit("a", 2, "http://shop.com/2", "http://news.com/y")
    visit("b", 3, "http://shop.com/", "http://News.com/")
    visit("c", 4, "http://shop.com/", "http://shop.com/1")
    visit("d", 5, "http://shop.com/")
    visit("e", 6, "http://shop.com/", "http://a b:x/")
    visit("f", 7, "/path", "http://news.com/")
    visit("g", 8, "http://shop.com/", "")
    table = spark.createDataFrame(rows + rows, CELLS)
    got = sorted(tuple(r) for r in host_referrals(table, 30, HIGH).collect())
    assert got == [("US", "shop.com", "News.com", 1), ("US", "shop.com", "news.com", 1)]
    assert host_referrals(table.limit(0), 30, HIGH).count() == 0
