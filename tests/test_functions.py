"""Fixed cases for the column expressions: host rule, fingerprint, bytes, charsets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from webreach.functions.bytes import key_bound, key_prefix, key_time, key_uid, utf8_text
from webreach.functions.fingerprint import uid_fingerprint
from webreach.functions.hosts import url_host
from webreach.functions.timebounds import millis_between, ntz_literal, window_bounds
from webreach.sources.counts import unpack_count_keys

# Invented URLs covering the host rule's cases; the credentials are made up for the test.
HOST_CASES = [
    ("https://a.example:8443/x?y=1#z", "a.example"),
    ("a.example:8080", "a.example"),
    ("http://u:p@a.example/", "a.example"),
    ("http://a.example?q=1", "a.example"),
    ("http://a.example/100%", "a.example"),
    ("httpS://a.example/", "a.example"),
    ("http://WWW.A.Example/", "WWW.A.Example"),
    ("http://a.example./", "a.example."),
    ("http://a_b.example/", "a_b.example"),
    ("http://a,b.example/", "a,b.example"),
    ("http://bücher.example/", "bücher.example"),
    ("http://[::1]:80/", "[::1]"),
    ("HTTP://a.example/", "HTTP"),
    ("ftp://a.example/", "ftp"),
    ("/path", ""),
    ("//a.example/x", ""),
    ("", ""),
    ("http://a.example/ \t\n", "a.example"),
    ("http://a.example\x00", "a.example"),
    ("http://a.example/a b", "a.example"),
    ("http://a.example/" + "q" * 3000, "a.example"),
    ("httpbin.example/x", None),
    ("httpx://a.example/", None),
    ("about:blank", None),
    ("javascript:void(0)", None),
    ("http://a.example:xx/", None),
    ("http://a.example:-1/", None),
    (None, None),
]


def test_host_rule(spark):
    df = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(HOST_CASES)], "i int, url string")
    got = {r.i: r.host for r in df.select("i", url_host(F.col("url")).alias("host")).collect()}
    assert [got[i] for i in range(len(HOST_CASES))] == [h for _, h in HOST_CASES]


FINGERPRINTS = [
    ("", 0),
    ("a", 97),
    ("ab", 12805),
    ("user-1234567890", 1733661013),
    ("\U0001F600", 7308599),
    ("36c9b56f1f49", 77481226),
    ("df99d1ab1483", 77481226),
]


def brute_force_fingerprint(uid: str) -> int:
    units = uid.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (h * 131 + int.from_bytes(units[i : i + 2], "big")) % 2**31
    return h


def test_fingerprint_fixed_cases(spark):
    df = spark.createDataFrame(FINGERPRINTS, "uid string, expected long")
    for row in df.select("expected", uid_fingerprint(F.col("uid")).alias("h")).collect():
        assert row.h == row.expected


def test_fingerprint_matches_brute_force_on_log(spark):
    from compare import data_dir

    ids = spark.read.parquet(f"{data_dir('odd')}/user_actions.parquet").select("uid").distinct()
    for row in ids.select("uid", uid_fingerprint(F.col("uid")).alias("h")).collect():
        assert row.h == brute_force_fingerprint(row.uid)


PACKED = [
    ("US,a.example", ("US", "a.example")),
    (",a.example", ("", "a.example")),
    ("US,a.example,", ("US", "a.example")),
    ("US,a.example,,,", ("US", "a.example")),
    ("US,", None),
    (",", None),
    ("US", None),
    ("US,,", None),
    ("US,a,b", None),
    ("", None),
]


def test_unpack_count_keys(spark):
    df = spark.createDataFrame([(k, 7) for k, _ in PACKED], "key string, value int")
    got = {(r.nation, r.host) for r in unpack_count_keys(df).collect()}
    assert got == {v for _, v in PACKED if v is not None}


def test_row_key_decoding(spark):
    rows = [
        (bytearray.fromhex("010000018CC251F4007531"),),
        (bytearray.fromhex("010000018CC251F400"),),
        (bytearray.fromhex("02FFFFFFFFFFFFFFFF61"),),
    ]
    df = spark.createDataFrame(rows, "row_key binary")
    got = df.select(
        key_prefix(F.col("row_key")).alias("p"), key_time(F.col("row_key")).alias("ts"), key_uid(F.col("row_key")).alias("u")
    ).collect()
    assert (got[0].p, got[0].ts, got[0].u) == (1, dt.datetime(2024, 1, 1), "u1")
    assert (got[1].p, got[1].ts, got[1].u) == (1, dt.datetime(2024, 1, 1), "")
    assert (got[2].p, got[2].ts, got[2].u) == (2, dt.datetime(1969, 12, 31, 23, 59, 59, 999000), "a")


def test_key_bound_is_big_endian_signed():
    assert key_bound(1, 1704067200000).hex().upper() == "010000018CC251F400"
    assert key_bound(1, -1).hex().upper() == "01FFFFFFFFFFFFFFFF"


def test_utf8_replacement(spark):
    df = spark.createDataFrame([(bytearray.fromhex("61FF62"),), (bytearray(b"caf\xc3\xa9"),)], "v binary")
    assert [r.t for r in df.select(utf8_text(F.col("v")).alias("t")).collect()] == ["a�b", "café"]


def test_window_bounds():
    assert window_bounds(7, "2024-01-30 00:00:00") == (dt.datetime(2024, 1, 23), dt.datetime(2024, 1, 30))
    assert window_bounds(0, "2024-01-30")[0] == window_bounds(0, "2024-01-30")[1]
    with pytest.raises(ValueError):
        window_bounds(-1, "2024-01-30")


def test_millis_between_ignores_daylight_saving(spark):
    start, end = ntz_literal("2026-03-06 00:00:00"), ntz_literal("2026-03-08 02:53:23.437")
    assert spark.range(1).select(millis_between(start, end)).first()[0] == 183_203_437
