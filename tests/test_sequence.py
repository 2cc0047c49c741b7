"""Positions and carried values on inputs of many range slices, against plain windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import shuffled_rows, spark_rows
from webreach.operators.approx import approx_users
from webreach.operators.sequence import fill_forward, positions
from webreach.sources.counts import unpack_count_keys


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_large_groups_equal_plain_windows(spark, reuse):
    rows = spark.range(200_000).select(
        (F.col("id") % 3).alias("group"),
        F.xxhash64("id").alias("order"),
        F.when(F.col("id") % 5 == 0, F.col("id")).alias("value"),
        F.lit("extra").alias("extra"),
    )
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        window = Window.partitionBy("group").orderBy("order")
        want = rows.withColumn("rank", F.row_number().over(window).cast("bigint"))
        got = positions(rows, ["group"], [F.asc("order")])
        assert got.count() == 200_000
        assert got.select(want.columns).exceptAll(want).isEmpty()
        carried = rows.withColumn("value", F.last("value", ignorenulls=True).over(window))
        filled = fill_forward(rows, ["group"], ["order"], ["value"])
        assert filled.count() == 200_000
        assert filled.select(carried.columns).exceptAll(carried).isEmpty()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_filling_moves_rows_once_after_slicing(spark):
    """As for large tables, no join may be served by a broadcast."""
    rows = spark.range(20_000).select(
        (F.col("id") % 3).alias("group"),
        F.xxhash64("id").alias("order"),
        F.when(F.col("id") % 5 > 0, F.col("id")).alias("value"),
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert shuffled_rows(fill_forward(rows, ["group"], ["order"], ["value"])) < 21_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_filling_keeps_odd_rows(spark):
    nan = float("nan")
    rows = [
        (None, None, 1.0, None, "first"),
        (None, 1, None, None, "null group"),
        (None, 1, None, None, "null group"),
        ("a", None, None, "", "nothing before"),
        ("a", 1, nan, None, None),
        ("a", 1, nan, None, None),
        ("a", 2, None, None, "after NaN"),
        ("b", 1, None, None, "all NULL"),
    ]
    df = spark.createDataFrame(rows, "part string, t int, x double, s string, note string").repartition(3)
    window = Window.partitionBy("part").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumns({c: F.last(c, ignorenulls=True).over(window) for c in ("x", "s")})
    got = fill_forward(df, ["part"], ["t"], ["x", "s"])
    assert got.columns == df.columns
    as_text = [F.col(c).cast("string") for c in df.columns]
    assert spark_rows(got.select(as_text)) == spark_rows(want.select(as_text))
    assert fill_forward(df.limit(0), ["part"], ["t"], ["x", "s"]).isEmpty()


def test_estimates_depend_on_the_ids_alone(spark):
    ids = spark.range(20_000).select(F.lit("US").alias("nation"), F.col("id").cast("string").alias("uid"))
    shuffled = ids.unionAll(ids.limit(500)).repartition(7).orderBy(F.xxhash64("uid"))
    estimates = {approx_users(rows, ["nation"]).first().users_approx for rows in (ids, ids.coalesce(1), shuffled)}
    assert len(estimates) == 1
    assert abs(estimates.pop() - 20_000) < 1_600


def test_trailing_commas_before_a_line_feed(spark):
    pairs = spark.createDataFrame([("US,\n", 1), ("US,a,\n", 2), ("US,a,,", 3)], "key string, value int")
    assert {tuple(r) for r in unpack_count_keys(pairs).collect()} == {("US", "\n", 1), ("US", "a", 3)}
