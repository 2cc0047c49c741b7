"""Approximate counts, nation imputation and legacy charsets against exact references."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from webreach.functions.charsets import KNOWN_CHARSETS
from webreach.operators import imputation
from webreach.plans import approx, legacy, report


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_host_users_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = {(r.nation, r.host): r.users for r in report.collect_host_counts(spark, folder).collect()}
    got = {(r.nation, r.host): r.users_approx for r in approx.approx_host_users(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(v >= 1 and abs(v - exact[k]) <= max(3, 0.10 * exact[k]) for k, v in got.items())


def test_approx_nation_users_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r.nation: r.users for r in report.nation_user_counts(spark, folder).collect()}
    got = {r.nation: r.users_approx for r in approx.approx_nation_users(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(v - exact[k]) <= max(3, 0.10 * exact[k]) for k, v in got.items())


def test_approx_top_hosts_checks(spark):
    folder = data_dir("sf0.01")
    top_n, threshold = 5, 20
    exact = {(r.nation, r.host): r.users for r in report.collect_host_counts(spark, folder).collect()}
    ranked = report.rank_hosts(spark, folder).collect()
    cut = {}
    for r in ranked:
        if r.rank == top_n + 1:
            cut[r.nation] = r.users
    got = approx.approx_top_hosts(spark, folder, top_n=top_n, threshold=threshold).collect()
    returned = {(r.nation, r.host) for r in got}
    assert all(exact[k] > 0.9 * threshold - 3 for k in returned)
    for (nation, host), u in exact.items():
        if host != "" and u > 1.25 * max(threshold, cut.get(nation, 0)) + 7:
            assert (nation, host) in returned
    per_nation = {}
    for nation, _ in returned:
        per_nation[nation] = per_nation.get(nation, 0) + 1
    assert max(per_nation.values()) <= top_n


def test_imputation_beats_the_most_common_nation_on_held_out_rows(spark):
    """Hide the nation of a tenth of the rows, impute it from the rest, and score it."""
    log = spark.read.parquet(f"{data_dir('sf0.01')}/user_actions.parquet")
    actions = log.where(F.col("nation").isNotNull()).dropDuplicates(["ts", "uid", "url"])
    held = F.abs(F.xxhash64("ts", "uid", "url")) % 10 == 0
    train = actions.withColumn("nation", F.when(held, F.lit(None)).otherwise(F.col("nation")))
    truth = actions.where(held).select(
        F.col("ts").alias("t_ts"), F.col("uid").alias("t_uid"), F.col("url").alias("t_url"), F.col("nation").alias("truth")
    )
    imputed = imputation.impute_missing_nation(train)
    same_row = [imputed.ts == truth.t_ts, imputed.uid == truth.t_uid, imputed.url.eqNullSafe(truth.t_url)]
    guessed = imputed.join(truth, same_row)
    scored = guessed.agg(F.avg((F.col("nation") == F.col("truth")).cast("int")).alias("acc")).first().acc
    counts = train.where(F.col("nation").isNotNull()).groupBy("nation").count()
    baseline_nation = counts.orderBy(F.desc("count"), "nation").first()[0]
    baseline = truth.agg(F.avg((F.col("truth") == baseline_nation).cast("int"))).first()[0]
    assert guessed.count() == truth.count()
    assert scored > max(baseline + 0.2, 0.6)


def test_transcode_matches_python_codecs(spark):
    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/legacy_values.parquet").collect()
    expected, failures = {}, {}
    for r in raw:
        codec = KNOWN_CHARSETS.get(r.charset.lower()) if r.charset is not None else None
        if codec is None:
            failures[r.value_id] = "unknown_charset"
            continue
        if r.payload is None:
            expected[r.value_id] = None
            continue
        data = bytes(r.payload)
        expected[r.value_id] = data.decode(codec, errors="replace")
        try:
            data.decode(codec)
        except UnicodeDecodeError:
            failures[r.value_id] = "invalid_bytes"
    got = {r.value_id: r.text for r in legacy.transcode_values(spark, folder).collect()}
    assert got == expected
    assert {r.value_id: r.reason for r in legacy.transcode_failures(spark, folder).collect()} == failures
