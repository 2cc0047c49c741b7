"""Filling in the nation of visits logged without one.

The counting job drops visits without a nation. Most such visits belong to
users seen elsewhere with a nation, or to hosts whose audience is mostly from
one nation, so a likely nation can be learned from the rest of the log:

1. the user's most frequent nation over their other visits (ties: lowest code);
2. otherwise the nation with the most distinct users on the visit's host;
3. otherwise none.

Both evidence tables are aggregations (one row per user, one per host) built
with partial aggregation; they are joined to the nation-less visits on uid and
on host, where adaptive execution splits a hot user's or host's partitions.
``support`` is the share of the evidence that backs the chosen nation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webreach.functions.hosts import url_host, without_commas


def _mode(counts: DataFrame, key: str, weight: str) -> DataFrame:
    """Per key: the nation with the largest weight (ties: lowest nation) and its share."""
    return counts.groupBy(key).agg(
        F.min_by("nation", F.struct((-F.col(weight)).alias("w"), F.col("nation"))).alias(f"_{key}_nation"),
        (F.max(weight) / F.sum(weight)).alias(f"_{key}_support"),
    )


def nation_evidence(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-user, per-host) most likely nation, learned from visits with a nation."""
    known = (
        actions.where(F.col("nation").isNotNull())
        .withColumn("nation", without_commas(F.col("nation")))
        .withColumn("host", without_commas(url_host(F.col("url"))))
    )
    by_user = known.groupBy("uid", "nation").agg(F.count(F.lit(1)).alias("_visits"))
    by_host = (
        known.where(F.col("host").isNotNull() & (F.col("host") != ""))
        .groupBy("host", "nation")
        .agg(F.count_distinct("uid").alias("_users"))
    )
    return _mode(by_user, "uid", "_visits"), _mode(by_host, "host", "_users")


def impute_nations(targets: DataFrame, evidence: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add ``nation``, ``source`` ('user', 'host' or NULL) and ``support`` to target visits."""
    user_mode, host_mode = evidence
    with_host = targets.withColumn("host", without_commas(url_host(F.col("url"))))
    joined = with_host.join(user_mode, "uid", "left").join(host_mode, "host", "left")
    return joined.select(
        "ts",
        "uid",
        "url",
        "host",
        F.coalesce("_uid_nation", "_host_nation").alias("nation"),
        F.when(F.col("_uid_nation").isNotNull(), "user").when(F.col("_host_nation").isNotNull(), "host").alias("source"),
        F.coalesce("_uid_support", "_host_support").alias("support"),
    )


def impute_missing_nation(actions: DataFrame) -> DataFrame:
    """Each visit logged without a nation, with its most likely nation."""
    return impute_nations(actions.where(F.col("nation").isNull()), nation_evidence(actions))
