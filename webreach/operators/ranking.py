"""The ranking job: each nation's top hosts by distinct users.

Order within a nation: users descending, then host ascending by code point
(Spark compares strings as UTF-8 bytes, which is code point order). Ties never
extend a list. For a cut of at most ``spark.sql.optimizer.windowGroupLimitThreshold``
rows (1000 by default) ``row_number() <= N`` is planned as a partial
``WindowGroupLimit`` before the shuffle, so each task ships at most N rows per
nation however large the nation is. Larger cuts and full rankings use the
range-partitioned ``positions`` operator, which also never puts one nation in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webreach.operators.sequence import positions

DEFAULT_TOP_N = 100
DEFAULT_THRESHOLD = 1


def host_order(score: str = "users") -> list[Column]:
    return [F.col(score).desc(), F.col("host").asc()]


def _group_limit_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))


def filter_threshold(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD, score: str = "users") -> DataFrame:
    """Keep groups with strictly more users than ``threshold``."""
    return counts.where(F.col(score) > F.lit(threshold))


def rank_within(df: DataFrame, by: Sequence[str], score: str = "users") -> DataFrame:
    """Full 1-based ranking within ``by`` groups, without gaps or ties."""
    return positions(df, by, host_order(score), name="rank")


def top_n_within(df: DataFrame, top_n: int, by: Sequence[str], score: str = "users") -> DataFrame:
    """The first ``top_n`` rows of each group by (score desc, host asc), with ``rank``."""
    if top_n <= 0:
        return df.withColumn("rank", F.lit(None).cast("bigint")).where(F.lit(False))
    if top_n <= _group_limit_threshold(df):
        w = Window.partitionBy(*by).orderBy(*host_order(score))
        ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
        return ranked.withColumn("rank", F.col("rank").cast("bigint"))
    return rank_within(df, by, score).where(F.col("rank") <= top_n)


def rank_hosts(counts: DataFrame) -> DataFrame:
    """Every non-empty host ranked within its nation, with no threshold or cut."""
    return rank_within(counts.where(F.col("host") != ""), ["nation"]).select("nation", "host", "users", "rank")


def top_n_per_nation(counts: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The first ``min(top_n, hosts)`` hosts of each nation, with ``rank``; no threshold."""
    return top_n_within(counts, top_n, ["nation"]).select("nation", "host", "users", "rank")


def top_hosts(counts: DataFrame, top_n: int = DEFAULT_TOP_N, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The ranking half: drop host '', keep users > threshold, cut at top_n per nation."""
    candidates = filter_threshold(counts.where(F.col("host") != ""), threshold)
    return top_n_within(candidates, top_n, ["nation"]).select("nation", "host", "users", "rank")


def host_share_of_nation(visits: DataFrame, top_n: int = DEFAULT_TOP_N, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The ranking of ``top_hosts`` with each nation's audience and each host's share of it.

    One aggregation over the grouping sets (nation, host) and (nation) counts
    distinct users per host and per nation, so visits are read and shuffled
    once. The nation's own row sorts before its hosts, so the per-nation cut
    keeps it along with the top ``top_n`` hosts (as a partial group limit
    before the shuffle), and the audience is then spread over those at most
    ``top_n + 1`` rows per nation.
    """
    both = visits.groupingSets([["nation", "host"], ["nation"]], "nation", "host").agg(
        F.count_distinct("uid").alias("users"), F.grouping_id().alias("_set")
    )
    is_nation = F.col("_set") == 1
    kept = both.where(is_nation | ((F.col("host") != "") & (F.col("users") > F.lit(threshold))))
    order = [F.col("_set").desc(), *host_order()]
    cut = kept.withColumn("_pos", F.row_number().over(Window.partitionBy("nation").orderBy(*order)))
    cut = cut.where(F.col("_pos") <= F.lit(max(int(top_n), 0) + 1))
    audience = F.max(F.when(is_nation, F.col("users"))).over(Window.partitionBy("nation"))
    return (
        cut.withColumn("nation_users", audience)
        .where(~is_nation)
        .select(
            "nation",
            "host",
            "users",
            (F.col("_pos") - 1).cast("bigint").alias("rank"),
            "nation_users",
            (F.col("users") / F.col("nation_users")).alias("share"),
        )
    )


def ranked_nations(ranking: DataFrame) -> DataFrame:
    """Nations with at least one ranked host."""
    return ranking.select("nation").distinct()


def ties_at_cut(counts: DataFrame, top_n: int, threshold: int) -> DataFrame:
    """Hosts below the cut only because the host-name tie-break put them there.

    The cut value per nation (users at rank ``top_n``) is a one-row-per-nation
    table joined back on nation; adaptive execution broadcasts it when its
    measured size is small and splits a hot nation's partitions otherwise.
    """
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    ranked = rank_hosts(counts)
    cut = ranked.where(F.col("rank") == top_n).select("nation", F.col("users").alias("_cut"))
    below = ranked.where((F.col("rank") > top_n) & (F.col("users") > F.lit(threshold)))
    return below.join(cut, "nation").where(F.col("users") == F.col("_cut")).select("nation", "host", "users")


def threshold_profile(counts: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Per nation and candidate threshold, the number of hosts strictly above it.

    One aggregation computes every threshold's count at once; the result is
    then unpivoted to one row per (nation, threshold).
    """
    nonempty = counts.where(F.col("host") != "")
    aggs = [F.count(F.when(F.col("users") > F.lit(t), 1)).alias(f"t{i}") for i, t in enumerate(thresholds)]
    wide = nonempty.groupBy("nation").agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(int(t)).alias("threshold"), F.col(f"t{i}").alias("hosts")) for i, t in enumerate(thresholds)]
    )
    return wide.select("nation", F.inline(pairs)).select(
        "nation", F.col("threshold").cast("int"), F.col("hosts").cast("bigint")
    )
