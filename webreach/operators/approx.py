"""Approximate distinct users with mergeable HyperLogLog sketches.

``hll_sketch_agg`` keeps at most ``2^lg_k`` small registers per group (a few
KiB at the default, less for small groups), so memory per group stays bounded
however many users a host has. With ``lg_k = 12`` the relative standard error
is about 1.6%. Sketches of the same group merge with ``hll_union_agg``, which
is how daily and streaming partial results are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_K = 12
#: Relative standard error of batch estimates.
ERROR = 0.02


def user_sketch(uid: Column, lg_k: int = LG_K) -> Column:
    return F.hll_sketch_agg(uid, lg_k)


def estimate(sketch: Column) -> Column:
    """The sketch's distinct estimate as BIGINT, at least 1 for a non-empty group."""
    return F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint")


def approx_users(visits: DataFrame, by: Sequence[str], error: float = ERROR) -> DataFrame:
    """Estimated distinct ``uid`` per group, as ``users_approx``.

    The estimate depends on the set of ids alone, not on their order, repeats or partitions.
    """
    return visits.where(F.col("uid").isNotNull()).groupBy(*by).agg(
        F.greatest(F.approx_count_distinct("uid", error), F.lit(1)).cast("bigint").alias("users_approx")
    )
