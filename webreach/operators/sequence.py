"""Order-dependent operators that never put a whole group into one task.

A window partitioned by a hot key (one nation, one day) sends the whole group
to a single task. These operators cut the sorted rows into range slices
instead, so a large group is split over many tasks, work within each slice, and
stitch the slices together with a small summary per (slice, group).

Which slice a row falls into depends on sampled bounds, so the slices are
written to the session's checkpoint folder once and read back by every later
step. No step can see other bounds than the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webreach.session import shared_dir

SLICE = "_range_slice"


def range_slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows cut into slices that follow each other under ``order``, numbered in ``SLICE``.

    The result is checkpointed, so each row keeps its slice however often it is read.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id()).checkpoint()


def _join_back(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` with NULLs comparing equal, keeping the left key columns."""
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys]
    return left.join(right, cond).drop(*[f"_r_{k}" for k in keys])


def positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its ``by`` group under ``order``.

    Equivalent to ``row_number().over(Window.partitionBy(*by).orderBy(*order))``
    (the order should be total for a deterministic result), but scales to groups
    larger than one task can hold.
    """
    by = list(by)
    keyed = range_slices(df, [*[F.col(c) for c in by], *order])
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy(SLICE, *by).orderBy(*order)))
    sizes = keyed.groupBy(SLICE, *by).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(SLICE, *by, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        _join_back(local, offsets, [SLICE, *by])
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop(SLICE, "_local", "_offset")
    )


def fill_forward(df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replace NULLs in ``columns`` with the nearest earlier non-NULL value of the group.

    ``order`` names columns sorted ascending, NULLs first. Equivalent to
    ``last(c, ignorenulls=True)`` over
    ``Window.partitionBy(*by).orderBy(*order).rowsBetween(unboundedPreceding, 0)``.
    Only rows with a NULL are filled. The other rows are returned straight from
    their slice and lend the window their values, not their further columns. Each
    group of a slice begins with a row that holds the last values of its nearest
    earlier slices.
    """
    by = list(by)
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    keyed = range_slices(df, [*[F.col(c) for c in by], *order_cols])
    incomplete = reduce(or_, [F.col(c).isNull() for c in columns])
    # A row's place in its slice stands for the columns of the order, which are wider.
    placed = keyed.sortWithinPartitions(*by, *order_cols).select(
        SLICE,
        *by,
        *columns,
        F.monotonically_increasing_id().alias("_place"),
        incomplete.alias("_incomplete"),
        *[F.when(incomplete, F.col(c)).alias(c) for c in df.columns if c not in [*by, *columns]],
    )
    sort_key = F.struct(*[F.col(c) for c in order])
    tails = keyed.groupBy(SLICE, *by).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), sort_key)).alias(f"_tail_{c}") for c in columns]
    )
    earlier = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        SLICE,
        *by,
        *[F.last(f"_tail_{c}", ignorenulls=True).over(earlier).alias(c) for c in columns],
        F.lit(-1).alias("_place"),
        F.lit(False).alias("_incomplete"),
    )
    upto = Window.partitionBy(SLICE, *by).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        placed.unionByName(carried, allowMissingColumns=True)
        .withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in columns})
        .where("_incomplete")
    )
    return keyed.where(~incomplete).select(*df.columns).unionByName(filled.select(*df.columns))
