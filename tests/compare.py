"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("user_actions", "action_cells", "count_records", "legacy_values")


def data_dir(scale: str) -> str:
    """The folder of tables at one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, int)):
        return _norm(value.tolist())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    try:
        for name in TABLES:
            path = os.path.join(folder, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        result = con.execute(sql)
        cols = [d[0] for d in result.description]
        return cols, Counter(tuple(_norm(v) for v in row) for row in result.fetchall())
    finally:
        con.close()


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in sql: {only_right}"


def shuffled_rows(df) -> int:
    """Rows that all shuffles of a query write, counted while it runs."""

    def total(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(total(plan.children().apply(k)) for k in range(plan.children().size()))

    df.collect()
    return total(df._jdf.queryExecution().executedPlan())
