"""Outputs that each run replaces as a whole, for writers that cannot overwrite.

Every run writes into a folder of its own. Once that is complete, one row in a
small table of finished runs makes it the current one. A reader sees the previous
run until that row is there and the new one afterwards, also if a run is stopped
halfway. Folders of earlier runs are kept; nothing reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from webreach.sources.tables import read_written

RUNS = "number bigint, run string"


def current_run(spark: SparkSession, path: str) -> str | None:
    """The folder of the last finished run, or None if ``path`` holds no run."""
    last = _last(spark, path)
    return f"{path}/run-{last.run}" if last else None


def _last(spark: SparkSession, path: str):
    return read_written(spark, f"{path}/finished", RUNS).orderBy(F.desc("number"), F.desc("run")).first()


def replace_run(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Call ``write`` with a new folder under ``path``, then make it the current run. Returns the folder."""
    run = uuid.uuid4().hex
    folder = f"{path}/run-{run}"
    write(folder)
    last = _last(spark, path)
    number = last.number + 1 if last else 1
    spark.createDataFrame([(number, run)], RUNS).coalesce(1).write.mode("append").parquet(f"{path}/finished")
    return folder
