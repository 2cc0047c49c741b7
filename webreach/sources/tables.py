"""Reading named Parquet tables from a folder of tables, and tables that jobs may not have written yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from webreach.session import job_dir, table_path


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def read_written(spark: SparkSession, path: str, schema: StructType | str, base: str | None = None) -> DataFrame:
    """The Parquet table at ``path``, or an empty one while nothing has been written there.

    Any other failure to read the table is raised. ``base`` is the table's root
    when ``path`` names some of its partition folders only.
    """
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def keep_table(df: DataFrame, job: str) -> DataFrame:
    """The rows written once to a new folder of the shared folder and read from there, so that later steps don't compute them again."""
    path = job_dir(df.sparkSession, job, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
