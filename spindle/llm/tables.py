"""Input tables, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.session import run_dir
from spindle.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and read it back.

    Everything after it depends on those files only, so a lost executor costs
    its running tasks and none of the work before this point.
    """
    path = run_dir(df.sparkSession, f"llm/{step}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
