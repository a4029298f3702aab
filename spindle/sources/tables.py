"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def register(spark: SparkSession, df: DataFrame, name: str, cache: bool = False, eager: bool = False) -> DataFrame:
    """Expose ``df`` to SQL as temp view ``name``, optionally cached.

    Views may be defined over other views; Spark inlines the chain into one
    plan. ``cache`` keeps the view's rows for reuse (memory, then disk):
    lazily, filled by the first query that reads it, or with ``eager`` at
    once, as SQL's ``CACHE TABLE`` does.
    """
    df.createOrReplaceTempView(name)
    if cache:
        spark.sql(f"CACHE {'' if eager else 'LAZY '}TABLE `{name}`")
    return spark.table(name)
