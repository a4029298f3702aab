"""Running totals per key, kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spindle.streaming.common import batch_writer, read_latest, start


def start_running_totals(rows: DataFrame, keys: list[str], measures: list[Column], out_dir: str,
                         checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain ``measures`` per key as rows arrive.

    A streaming aggregation in update mode: the state store keeps one row
    per key (partially aggregated on the map side as in batch jobs), and
    each micro-batch appends the keys it changed, with their new totals,
    to ``out_dir``. ``read_totals`` turns that log into the current table.
    """
    totals = rows.groupBy(*keys).agg(*measures)
    return start(totals, name, checkpoint, batch_writer(out_dir), output_mode="update", trigger=trigger)


def read_totals(spark: SparkSession, out_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    return read_latest(spark, out_dir, schema, keys)
