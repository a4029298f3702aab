"""Running count of high ratings per book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindle.sources.schemas import simple_schema
from spindle.streaming.totals import read_totals, start_running_totals

HIGH_RATINGS_SCHEMA = simple_schema("bookid bigint, n_high bigint")


def start_high_ratings_per_book(ratings: DataFrame, out_dir: str, checkpoint: str, bound: int = 3,
                                trigger: dict | None = None) -> StreamingQuery:
    """Count ratings above ``bound`` per book as a ``ratings`` stream arrives."""
    high = ratings.where(F.col("rating") > bound).select("bookid")
    return start_running_totals(
        high, ["bookid"], [F.count(F.lit(1)).alias("n_high")], out_dir, checkpoint, "high_ratings_per_book", trigger
    )


def read_high_ratings_per_book(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_totals(spark, out_dir, HIGH_RATINGS_SCHEMA, ["bookid"])
