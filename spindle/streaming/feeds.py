"""Continuous routing of the mixed feed into ratings, films and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindle.plans.feeds import MIXED, route_mixed_feed
from spindle.sources.schemas import simple_schema
from spindle.streaming.common import read_appended, start, write_batch

RATINGS_SCHEMA = simple_schema("userid int, movieid string, rating int, ts int")
FILMS_SCHEMA = simple_schema("movieid bigint, title string, genre string")
QUARANTINE_SCHEMA = simple_schema("line string, arrived_at timestamp")


def start_feed_routing(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Route mixed-feed lines of a ``landing_lines`` stream as they arrive.

    Each micro-batch is split with the batch rules of ``route_mixed_feed``
    and appended to ``out_dir/ratings``, ``out_dir/films`` and
    ``out_dir/quarantine``. Other sources are ignored.
    """
    mixed = lines.where(F.col("source") == MIXED).select("line", "arrived_at")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        routed = route_mixed_feed(batch)
        write_batch(routed["ratings"], f"{out_dir}/ratings", batch_id)
        write_batch(routed["films"], f"{out_dir}/films", batch_id)
        write_batch(routed["quarantine"].select("line", "arrived_at"), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return start(mixed, "feed_routing", checkpoint, route, trigger=trigger)


def read_routed(spark: SparkSession, out_dir: str, kind: str = "ratings") -> DataFrame:
    """Rows routed so far to ``kind`` ('ratings', 'films' or 'quarantine')."""
    schema = {"ratings": RATINGS_SCHEMA, "films": FILMS_SCHEMA, "quarantine": QUARANTINE_SCHEMA}[kind]
    return read_appended(spark, f"{out_dir}/{kind}", schema)
