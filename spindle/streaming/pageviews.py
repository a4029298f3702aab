"""Streaming jobs over page-view count lines.

``start_views_by_key`` keeps running totals per project key.
``start_hourly_views`` emits hourly totals per prefix once each hour is
final: a line counts when it arrives no more than two hours after its hour
ends (``arrived_at <= hour + 3 hours``); later lines are dropped from the
totals and counted per hour in a side output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindle.functions.dates import count_file_hour
from spindle.functions.parsing import key_prefix
from spindle.plans.pageviews import bad_count_lines, classify_count_lines, good_count_lines
from spindle.sources.schemas import simple_schema
from spindle.streaming.common import batch_writer, read_appended, read_batch, start, write_batch
from spindle.streaming.totals import read_totals, start_running_totals

VIEWS_BY_KEY_SCHEMA = simple_schema("project string, total_views bigint")
QUARANTINE_SCHEMA = simple_schema("file string, line string")
HOURLY_SCHEMA = simple_schema("hour timestamp, prefix string, total_views bigint, n_lines bigint")
PARTS_SCHEMA = simple_schema("hour timestamp, prefix string, counts boolean, total_views bigint, n_lines bigint")
CLOCK_SCHEMA = simple_schema("arrived_at timestamp")

# A line counts when it arrives within this many hours of its hour's start.
CLOSE_AFTER_HOURS = 3


def start_views_by_key(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running total views per project key, and a quarantine of malformed lines.

    Two queries over the same stream, each with its own checkpoint below
    ``checkpoint``: totals to ``out_dir/totals``, bad lines to
    ``out_dir/quarantine``.
    """
    good = good_count_lines(lines.select("file", "line"))
    totals = start_running_totals(
        good, ["project"], [F.sum("views").cast("bigint").alias("total_views")],
        f"{out_dir}/totals", f"{checkpoint}/totals", "views_by_key", trigger,
    )
    quarantine = start(
        bad_count_lines(lines.select("file", "line")), "views_by_key_quarantine", f"{checkpoint}/quarantine",
        batch_writer(f"{out_dir}/quarantine"), trigger=trigger,
    )
    return [totals, quarantine]


def read_views_by_key(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_totals(spark, f"{out_dir}/totals", VIEWS_BY_KEY_SCHEMA, ["project"])


def read_views_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def _store_hourly_batch(lines: DataFrame, batch_id: int, out_dir: str, delay_hours: int) -> None:
    """Add one micro-batch: its partial sums, its late lines, and the hours that it closes.

    Every output is a folder per micro-batch, made from this batch and the
    folders of the one before, so running a batch again gives the same files
    and a long stream gets no slower. What is handed on from batch to batch is
    the newest arrival so far, and the sums of the hours that are still open.
    """
    spark = lines.sparkSession
    before = read_batch(spark, f"{out_dir}/clock", CLOCK_SCHEMA, batch_id - 1)
    earlier = before.agg(F.max("arrived_at")).first()[0]
    write_batch(lines.select("arrived_at").unionByName(before).agg(F.max("arrived_at").alias("arrived_at")), f"{out_dir}/clock", batch_id)
    now = read_batch(spark, f"{out_dir}/clock", CLOCK_SCHEMA, batch_id).first()[0]

    def closed(at: datetime | None) -> Column:
        """Whether an hour's rows are final when the newest arrival is ``at``."""
        final = F.col("hour") + F.expr(f"INTERVAL {CLOSE_AFTER_HOURS + delay_hours} HOURS")
        return F.coalesce(final < F.lit(at).cast("timestamp"), F.lit(False))

    timed = classify_count_lines(lines.select("file", "line", "arrived_at")).where("good").select(
        count_file_hour("file").alias("hour"), key_prefix("project").alias("prefix"), "views", "arrived_at"
    ).where("hour is not null")
    in_time = F.col("arrived_at") <= F.col("hour") + F.expr(f"INTERVAL {CLOSE_AFTER_HOURS} HOURS")
    parts = timed.groupBy("hour", "prefix", (F.coalesce(in_time, F.lit(False)) & ~closed(earlier)).alias("counts")).agg(
        F.sum("views").cast("bigint").alias("total_views"), F.count(F.lit(1)).alias("n_lines")
    )
    write_batch(parts, f"{out_dir}/parts", batch_id)
    counted = read_batch(spark, f"{out_dir}/parts", PARTS_SCHEMA, batch_id).where("counts").drop("counts")
    sums = (
        read_batch(spark, f"{out_dir}/open", HOURLY_SCHEMA, batch_id - 1).unionByName(counted).groupBy("hour", "prefix")
        .agg(F.sum("total_views").cast("bigint").alias("total_views"), F.sum("n_lines").cast("bigint").alias("n_lines"))
    )
    write_batch(sums.where(~closed(now)), f"{out_dir}/open", batch_id)
    write_batch(sums.where(closed(now)), f"{out_dir}/hourly", batch_id)


def start_hourly_views(lines: DataFrame, out_dir: str, checkpoint: str, delay_hours: int = 1,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Hourly views per prefix, each (hour, prefix) emitted once when final.

    Every micro-batch stores its sums per hour and prefix. An hour is closed
    by the first batch after which the newest arrival lies more than
    ``delay_hours`` past the last moment at which a line of the hour counts;
    its rows are then added up and emitted. Lines may be delivered in any
    order: one that arrived in time but is delivered after its hour was
    closed is counted with the late lines, so no line is lost without trace.
    ``delay_hours`` should cover how far deliveries usually run out of order.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        _store_hourly_batch(batch, batch_id, out_dir, delay_hours)

    return [start(lines.select("file", "line", "arrived_at"), "hourly_views", f"{checkpoint}/hourly", store, trigger=trigger)]


def read_hourly_views(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final hourly rows emitted so far, one per (hour, prefix)."""
    return read_appended(spark, f"{out_dir}/hourly", HOURLY_SCHEMA)


def read_late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines left out of the totals so far, counted per hour."""
    parts = read_appended(spark, f"{out_dir}/parts", PARTS_SCHEMA).where("not counts")
    return parts.groupBy("hour").agg(F.sum("n_lines").cast("bigint").alias("n_late"))
