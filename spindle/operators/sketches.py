"""Distinct counts over any span of hours, from sketches stored per hour.

A sketch (HyperLogLog) says how many different items were seen, within about 1 %,
in at most a few kilobytes. Sketches can be merged, so a longer span needs no
second look at the items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: 2**14 registers: a standard error of 0.8 %.
LOG_SIZE = 14


def stored_sketches(rows: DataFrame, hour: str, key: str, item: str, folder: str) -> DataFrame:
    """Write one sketch of the items for each hour and key to the new ``folder``, and read them back."""
    sketches = rows.groupBy(F.col(hour).alias("hour"), F.col(key).alias("key")).agg(F.hll_sketch_agg(item, F.lit(LOG_SIZE)).alias("items"))
    sketches.write.parquet(folder)
    return rows.sparkSession.read.schema(sketches.schema).parquet(folder)


def distinct_in_span(sketches: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Distinct items of each key from the hour ``first`` to the hour ``last``, both included, as (key, n)."""
    inside = sketches.where(F.col("hour").between(F.lit(first), F.lit(last)))
    return inside.groupBy("key").agg(F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n"))


def rolling_distinct(sketches: DataFrame, hours: int) -> DataFrame:
    """Distinct items of each key in the ``hours`` hours up to each hour, as (hour, key, n).

    There is a row wherever the span holds anything, up to the last hour of all
    keys. Time is cut into blocks as long as a span. Each span is then the end of
    one block and the beginning of the next, and both are running unions, so the
    work doesn't grow with the length of a span.
    """
    number = (F.unix_seconds("hour") / 3600).cast("long")
    known = sketches.select("key", number.alias("t"), "items")
    last = known.agg(F.max("t")).first()[0]
    if last is None:
        return sketches.select("hour", "key", F.lit(0).cast("long").alias("n"))
    # Every hour that ends a span with something in it, and the hour each such span begins with.
    ends = known.select("key", F.explode(F.sequence("t", F.least(F.col("t") + hours - 1, F.lit(last)))).alias("t")).distinct()
    every = ends.unionByName(ends.select("key", (F.col("t") - hours + 1).alias("t"))).distinct().join(known, ["key", "t"], "left")
    block = Window.partitionBy("key", F.floor(F.col("t") / hours)).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def union(order: Column) -> Column:
        """The running union, null while there is nothing to unite."""
        span = block.orderBy(order)
        return F.when(F.count("items").over(span) > 0, F.hll_union_agg("items").over(span))

    running = every.select("key", "t", union(F.asc("t")).alias("so_far"), union(F.desc("t")).alias("from_here"))
    begins = running.select("key", (F.col("t") + hours - 1).alias("t"), "from_here")
    # A union with null is null: then one of the two is the whole span.
    both = F.coalesce(F.hll_union("so_far", "from_here"), "so_far", "from_here")
    return (
        ends.join(running.select("key", "t", "so_far"), ["key", "t"]).join(begins, ["key", "t"])
        .select(F.timestamp_seconds(F.col("t") * 3600).alias("hour"), "key", F.hll_sketch_estimate(both).alias("n"))
    )
