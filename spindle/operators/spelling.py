"""Pairs of texts that are one typing slip apart, by joins on equal keys.

No two texts are compared to find out. Two texts differ by a single slip exactly
if one of these holds, and each is a join on equality:

- one text without one of its characters is the other;
- one text with two neighbours swapped is the other;
- both are equal without the character at the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(text: Column, place: Column, count: int = 1) -> Column:
    """``text`` without ``count`` characters from ``place`` (from 1) on."""
    return F.concat(text.substr(F.lit(1), place - 1), text.substr(place + count, F.length(text)))


def one_slip_apart(texts: DataFrame, column: str) -> DataFrame:
    """All pairs of different texts that one slip turns into each other, as (a, b) with a < b.

    A slip adds, removes or replaces one character, or swaps two neighbours.
    Characters are Unicode code points, and order is binary. Repeated texts count
    once, and null is no text. A text of n characters gives about 3 n short rows.
    """
    distinct = texts.select(F.col(column).alias("a")).where("a is not null").distinct()
    a, i = F.col("a"), F.col("i")
    places = distinct.where(F.length("a") > 0).select("a", F.explode(F.sequence(F.lit(1), F.length("a"))).alias("i"))
    other = distinct.select(F.col("a").alias("b"))

    removed = places.select("a", _without(a, i).alias("b")).distinct().join(other, "b")
    following = a.substr(i + 1, F.lit(1))
    swapped = (
        places.where((i < F.length("a")) & (a.substr(i, F.lit(1)) != following))
        .select("a", F.concat(a.substr(F.lit(1), i - 1), following, a.substr(i, F.lit(1)), a.substr(i + 2, F.length("a"))).alias("b"))
        # Both texts of a pair find each other.
        .where("a < b").join(other, "b")
    )
    rest = places.select("a", "i", _without(a, i).alias("rest"))
    replaced = rest.join(rest.withColumnRenamed("a", "b"), ["i", "rest"]).where("a < b")
    return (
        removed.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .unionByName(swapped.select("a", "b")).unionByName(replaced.select("a", "b"))
    )
