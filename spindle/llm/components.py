"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.tables import written


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id for each linked id.

    ``links`` has two id columns ``a`` and ``b``; null ids and links of an id
    to itself are ignored. Returns (id, component_id) for every id with a
    link. Each round hangs the larger neighbours of an id, then its smaller
    ones, below the smallest id it knows. The edges end as stars around the
    smallest id of each component, after a number of rounds that grows with
    the logarithm of the longest path. Ids are never gathered by group: a
    round only takes minima and joins them back, which Spark can split when
    one id has very many links.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(),
        "links",
    )
    seen = (0, None)
    while (now := _fingerprint(edges)) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = (
            both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        lower = hung.join(lowest, "a")
        edges = written(
            lower.select("a", F.col("m").alias("b"))
            .unionByName(lower.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
