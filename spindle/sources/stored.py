"""Lasting tables that are laid out by a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store_by_key(rows: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``rows`` as ``table``, dealt into ``buckets`` by ``key`` and sorted by it in each.

    Tables stored with the same number of buckets join on their keys without
    moving rows. The rows go to the new folder ``path``. If the table exists, its
    name then points there, so a reader sees the old rows or the new ones. The
    old folder stays.
    """
    dealt = rows.repartition(buckets, key)
    dealt.write.mode("overwrite").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return rows.sparkSession.table(table)


def joined_in_place(spark: SparkSession, left: str, left_key: str, right: str, right_key: str, how: str = "inner") -> DataFrame:
    """Join two tables stored by these keys, bucket by bucket."""
    one, two = spark.table(left).alias("l"), spark.table(right).alias("r")
    return one.hint("merge").join(two.hint("merge"), one[left_key] == two[right_key], how)
