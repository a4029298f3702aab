"""Data cubes: an aggregate over every subset of a set of dimensions, over a hierarchy, or over listed subsets.

Two further kinds of cube hold sums only, which can be added up again: one leaves
out small groups without ever building them, and one is stored and grows by
batches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import reliable_checkpoint, run_dir


def data_cube(df: DataFrame, dims: list[str], measures: list[Column]) -> DataFrame:
    """Aggregate ``measures`` over all 2**len(dims) grouping sets of ``dims``.

    A dimension that is aggregated away is null in its rows; ``grouping_id``
    (bit i set when dims[i] is aggregated, first dimension highest) tells
    those rows apart from real null groups. Spark expands each row once per
    grouping set before the partial aggregate, so the shuffle carries at
    most one row per grouping set and key per map task.
    """
    cube = df.cube(*dims).agg(*measures, F.grouping_id().cast("int").alias("grouping_id"))
    rest = [c for c in cube.columns if c not in dims and c != "grouping_id"]
    return cube.select(*dims, "grouping_id", *rest)


def data_rollup(df: DataFrame, dims: list[str], measures: list[Column]) -> DataFrame:
    """Aggregate ``measures`` along a hierarchy: by all ``dims``, without the last, and so on up to the total.

    The columns are those of ``data_cube``.
    """
    return data_grouping_sets(df, dims, [dims[:size] for size in range(len(dims), -1, -1)], measures)


def data_grouping_sets(df: DataFrame, dims: list[str], sets: list[list[str]], measures: list[Column]) -> DataFrame:
    """Aggregate ``measures`` over the listed subsets of ``dims`` only; the columns are those of ``data_cube``."""
    found = df.groupingSets([[F.col(c) for c in own] for own in sets], *[F.col(c) for c in dims]).agg(
        *measures, F.grouping_id().cast("int").alias("grouping_id")
    )
    rest = [c for c in found.columns if c not in dims and c != "grouping_id"]
    return found.select(*dims, "grouping_id", *rest)


def iceberg_cube(rows: DataFrame, dims: list[str], count: str, sums: list[str], least: int) -> DataFrame:
    """The groups of a data cube in which the column ``count`` adds up to ``least`` or more.

    Built from few dimensions to many. A group below the minimum has no larger
    subgroup, so rows take part in a finer grouping only while the coarser group
    they come from is large enough. Every set of dimensions is reached on one way:
    dimensions are added in their order. The rows of each step are written once, in
    compressed columns. Returns ``dims``, grouping_id (as in
    ``data_cube``), ``count`` and ``sums``, all added up. Null is a value like any other.
    """
    spark, totals = rows.sparkSession, [F.sum(c).alias(c) for c in (count, *sums)]
    cells = reliable_checkpoint(rows.groupBy(*dims).agg(*totals))
    folder, full = run_dir(spark, "iceberg_cube"), 2 ** len(dims) - 1
    bits = {dim: 1 << (len(dims) - 1 - i) for i, dim in enumerate(dims)}
    grouped = [F.when(F.col("inside").bitwiseAND(bit) != 0, F.col(dim)).alias(dim) for dim, bit in bits.items()]
    alive = cells.withColumn("inside", F.lit(0))
    for level in range(len(dims) + 1):
        key = F.xxhash64("inside", *(F.coalesce(F.xxhash64(g), F.lit(0)) for g in grouped))
        alive = alive.withColumn("key", key)
        alive.write.parquet(f"{folder}/rows={level}")
        alive = spark.read.schema(alive.schema).parquet(f"{folder}/rows={level}")
        groups = alive.select("inside", "key", *grouped, count, *sums).groupBy("inside", "key", *dims).agg(*totals).where(F.col(count) >= least)
        path = f"{folder}/level={level}"
        groups.write.parquet(path)
        large = spark.read.schema(groups.schema).parquet(path).select("key")
        # Dimensions after the last one inside have lower bits than it.
        lowest = F.when(F.col("inside") == 0, F.lit(full + 1)).otherwise(F.col("inside").bitwiseAND(-F.col("inside")))
        further = F.filter(F.array(*(F.lit(bit) for bit in bits.values())), lambda bit: bit < lowest)
        alive = alive.join(large, "key", "left_semi").withColumn("bit", F.explode(further)).select(
            *dims, count, *sums, F.col("inside").bitwiseOR(F.col("bit")).alias("inside")
        )
    found = spark.read.schema(groups.schema).parquet(*(f"{folder}/level={level}" for level in range(len(dims) + 1)))
    return found.select(*dims, (F.lit(full) - F.col("inside")).alias("grouping_id"), count, *sums)


def add_to_cube(rows: DataFrame, dims: list[str], sums: list[str], folder: str, batch: str) -> None:
    """Add a batch of rows to the cube stored in ``folder``.

    Only the batch itself is read: its sums per combination of all ``dims`` go to
    a folder of their own, and a line in the list of batches makes them count. A
    batch that runs again, also after a failure halfway, takes the place of its
    earlier run.
    """
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows.groupBy(*dims).agg(*(F.sum(c).alias(c) for c in sums)).write.parquet(f"{folder}/cells/{run}")
    rows.sparkSession.createDataFrame([(batch, run)], "batch string, run string").coalesce(1).write.mode("append").parquet(f"{folder}/batches")


def stored_cube(spark: SparkSession, dims: list[str], sums: list[str], folder: str) -> DataFrame:
    """The data cube over all batches in ``folder``, from their stored sums."""
    batches = spark.read.schema("batch string, run string").parquet(f"{folder}/batches")
    runs = [r.run for r in batches.groupBy("batch").agg(F.max("run").alias("run")).collect()]
    return data_cube(spark.read.parquet(*(f"{folder}/cells/{run}" for run in runs)), dims, [F.sum(c).alias(c) for c in sums])
