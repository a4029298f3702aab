"""Nearest neighbours by cosine, found through a permutation index.

A vector is represented by the order in which it sees a set of pivots: the
nearest pivot first. Vectors that lie close together see the pivots in nearly
the same order. The index posts each vector, with the rank of the pivot, in
the inverted files of its nearest pivots. A query reads only the files of its
own nearest pivots, adds up the footrule distance between the two orders, and
compares the original vectors of the best tenth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.tables import written

PIVOTS = 256
#: Ranks that are posted; pivots further away count as equally far.
PREFIX = 64
#: The part of each block whose original vectors are compared, and the least number of them.
COMPARED_SHARE = 0.1
COMPARED_LEAST = 300
BLOCK = 4096
#: Cosines that agree in so many decimals are a tie: vectors of one direction differ by rounding only.
TIE_DIGITS = 12


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; dividing by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_pivots(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


class InvertedFiles:
    """For each pivot, the vectors that have it among their nearest, with what its rank is worth."""

    def __init__(self, orders: np.ndarray, n_pivots: int) -> None:
        self.size, self.length = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.rows, ranks = by_pivot // self.length, by_pivot % self.length
        self.worth = (self.length - ranks).astype(np.int32)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))

    def likeness(self, order: np.ndarray) -> np.ndarray:
        """How alike every vector's order is to this one: the largest footrule distance less theirs, halved."""
        total = np.zeros(self.size, np.int32)
        for rank, pivot in enumerate(order):
            own = slice(self.starts[pivot], self.starts[pivot + 1])
            total[self.rows[own]] += np.minimum(self.worth[own], self.length - rank)
        return total


def _search(pivots: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], [], []]
            for queries, rows in zip(batch.column(0), batch.column(1)):
                (query_ids, asked), (ids, vectors) = (
                    (part.values.field(0), _units(np.stack(part.values.field(1).to_numpy(zero_copy_only=False)).astype(float)))
                    for part in (queries, rows)
                )
                # In the order of their smallest ids, so that equal vectors are taken by id.
                by_id = np.argsort([own[0].as_py() for own in ids], kind="stable")
                ids, vectors = ids.take(pa.array(by_id)), vectors[by_id]
                files = InvertedFiles(nearest_pivots(vectors, pivots), len(pivots))
                compared = min(len(vectors), max(COMPARED_LEAST, k, int(COMPARED_SHARE * len(vectors))))
                for query_id, unit, order in zip(query_ids.to_pylist(), asked, nearest_pivots(asked, pivots)):
                    near = np.sort(np.argsort(-files.likeness(order), kind="stable")[:compared])
                    scores = vectors[near] @ unit
                    # Copies of the query's own vector hold its id, so one more is kept than asked for.
                    best = np.argsort(-np.round(scores, TIE_DIGITS), kind="stable")[: k + 1]
                    found[0] += [query_id] * len(best)
                    found[1] += ids.take(pa.array(near[best])).to_pylist()
                    found[2] += scores[best].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[0], pa.int64()), pa.array(found[1], pa.list_(pa.int64())), pa.array(found[2], pa.float64())],
                names=["query_id", "vec_ids", "score"],
            )

    return run


def nearest_neighbours(
    table: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5
) -> DataFrame:
    """The ``k`` nearest rows of each row that the condition ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the
    original vectors in double precision. Equal scores rank by id. A row is no
    neighbour of its own. All rows are searched, in blocks that each meet all
    queries, in blocks too.

    Rows with a null id, and vectors that are null, empty, zero or hold a null
    or non-finite component, take no part; nor do vectors whose length differs
    from that of most. Repeated rows count once. Copies of one vector are
    indexed once with their smallest k + 1 ids, which is all that a query can
    return, so a very common vector costs no more than another.
    """
    vectors = table.select(
        table[id_col].cast("long").alias("vec_id"), table[vector_col].cast("array<double>").alias("vector"), queries.alias("asks")
    ).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    spark = table.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    vectors = written(vectors.where(F.size("vector") == lengths["length"]).distinct(), "vectors")

    copies = Window.partitionBy("vector").orderBy("vec_id")
    classes = (
        vectors.select("vector", "vec_id").withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids"))
    )
    classes = written(classes, "vector_classes")
    chosen = classes.orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).select("vector").toPandas()
    pivots = _units(np.stack(chosen["vector"]))

    asking = vectors.where("asks").select("vec_id", "vector")
    row_blocks, query_blocks = (max(1, -(-part.count() // BLOCK)) for part in (classes, asking))
    query_side = (
        asking.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("q"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    )
    row_side = (
        classes.groupBy(F.pmod(F.xxhash64("vector"), F.lit(row_blocks)).alias("r"))
        .agg(F.collect_list(F.struct("vec_ids", "vector")).alias("rows"))
        .withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    )
    found = (
        query_side.join(row_side, "q").repartition(row_blocks * query_blocks, "q", "r").select("queries", "rows")
        .mapInArrow(_search(pivots, k), "query_id long, vec_ids array<long>, score double")
        .select("query_id", "score", F.explode("vec_ids").alias("vec_id")).where("vec_id <> query_id")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DIGITS)), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
