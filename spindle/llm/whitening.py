"""Whiten vectors with their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. The
covariance is never formed: each pass over the vectors multiplies it with a few
columns at once, as a sum of partial products. A polynomial of the covariance,
built up pass by pass, damps the part of the spectrum that isn't wanted; QR and a
Rayleigh-Ritz step then turn the columns towards the components, until their
residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.tables import written

#: Columns iterated with; those beyond the wanted components speed convergence up.
COLUMNS = 32
DEGREE = 20
#: Residual, relative to the largest eigenvalue, at which components are certified.
TOLERANCE = 1e-12
BLOCK_BYTES = 4_000_000
_WHOLE = 2**62


def quantised(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and the whole numbers floor(256 * c) of each usable vector."""
    entries = vectors[vector_col].cast("array<double>")
    unusable = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.where(entries.isNotNull() & (F.size(entries) > 0) & ~unusable)
    return usable.select(vectors[id_col].alias("vec_id"), F.transform(entries, lambda c: F.floor(c * 256)).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(width: int):
    """Pack rows into blocks of some megabytes."""
    rows = max(1, BLOCK_BYTES // (8 * width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            parts = [x[start : start + rows].tobytes() for start in range(0, len(x), rows)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["block"])

    return run


def _rows_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)


def exact_sums(blocks: DataFrame, width: int) -> tuple[int, list[int], list[int]]:
    """Number of rows, and for each dimension the exact sum and sum of squares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares = 0, np.zeros(width, object), np.zeros(width, object)
        for x in _rows_of(batches, width):
            n += len(x)
            largest = max(-int(x.min()), int(x.max()), 1)
            x = x if largest**2 * len(x) < _WHOLE else x.astype(object)
            sums += x.sum(axis=0).astype(object)
            squares += (x * x).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array([n] * width, pa.int64()),
             *(pa.array([int(v) for v in part], pa.decimal128(38, 0)) for part in (sums, squares))],
            names=["i", "n", "s", "q"],
        )

    rows = (
        blocks.mapInArrow(run, "i int, n long, s decimal(38,0), q decimal(38,0)")
        .groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q")).orderBy("i").collect()
    )
    return (rows[0].n, [int(r.s) for r in rows], [int(r.q) for r in rows]) if rows else (0, [], [])


def covariance_product(blocks: DataFrame, n: int, mean: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of all rows with some columns, in one pass."""
    width = len(mean)

    def times(columns: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(columns)
            for x in _rows_of(batches, width):
                centred = x - mean
                total += centred.T @ (centred @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "y"])

        sums = [F.sum(F.col("y")[k]).alias(f"y{k}") for k in range(columns.shape[1])]
        rows = blocks.mapInArrow(run, "i int, y array<double>").groupBy("i").agg(*sums).collect()
        return np.array([row[1:] for row in sorted(rows)]) / n

    return times


def _filtered(times: Callable[[np.ndarray], np.ndarray], ritz: np.ndarray, q: np.ndarray, vq: np.ndarray, wanted: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, applied to ``q``.

    It stays small from 0 to the lowest Ritz value and grows fast above. The
    columns are scaled to keep the largest component at about 1. The degree is
    lower where the first component would outgrow the last wanted one.
    """
    half = max(ritz[-1], 1e-9 * ritz[0]) / 2
    growth = np.arccosh(np.maximum(1.0, np.array([ritz[0], ritz[wanted - 1]]) / half - 1))
    degree = int(np.clip(math.log(1e8) / max(growth[0] - growth[1], 1e-9), 2, DEGREE))
    scale = half / (ritz[0] - half)
    first = scale
    before, now = q, (vq - half * q) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def leading_components(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, seed: int = 0, most_rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit eigenvectors (as columns)."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, min(width, COLUMNS + wanted))))[0]
    best = math.inf
    for _ in range(most_rounds):
        vq = times(q)
        projected = q.T @ vq
        ritz, turn = np.linalg.eigh((projected + projected.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq - q * ritz, axis=0)[:wanted].max()
        # Rounding sets a floor: stop there too, once the components are good to it.
        if residual <= TOLERANCE * ritz[0] or (residual <= 1e-10 * ritz[0] and residual > best / 2):
            return ritz[:wanted], q[:, :wanted]
        best = min(best, residual)
        q = np.linalg.qr(_filtered(times, ritz, q, vq, wanted))[0]
    raise RuntimeError(f"components not certified within {most_rounds} rounds")


def _projected(width: int, n: int, sums: list[int], mean: np.ndarray, whiten: np.ndarray, explained: np.ndarray, error: float):
    count = whiten.shape[1]
    offsets = np.array(sums, object)
    farthest = max(map(abs, sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1), width)
            largest = n * max(-int(x.min()), int(x.max()), 1) + farthest
            apart = n * x - offsets.astype(np.int64) if largest**2 * width < _WHOLE else n * x.astype(object) - offsets
            deviation = [int(d) if d < 2**63 else None for d in (apart * apart).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * count, n)),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(((x - mean) @ whiten).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(x) * count, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Every vector's coordinates on the leading components, scaled to unit variance.

    Entries are rounded down to 1/256 first, so that counts and sums are exact.
    Components are fitted on each distinct vector once, so copies don't weigh
    more. Returns vec_id, component (from 1), n (distinct vectors), deviation
    (squared distance from the mean, times n squared), whitened, explained (the
    component's share of all variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity, at most).

    Null and empty vectors, those with null or non-finite entries, and those
    whose length isn't the most common one are left out. Components without
    variance are left out too, so equal vectors alone give no rows. A deviation
    beyond 64 bits is null. Repeated rows are all returned.
    """
    schema = f"vec_id {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = written(quantised(vectors, id_col, vector_col), "quantised")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    width = lengths.width
    rows = rows.where(F.size("x") == width)
    blocks = written(rows.select("x").distinct().mapInArrow(_blocks(width), "block binary"), "distinct_vectors")
    n, sums, squares = exact_sums(blocks, width)
    mean = np.array([s / n for s in sums])
    trace = sum(n * q - s * s for s, q in zip(sums, squares)) / n**2
    if not trace:
        return rows.sparkSession.createDataFrame([], schema)
    times = covariance_product(blocks, n, mean)
    values, vectors_found = leading_components(times, width, min(width, components))
    varied = values > 1e-12 * trace
    values, found = values[varied], vectors_found[:, varied]
    whiten = found / np.sqrt(values)
    error = float(np.abs(whiten.T @ times(whiten) - np.eye(len(values))).max())
    return rows.mapInArrow(_projected(width, n, sums, mean, whiten, values / trace, error), schema)
