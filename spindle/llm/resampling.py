"""Choose raw texts that read like a target collection, by importance resampling.

Two generative models give each hashed word and word pair a probability: one
from the target texts, one from all raw texts. The ratio of the two says how
much more likely a text is under the target. Texts are drawn without
replacement in proportion to that ratio: each log ratio gets Gumbel noise, and
the largest sums are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text import id_and_text, run_hashes, word_hashes, words
from spindle.operators.frequency import global_positions

BUCKETS = 1 << 16
#: N-grams that a text is weighed as, whatever its length.
NOMINAL_LENGTH = 100
#: The target's counts are topped up with so many n-grams per bucket, spread as in the raw texts.
#: A bucket that a small target happens to lack then says little.
PRIOR_PER_BUCKET = 20
#: Without a given size, the texts count that are at least so likely under the target.
LEAST_LOG_RATIO = -5.0


def ngram_buckets(raw: bytes | None) -> np.ndarray:
    """The buckets of a text's words and pairs of neighbouring words."""
    hashes = word_hashes(words(raw))
    pairs = run_hashes(hashes, 2) if len(hashes) > 1 else hashes[:0]
    return (np.concatenate([run_hashes(hashes, 1), pairs]) >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for raw in batch.column(1).to_pylist():
            buckets = ngram_buckets(raw)
            if len(buckets) > BUCKETS // 8:
                counts += np.bincount(buckets, minlength=BUCKETS)
            else:
                np.add.at(counts, buckets, 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    found = texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return counts


def log_gains(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """For each bucket, the log of its probability in the target over that in the raw texts."""
    raw = (raw_counts + 1) / (raw_counts + 1).sum()
    target = target_counts + PRIOR_PER_BUCKET * BUCKETS * raw
    return np.log(target / target.sum() / raw)


def resampled(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int | None = None, seed: int = 0,
    nominal_length: int | None = NOMINAL_LENGTH,
) -> DataFrame:
    """Draw ``size`` texts from ``docs`` that read like ``target``.

    Returns a row for each row of ``docs``: doc_id, log_ratio (how much more
    likely the text is under the target's model than under that of all texts),
    weight, position (1 for the first one drawn) and kept (position up to
    ``size``). The weight is the log ratio of ``nominal_length`` average n-grams
    of the text: with the plain ratio, long texts would come first or last. It
    is the log ratio itself if ``nominal_length`` is None. Without a size,
    as many are drawn as are not far less likely under the target than among
    the raw texts (a weight above -5). The noise depends on the seed and the id only.

    Null, empty and blank texts have the ratio 0 and come last. With an
    empty target all ratios are 0; rows that repeat an id get
    positions of their own. Other columns are not read.
    """
    texts = id_and_text(docs, id_col, text_col)
    gains = log_gains(_bucket_counts(texts), _bucket_counts(id_and_text(target, id_col, text_col)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_buckets(raw) for raw in batch.column(1).to_pylist()]
            ratios = [float(gains[b].sum()) for b in found]
            weights = [nominal_length * ratio / len(b) if nominal_length and len(b) else ratio for ratio, b in zip(ratios, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ratios, pa.float64()), pa.array(weights, pa.float64()), pa.array([len(b) > 0 for b in found])],
                names=["doc_id", "log_ratio", "weight", "worded"],
            )

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = texts.mapInArrow(weigh, "doc_id long, log_ratio double, weight double, worded boolean").withColumn(
        "drawn", F.col("weight") - F.log(-F.log(uniform))
    )
    placed = global_positions(weighed, [F.desc("worded"), F.desc("drawn"), F.asc("doc_id")], "position")
    if size is None:
        size = placed.where(F.col("worded") & (F.col("weight") > LEAST_LOG_RATIO)).count()
    return placed.select(
        "doc_id", "log_ratio", "weight", (F.col("position") + 1).alias("position"), (F.col("worded") & (F.col("position") < size)).alias("kept")
    )
