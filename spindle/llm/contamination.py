"""Find benchmark passages in documents, also where some words were replaced.

A spaced seed is a mask over 11 consecutive words that reads 6 of them and
ignores the others. A passage with replaced words still gives equal hashes
wherever the replaced words fall on ignored positions. Three masks are laid
over every position of every text. Hashes that a document shares with a
benchmark item point to an alignment of the two, and the words along that
alignment decide. Items shorter than the masks are found by a hash of all their
words, which is compared with every run of as many words in the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.tables import written
from spindle.llm.text import id_and_text, mixed, run_hashes, word_hashes, words

#: 1: the word is read; 0: it may differ.
MASKS = ("11011000101", "10100110011", "11100010011")
SPAN = 11
#: An overlap counts from so many equal words on (all words, in items with fewer) ...
LEAST_WORDS = 12
#: ... and so many replaced words weigh as much as one equal word more: 80 % must be equal.
REPLACED_WEIGHT = 4
#: log2 of the bits of the filter that tells which hashes any benchmark item has.
FILTER_BITS = 24


def seed_hashes(hashes: np.ndarray) -> np.ndarray:
    """One row per mask: the hash of the words it reads at each position.

    Texts shorter than the masks have none.
    """
    count = max(0, len(hashes) - SPAN + 1)
    rows = []
    for number, mask in enumerate(MASKS):
        total = np.full(count, number + 1, np.uint64)
        for place, read in enumerate(mask):
            if read == "1":
                total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[place : place + count]
        rows.append(mixed(total))
    return np.stack(rows)


def best_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """The stretch where equal words most outweigh replaced ones: start, end, number of equal words."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -REPLACED_WEIGHT))])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    start = int(total[: end + 1].argmin())
    return start, end, int(equal[start:end].sum())


def overlaps(equal: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """All separate stretches with ``least`` equal words or more: the best one, then those before and after it."""
    parts = [(0, len(equal))]
    while parts:
        low, high = parts.pop()
        if high - low < least:
            continue
        first, last, n_equal = best_overlap(equal[low:high])
        if n_equal >= least:
            yield low + first, low + last, n_equal
            parts += [(low, low + first), (low + last, high)]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [word_hashes(words(raw)) for raw in batch.column(1).to_pylist()]
        # A short item has one seed: the hash of the whole.
        seeds = [seed_hashes(t) if len(t) >= SPAN else run_hashes(t, SPAN)[None] for t in tokens]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([t.view(np.int64) for t in tokens], pa.list_(pa.int64())),
                pa.array([s.ravel().view(np.int64) for s in seeds], pa.list_(pa.int64())),
                pa.array([np.tile(np.arange(s.shape[1]), len(s)) for s in seeds], pa.list_(pa.int32())),
            ],
            names=["item_id", "item_words", "seeds", "places"],
        )


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's non-zero 64-bit words for the seeds of one partition."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    for batch in batches:
        bits[_bit(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))] = True
    packed = np.packbits(bits).view(np.int64)
    used = np.flatnonzero(packed)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(packed[used])], names=["place", "word"])


def _bit(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _regions(bits: np.ndarray, margin: int):
    """For each stretch of a document around filter hits: its words and the hits in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], [], [], [], []]
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = word_hashes(words(raw))
                seeds = seed_hashes(tokens)
                masks, places = np.nonzero(bits[_bit(seeds)])
                if not len(places):
                    continue
                order = np.argsort(places, kind="stable")
                masks, places = masks[order], places[order]
                cuts = np.flatnonzero(np.diff(places) > margin) + 1
                for m, p in zip(np.split(masks, cuts), np.split(places, cuts)):
                    start = max(0, p[0] - margin)
                    row = (doc_id, start, tokens[start : p[-1] + SPAN + margin].view(np.int64), seeds[m, p].view(np.int64), p - start)
                    for column, value in zip(found, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())))],
                names=["doc_id", "start", "doc_words", "seeds", "places"],
            )

    return run


def _short_runs(bits: np.ndarray, lengths: list[int]):
    """The documents' runs of these lengths that hit the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, sizes, seeds = [], [], [], []
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = word_hashes(words(raw))
                for length in lengths:
                    if length > len(tokens):
                        continue
                    runs = run_hashes(tokens, length)
                    places = np.flatnonzero(bits[_bit(runs)])
                    ids += [doc_id] * len(places)
                    sizes += [length] * len(places)
                    starts += places.tolist()
                    seeds += runs[places].view(np.int64).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, sizes, seeds)], names=["doc_id", "start_word", "n_words", "seed"])

    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        columns = [batch.column(i).to_pylist() for i in range(3)]
        for doc_id, item_id, start, shift, doc, item in zip(*columns, batch.column(3).to_pylist(), batch.column(4), batch.column(5)):
            doc, item = (x.values.to_numpy() for x in (doc, item))
            low, high = max(0, -shift), min(len(item), len(doc) - shift)
            if high <= low:
                continue
            for first, last, equal in overlaps(item[low:high] == doc[low + shift : high + shift], min(LEAST_WORDS, len(item))):
                found.append((doc_id, item_id, start + low + shift + first, last - first, equal, len(item)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 6)],
            names=["doc_id", "item_id", "start_word", "n_words", "n_equal", "item_words"],
        )


def contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", margin: int = 64,
) -> DataFrame:
    """Where documents repeat benchmark items.

    Returns doc_id, item_id, start_word (counted from 0), n_words, n_equal and
    item_words: one row for each place in a document that overlaps an item in
    at least 12 equal words, four fifths of the stretch or more. Items of
    fewer words must occur whole. ``margin`` is how many words before the
    first and after the last shared seed are read.

    Null, empty and blank texts, on either side, and items without an id match
    nothing. Repeated rows give repeated matches only once. The benchmark may
    have any size: a filter of fixed size, built from all items, spares the
    documents' other seeds the join.
    """
    items = written(
        benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("binary").alias("raw"))
        .where("item_id is not null").dropDuplicates()
        .mapInArrow(_item_seeds, "item_id long, item_words array<long>, seeds array<long>, places array<int>"),
        "benchmark_seeds",
    )
    posted = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place")
    )
    # At most 2**18 words of 64 bits, whatever the benchmark's size.
    filled = (
        posted.select("seed").mapInArrow(_filter_words, "place long, word long")
        .groupBy("place").agg(F.bit_or("word").alias("word")).toPandas()
    )
    packed = np.zeros((1 << FILTER_BITS) // 64, np.int64)
    packed[filled["place"].to_numpy(np.int64)] = filled["word"].to_numpy(np.int64)
    bits = np.unpackbits(packed.view(np.uint8)).view(bool)

    texts = id_and_text(docs, id_col, text_col)
    regions = written(
        texts.mapInArrow(
            _regions(bits, margin),
            "doc_id long, start long, doc_words array<long>, seeds array<long>, places array<int>",
        ),
        "regions",
    )
    hits = regions.select("doc_id", "start", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "doc_id", "start", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place")
    )
    aligned = hits.join(posted, "seed").select(
        "doc_id", "item_id", "start", (F.col("place") - F.col("item_place")).alias("shift")
    ).distinct()
    found = (
        aligned.join(regions.select("doc_id", "start", "doc_words").dropDuplicates(["doc_id", "start"]), ["doc_id", "start"])
        .join(items.select("item_id", "item_words"), "item_id")
        .select("doc_id", "item_id", "start", "shift", "doc_words", "item_words")
        .mapInArrow(_verify, "doc_id long, item_id long, start_word long, n_words long, n_equal long, item_words long")
    )
    lengths = [n for n, in items.select(F.size("item_words").alias("n")).where(F.col("n").between(1, SPAN - 1)).distinct().collect()]
    if lengths:
        whole = texts.mapInArrow(_short_runs(bits, lengths), "doc_id long, start_word long, n_words long, seed long").join(posted, "seed")
        found = found.unionByName(whole.select("doc_id", "item_id", "start_word", "n_words", F.col("n_words").alias("n_equal"), F.col("n_words").alias("item_words")))
    return found.distinct()
