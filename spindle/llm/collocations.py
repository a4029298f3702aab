"""Collocations, mined from stripes: one counter of next words for each prefix.

A stripe belongs to a run of words, its prefix, and counts what follows each
occurrence: a word, or nothing of interest (the end of a piece, or a word too
rare to extend a frequent phrase). Tasks count stripes for some text at a time,
and stripes of one prefix are added up entry by entry. A merged stripe then
tells three things: its entries are the counts of all one-word extensions, its
sum is the count of the prefix, and its largest entry shows whether a longer
phrase occurs as often as the prefix does.

The texts are read four times: for the empty prefix (single words), for
prefixes of one word, of two, and of more. Each time only prefixes that can
still be frequent are counted. They are recognised by a table of bits of bounded
size, which may let rare prefixes through but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.tables import written
from spindle.llm.text import run_hashes, word_hashes

#: Stands between pieces; no UTF-8 text has this byte.
END = b"\xff"
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(bytes(range(65, 91)) + _ENDS, bytes(range(97, 123)) + END * len(_ENDS))

#: Words that a task counts before it hands its stripes on, and bytes of a text taken at a time.
CHUNK_WORDS = 5_000_000
CHUNK_BYTES = 4_000_000
#: Different words after which a task starts to number them anew.
MOST_WORDS = 1_000_000
#: Bits of the largest table of frequent phrases (32 MB), in blocks of 8 KB.
MOST_BITS = 2**28
BLOCK_BITS = 2**16

_STRIPE = "lang string, prefix binary, part int, words binary, counts binary"


def pieces(raw: bytes | None) -> Iterator[list[bytes]]:
    """The lower-cased words of a text with ``END`` after each piece, some megabytes at a time."""
    folded, start = (raw or b"").translate(_FOLD), 0
    while start < len(folded):
        stop = folded.find(END, start + CHUNK_BYTES)
        stop = len(folded) if stop < 0 else stop
        yield [*folded[start:stop].replace(END, b" \xff ").split(), END]
        start = stop + 1


class Frequent:
    """A table of bits in which the hashes of all frequent phrases are set."""

    def __init__(self, size: int, blocks: dict[int, bytes]):
        self.size = size
        self.bits = np.zeros(size // 8, np.uint8)
        for block, packed in blocks.items():
            self.bits[block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8] = np.frombuffer(packed, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes % np.uint64(self.size)
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_table(phrases: DataFrame, length: int) -> Frequent:
    """The table for a column ``phrase`` of ``length`` words each, with some 16 bits a phrase."""
    size = min(MOST_BITS, max(BLOCK_BITS, 2 ** (phrases.count() * 16).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [run_hashes(word_hashes(p.split(b" ")), length)[0] for p in batch.column(0).to_pylist()]
            found = np.unique(np.array(hashes, np.uint64) % np.uint64(size)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found // BLOCK_BITS), pa.array(found % BLOCK_BITS)], names=["block", "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for block in batch.column(1):
                bits = np.zeros(BLOCK_BITS, np.uint8)
                bits[block.values.to_numpy()] = 1
                blocks.append(np.packbits(bits, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blocks, pa.binary())], names=["block", "bits"])

    blocks = (
        phrases.select(F.col("phrase").cast("binary")).mapInArrow(places, "block long, place long").distinct()
        .groupBy("block").agg(F.collect_list("place").alias("places")).mapInArrow(packed, "block long, bits binary")
    )
    return Frequent(size, {row.block: bytes(row.bits) for row in blocks.collect()})


class _Stripes:
    """Partial stripes on their way out of a task, as rows of ``_STRIPE``."""

    def __init__(self):
        self.columns = [[], [], [], [], []]

    def add(self, lang: str, prefix: bytes, part: int, words: list[bytes], counts: np.ndarray) -> None:
        for column, value in zip(self.columns, (lang, prefix, part, b" ".join(words), counts.astype(np.int64).tobytes())):
            column.append(value)

    def batches(self) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.binary(), pa.int32(), pa.binary(), pa.binary())
        for start in range(0, len(self.columns[0]), 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[start : start + 10_000], kind) for c, kind in zip(self.columns, kinds)],
                names=["lang", "prefix", "part", "words", "counts"],
            )


class _Words(dict):
    """Numbers for the words that a task meets; 0 is ``END``."""

    def __init__(self):
        super().__init__({END: 0})
        self.words = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, dict[str, np.ndarray]]]:
    """The numbered words of a task's texts by language, about ``CHUNK_WORDS`` at a time."""
    known, held, size = _Words(), {}, 0
    for batch in batches:
        for lang, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
            for words in pieces(raw.as_py()):
                held.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield known, {own: np.concatenate(parts) for own, parts in held.items()}
                    held, size = {}, 0
                    if len(known) > MOST_WORDS:
                        known = _Words()
    yield known, {own: np.concatenate(parts) for own, parts in held.items()}


def _single_words(parts: int):
    """The stripes of the empty prefix, cut into ``parts`` by the next word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known, chunk in _chunks(batches):
            out = _Stripes()
            for lang, ids in chunk.items():
                counts = np.bincount(ids)
                counts[0] = 0
                own = np.flatnonzero(counts)
                part = np.array([crc32(known.words[i]) % parts for i in own], np.int64)
                for number in np.unique(part).tolist():
                    here = own[part == number]
                    out.add(lang, b"", number, [known.words[i] for i in here], counts[here])
            yield from out.batches()

    return run


def _extensions(lengths: range, frequent: Frequent, wide: dict[tuple[str, bytes], int]):
    """The stripes of all prefixes of ``lengths`` words that can be frequent.

    ``frequent`` has the runs of ``lengths.start`` words that are. A longer prefix
    can only be frequent if all such runs inside it are. ``wide`` says into how many
    parts the stripe of a very common run is cut, so that no task has to merge all of it.
    """
    width = lengths.start

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known, chunk in _chunks(batches):
            out, hashes = _Stripes(), word_hashes(known.words)
            for lang, ids in chunk.items():
                if len(ids) <= width:
                    continue
                ids = ids.astype(np.int64)
                # Where a frequent run of ``width`` words begins; none contains the end of a piece.
                going = frequent.has(run_hashes(hashes[ids], width))
                for place in range(width):
                    going &= ids[place : len(ids) - width + 1 + place] > 0
                begins = np.flatnonzero(going)
                # A number for each distinct run, word by word.
                run_of = np.zeros(len(begins), np.int64)
                for length in range(1, lengths.stop):
                    if length > width:
                        longer = going[begins + length - width]
                        begins, run_of = begins[longer], run_of[longer]
                    run_of = np.unique(run_of << 32 | ids[begins + length - 1], return_inverse=True)[1]
                    if length not in lengths or not len(begins):
                        continue
                    after = np.where(going[begins + length - width + 1], ids[begins + length], 0)
                    run_and_next, first, counts = np.unique(run_of << 32 | after, return_index=True, return_counts=True)
                    nexts, bounds = run_and_next & 0xFFFFFFFF, np.flatnonzero(np.diff(run_and_next >> 32, prepend=-1, append=-1))
                    for low, high in zip(bounds[:-1], bounds[1:]):
                        start = begins[first[low]]
                        prefix = [known.words[i] for i in ids[start : start + length]]
                        own, own_counts = nexts[low:high], counts[low:high]
                        parts = wide.get((lang, b" ".join(prefix[:width])), 1)
                        if parts == 1:
                            out.add(lang, b" ".join(prefix), 0, [known.words[i] for i in own], own_counts)
                            continue
                        part = hashes[own] % np.uint64(parts)
                        for number in np.unique(part):
                            here = part == number
                            out.add(lang, b" ".join(prefix), int(number), [known.words[i] for i in own[here]], own_counts[here])
            yield from out.batches()

    return run


def _merge(least: int):
    """Add up the partial stripes of each prefix, which come one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, stripe, rows = None, {}, []

        def closed() -> dict:
            frequent = [(word, count) for word, count in stripe.items() if word and count >= least]
            return {
                "lang": key[0], "prefix": key[1], "total": sum(stripe.values()),
                "next": [word for word, _ in frequent], "a": [count for _, count in frequent],
            }

        schema = pa.schema([
            ("lang", pa.string()), ("prefix", pa.binary()), ("total", pa.int64()),
            ("next", pa.list_(pa.binary())), ("a", pa.list_(pa.int64())),
        ])
        for batch in batches:
            for lang, prefix, part, words, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if (lang, prefix, part) != key:
                    if key:
                        rows.append(closed())
                    key, stripe = (lang, prefix, part), {}
                so_far = stripe.get
                for word, count in zip(words.split(b" "), np.frombuffer(counts, np.int64).tolist()):
                    stripe[word] = so_far(word, 0) + count
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
        if key:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    return run


def _stripes(partial: DataFrame, least: int) -> DataFrame:
    """The merged stripes, without entries that occur fewer than ``least`` times."""
    merged = (
        partial.repartition("lang", "prefix", "part").sortWithinPartitions("lang", "prefix", "part")
        .mapInArrow(_merge(least), "lang string, prefix binary, total long, next array<binary>, a array<long>")
    )
    return written(
        merged.select("lang", F.col("prefix").cast("string").alias("prefix"), "total", F.arrays_zip("next", "a").alias("entries")), "stripes"
    )


def _extended(stripes: DataFrame) -> DataFrame:
    """One row for each frequent one-word extension of a prefix."""
    entry = stripes.select("lang", "prefix", F.explode("entries").alias("e"))
    return entry.select("lang", F.ltrim(F.concat_ws(" ", "prefix", F.col("e.next").cast("string"))).alias("phrase"), F.col("e.a").alias("a"))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, first: int = 2000
) -> DataFrame:
    """The phrases of 2 to ``longest`` words whose parts belong together most, per language.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends. A phrase counts
    if it occurs at least ``least`` times within pieces. Its score is
    floor(1000 * a * n / (l * r)), with a, l and r the counts of the phrase and
    of its two parts and n that of all words; the cut with the lowest score
    counts, the earliest on a tie. Phrases inside a longer one that occurs as
    often are left out. Returns each language's ``first`` phrases as lang, rank,
    phrase, a, l, r, n, score.

    A null language is ``und``. Null and empty texts hold no words, repeated rows
    count as often as they occur, and a text may have any length.
    """
    if longest < 2 or least < 1:
        raise ValueError("phrases have at least two words and occur at least once")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].cast("binary").alias("raw"))

    empty = _stripes(texts.mapInArrow(_single_words(parts), _STRIPE), least)
    sizes = empty.groupBy("lang").agg(F.sum("total").alias("n"))
    bound = max(least, (sizes.agg(F.sum("n")).first()[0] or 0) // parts)

    def wide(phrases: DataFrame) -> dict[tuple[str, bytes], int]:
        """Phrases with more than a partition's share of all words: fewer than there are partitions."""
        return {(r.lang, r.phrase.encode()): min(parts, 1 + r.a // bound) for r in phrases.where(F.col("a") > bound).collect()}

    found, phrases, stripes = _extended(empty), None, None
    # One word, two words, and then all longer prefixes at once: few runs are left by then.
    for lengths in (range(1, 2), range(2, 3), range(3, longest)):
        if lengths.start < longest:
            partial = texts.mapInArrow(_extensions(range(lengths.start, min(lengths.stop, longest)), frequent_table(found, lengths.start), wide(found)), _STRIPE)
            merged = _stripes(partial, least)
            found = _extended(merged)
            phrases, stripes = (found, merged) if phrases is None else (phrases.unionByName(found), stripes.unionByName(merged))

    # The sum and the largest entry of each stripe: the prefix's own count, and that of its best extension.
    prefixes = stripes.groupBy("lang", F.col("prefix").alias("phrase")).agg(
        F.sum("total").alias("f"), F.max(F.array_max("entries.a")).alias("to_the_right")
    )
    parts_of = F.split("phrase", " ")
    to_the_left = phrases.groupBy("lang", F.array_join(F.slice(parts_of, 2, longest), " ").alias("phrase")).agg(F.max("a").alias("to_the_left"))
    alone = (
        phrases.join(prefixes.select("lang", "phrase", "to_the_right"), ["lang", "phrase"], "left").join(to_the_left, ["lang", "phrase"], "left")
        .where("coalesce(greatest(to_the_left, to_the_right), 0) < a")
    )
    cuts = alone.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(parts_of) - 1)).alias("k")).select(
        "*", F.array_join(F.slice(parts_of, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(parts_of, F.col("k") + 1, F.lit(longest)), " ").alias("tail"),
    )
    scored = (
        cuts.join(prefixes.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(prefixes.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
        .join(sizes, "lang")
        # Products of counts pass 64 bits; decimals hold them exactly.
        .withColumn("score", F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
        .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")
    )
