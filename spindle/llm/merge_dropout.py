"""Encode texts with a SentencePiece vocabulary of the merge (BPE) type, with merge-dropout.

Encoding starts from single characters and keeps an agenda of neighbours
that form a longer piece, best piece first. Each merge that comes up is
skipped with a given probability, which numbers drawn from the seed, the document and
the merge's turn in it decide. Each occurrence of a word is thus split on its own.
The same seed always gives the same pieces, on any machine, and another seed
gives another segmentation of the same text. All of them decode to exactly that
text. Without dropout the ids are SentencePiece's.

What a word becomes depends only on which of its turns are skipped. That is
worked out once for each word and set of skipped turns, and kept.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SPACE = "▁"
#: Merges never cross from a word into the spaces that follow it, or a line end.
_SEGMENTS = re.compile(r"\n| *[^ \n]+| +")
#: A literal U+2581 must not pass for a space; no piece has this form.
_LITERAL = "\0" + SPACE
#: Segments of more characters need an agenda that stays quick at any length.
SHORT = 64
_NEVER = 1 << 62
#: Turns that are drawn at once.
_BLOCK = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and ranks (the smallest merges first), the ids of the 256 byte pieces, and each id's bytes."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    raw: list[bytes]


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a merge-type model with byte pieces; raises ValueError for another one."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    whole_ranks = all(model.get_score(i).is_integer() for i in plain)
    if len(byte_ids) != 256 or not whole_ranks or any(SPACE in pieces[i].lstrip(SPACE) or "\n" in pieces[i] for i in plain):
        raise ValueError(f"not a merge-type model with byte pieces and pieces within words: {model_file}")
    raw = [b""] * size
    for i in plain:
        raw[i] = pieces[i].replace(SPACE, " ").encode()
    for value, i in enumerate(byte_ids):
        raw[i] = bytes([value])
    ranks = {pieces[i]: -int(model.get_score(i)) for i in plain}
    return Vocabulary({pieces[i]: i for i in plain}, ranks, byte_ids, raw)


class Segmenter(dict):
    """The ids of each segment (a word with the spaces before it), worked out once and kept.

    A key is a segment, or a segment and an int whose bits are its skipped
    turns. Behind the ids stands the number of turns that the merging took.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int) -> None:
        super().__init__()
        self.vocabulary, self.seed = vocabulary, seed
        self.limit = int(dropout * (1 << 32))

    def __missing__(self, key: str | tuple[str, int]) -> tuple[int, ...]:
        ids = self[key] = self.segmented(*key) if isinstance(key, tuple) else self.segmented(key)
        return ids

    def skipped_turns(self, text: str, doc_id: int) -> list[int]:
        """The turns that a document skips, in order, and a last one that never comes."""
        skipped = []
        if self.limit:
            source = np.random.Philox(key=xxh3_64_intdigest(f"{self.seed} {doc_id} {text}"))
            # Each character brings one pair at first and two more by a merge.
            most = 3 * len(text)
            for start in range(0, most, _BLOCK):
                drawn = source.random_raw(min(_BLOCK, most - start)) >> np.uint64(32)
                skipped += (np.flatnonzero(drawn < self.limit) + start).tolist()
        return [*skipped, _NEVER]

    def segmented(self, segment: str, skipped: int = 0) -> tuple[int, ...]:
        parts = [SPACE if c == " " else _LITERAL if c == SPACE else c for c in segment]
        ids: list[int] = []
        parts, turns = (self.merged_short if len(parts) <= SHORT else self.merged_long)(parts, skipped)
        for part in parts:
            known = self.vocabulary.ids.get(part)
            if known is None:
                ids.extend(self.vocabulary.byte_ids[b] for b in part[-1].encode())
            else:
                ids.append(known)
        return (*ids, turns)

    def merged_short(self, parts: list[str], skipped: int) -> tuple[list[str], int]:
        """What ``merged_long`` returns, with a plain list as the agenda: quicker for words of usual length."""
        rank_of, turn = self.vocabulary.ranks.get, 0
        agenda = [rank_of(left + right, _NEVER) for left, right in pairwise(parts)]
        while agenda and (rank := min(agenda)) != _NEVER:
            left = agenda.index(rank)
            turn += 1
            if skipped >> (turn - 1) & 1:
                agenda[left] = _NEVER
                continue
            del agenda[left]
            pair = parts[left] = parts[left] + parts.pop(left + 1)
            if left:
                agenda[left - 1] = rank_of(parts[left - 1] + pair, _NEVER)
            if left < len(agenda):
                agenda[left] = rank_of(pair + parts[left + 1], _NEVER)
        return parts, turn

    def merged_long(self, parts: list[str], skipped: int) -> tuple[list[str], int]:
        """Merge neighbours, best piece first and from the left, but for the skipped turns; returns the parts and the number of turns."""
        turn, skips = 0, f"{skipped:b}"[::-1]
        ranks, size = self.vocabulary.ranks, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(ranks[pair], i, i + 1, pair) for i in range(size - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if not parts[left] or after[left] != right or parts[left] + parts[right] != pair:
                continue
            turn += 1
            if skips[turn - 1 : turn] == "1":
                continue
            parts[left], parts[right] = pair, ""
            following = after[left] = after[right]
            if following < size:
                before[following] = left
                if (longer := pair + parts[following]) in ranks:
                    heappush(agenda, (ranks[longer], left, following, longer))
            if (previous := before[left]) >= 0 and (longer := parts[previous] + pair) in ranks:
                heappush(agenda, (ranks[longer], previous, left, longer))
        return [part for part in parts if part], turn


def encode(text: str | None, segmenter: Segmenter, doc_id: int = 0) -> list[int]:
    """The piece ids of a text; none for a null or empty one.

    As in SentencePiece, one space is put before the text.
    """
    if not text:
        return []
    ids: list[int] = []
    skips = segmenter.skipped_turns(text, doc_id)
    turn, place = 0, 0
    for segment in _SEGMENTS.findall(" " + text):
        own = segmenter[segment]
        if turn + own[-1] > skips[place]:
            if len(segment) > SHORT:
                inside = skips[place : bisect_left(skips, turn + 3 * len(segment))]
                flags = np.zeros(3 * len(segment), bool)
                flags[np.array(inside) - turn] = True
                own = segmenter.segmented(segment, int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little"))
                place = bisect_left(skips, turn + own[-1])
            else:
                # A skip changes what follows it, so the next one is looked up in the changed turns.
                skipped = 0
                while turn + own[-1] > skips[place]:
                    skipped |= 1 << (skips[place] - turn)
                    own = segmenter[segment, skipped]
                    place += 1
        ids += own
        turn += ids.pop()
    return ids


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that the ids stand for."""
    return b"".join(map(vocabulary.raw.__getitem__, ids)).decode()[1:]


def encoded(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
    dropout: float = 0.1, seed: int = 0, kept_segments: int = 1_200_000,
) -> DataFrame:
    """Encode every text; returns doc_id, ids, n_ids and lossless, a row for each row of ``docs``.

    Every occurrence of a word is segmented on its own, by the document's id
    (a null id counts as 0), its text and the place in it. ``lossless`` tells
    that the ids decoded to the same text. Null texts give null ids, 0 and
    true; empty texts give no ids. ``kept_segments`` bounds the segmentations
    a task remembers.
    Other columns of ``docs`` are not read.
    """
    if not 0 <= dropout < 1:
        raise ValueError("dropout must be at least 0 and below 1")
    vocabulary = read_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary, dropout, seed)
        for batch in batches:
            ids, sizes, lossless = [], [], []
            texts = batch.column(1)
            for doc_id, text in zip(batch.column(0).to_pylist(), texts.to_pylist()):
                own = encode(text, segmenter, doc_id or 0)
                lossless.append(decode(own, vocabulary) == (text or ""))
                ids.append(np.array(own, np.int32))
                sizes.append(len(own))
                if len(segmenter) > kept_segments:
                    segmenter.clear()
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32(), mask=np.append(texts.is_null().to_numpy(zero_copy_only=False), False))
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(flat)), pa.array(sizes, pa.int32()), pa.array(lossless)],
                names=["doc_id", "ids", "n_ids", "lossless"],
            )

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, n_ids int, lossless boolean"
    )


def decoded(encoded_docs: DataFrame, model_file: str) -> DataFrame:
    """The texts of a table with doc_id and ids: doc_id, text. Null ids give null texts."""
    vocabulary = read_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else decode(ids, vocabulary) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded_docs.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(run, "doc_id long, text string")
