"""Token ids of a corpus in Parquet files that can be read in part.

Documents lie in ascending order of their ids, each as one row with a list of
token ids. Small row groups and pages with an index let a reader fetch some
documents, or only their sizes, without reading the rest. The ids are stored by
dictionary (few distinct tokens) or as deltas (ids that grow along the list).
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

SCHEMA = "doc_id long, file int, start_in_file long, n_tokens long, ids array<int>"
#: Words and their ids that a task remembers at most.
REMEMBERED = 1_000_000
_CLOSING = ".,;:!?"


class WordIds(dict):
    """The ids of words as bytes, for vocabularies that drop white space and case.

    Most words are letters, with marks after them at most. Those go straight to
    the vocabulary's merges; all others take the tokenizer's whole way.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.as_characters = ByteLevel(add_prefix_space=False, use_regex=False)

    def merged(self, letters: str) -> bytes:
        found = self.model.tokenize(letters if letters.isascii() else self.as_characters.pre_tokenize_str(letters)[0][0])
        return array("I", [token.id for token in found]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            # ASCII letters only, as most new words are.
            ids = self.merged(word.decode())
        else:
            ids = self.taken_apart(word.decode("utf-8", "replace"))
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def taken_apart(self, text: str) -> bytes:
        letters = text.rstrip(_CLOSING)
        if letters != text and letters and letters[-1].lower().isalpha():
            return self[letters.encode()] + self[text[len(letters) :].encode()]
        lowered = text.lower()
        if lowered.isalpha() and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            return self.merged(text) if lowered == text else self[lowered.encode()]
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def text_encoder(tokenizer: Tokenizer, by_word: bool) -> Callable[[bytes], bytes]:
    """A function from a text to its ids, both as bytes."""
    if by_word:
        ids = WordIds(tokenizer)
        return lambda raw: b"".join(map(ids.__getitem__, raw.split()))
    return lambda raw: np.array(tokenizer.encode(raw.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32).tobytes()


_encoders: dict[tuple[int, bool], Callable[[bytes], bytes]] = {}


def _encode(vocabulary: str, end_id: int, by_word: bool):
    key, end = (crc32(vocabulary.encode()), by_word), np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps its words from task to task.
        if key not in _encoders:
            _encoders[key] = text_encoder(Tokenizer.from_str(vocabulary), by_word)
        encode, file, start = _encoders[key], TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = [encode(raw.as_py() or b"") + end for raw in batch.column(1)]
            bounds = np.array([0, *accumulate(len(ids) // 4 for ids in encoded)])
            values = pa.array(np.frombuffer(b"".join(encoded), np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.full(len(batch), file, np.int32)), pa.array(start + bounds[:-1]),
                    pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values),
                ],
                names=["doc_id", "file", "start_in_file", "n_tokens", "ids"],
            )
            start += int(bounds[-1])

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
    by_word: bool = True, delta: bool = False, row_group_bytes: int = 16 * 2**20, page_bytes: int = 64 * 2**10,
) -> None:
    """Encode every text and write the ids to new Parquet files in ``path``.

    ``tokenizer_file`` is a vocabulary of the tokenizers library. ``by_word``
    suits vocabularies that drop white space and case, and encodes each word
    once; set it to false for others. ``end_id`` ends each document. ``delta``
    stores ids as deltas instead of by dictionary.

    Null and empty texts have the end alone. Rows without an id come first, and
    rows that repeat an id follow each other. Other columns are not read.
    """
    vocabulary = Tokenizer.from_file(tokenizer_file).to_str()
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("binary").alias("raw"), F.monotonically_increasing_id().alias("row")
    )
    # The row's number keeps repeated ids apart, so that they need not share a task.
    in_order = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "raw")
    writer = in_order.mapInArrow(_encode(vocabulary, end_id, by_word), SCHEMA).write
    layout = {
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#file": "true",
        "parquet.enable.dictionary#ids.list.element": str(not delta).lower(),
    }
    for key, value in layout.items():
        writer = writer.option(key, str(value))
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents as doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before. Columns that the caller
    drops are not read, and a condition on doc_id is answered from the page index.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    # One row for each file.
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("offset") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
        sums = [crc32(values[low:high]) for low, high in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def checksums(tokens: DataFrame) -> DataFrame:
    """The documents of ``read_token_files`` with crc32 of their ids, each as four bytes, in place of the ids."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
