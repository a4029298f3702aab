"""Words, hashed words and word runs of a document, for work inside Spark tasks.

Texts are handled as UTF-8 bytes: ``bytes.lower`` folds A-Z only and
``bytes.split`` cuts at the space and the five ASCII control spaces, so a
word is the same on every machine and in every locale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def words(raw: bytes | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null or blank text."""
    return raw.lower().split() if raw else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, from the hashes of the words.

    A text with fewer words is one run; a text without words has none.
    """
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    count = len(hashes) - length + 1
    runs = np.full(count, length, np.uint64)
    for start in range(length):
        runs = mixed(runs + hashes[start : start + count])
    return runs


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that most operators need: the id, and the text as bytes."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("binary").alias("raw")
    )


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a stable way to set rows aside."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % divisor


def slices(items: list, size: int) -> Iterator[list]:
    """Consecutive parts of at most ``size`` items."""
    for start in range(0, len(items), size):
        yield items[start : start + size]
