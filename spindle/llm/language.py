"""Predict the language of a text from the character n-grams it is made of.

A sparse multinomial logistic regression reads TF-IDF weights of hashed
one- to three-letter n-grams. It is trained online by following the
regularised leader with L1 and L2 penalties, which leaves most weights at
exactly zero. A temperature, fitted on texts kept out of that training, turns
the model's scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.text import id_remainder

BUCKETS = 1 << 16
UNDETERMINED = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 where it is none."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The buckets of a text's n-grams and how often each occurs; None if it has no letter."""
    letters = _letters()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    if not letters.any():
        return None
    letters = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    # Runs of other characters count as one gap between words.
    letters = letters[np.concatenate([[True], (letters[1:] | letters[:-1]) != 0])]
    grams, total = [], np.zeros(len(letters), np.uint32)
    for size in range(3):
        total = total[: len(letters) - size] + letters[size:] * _FACTORS[size]
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        grams.append(mixed >> np.uint32(16))
        if len(letters) <= size + 1:
            break
    counts = np.bincount(np.concatenate(grams), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        buckets, values = _tf_idf(counts, self.idf)
        return _softmax(values @ self.weights[buckets] / self.temperature)


def _tf_idf(counts: tuple[np.ndarray, np.ndarray], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, times = counts
    values = (1 + np.log(times)) * idf[buckets]
    return buckets, values / (np.linalg.norm(values) or 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int,
    rate: float = 1.0, l1: float = 0.01, l2: float = 0.01, rounds: int = 3,
) -> np.ndarray:
    """Weights (bucket x class) of a logistic regression trained row by row.

    Per weight, ``z`` sums the gradients and ``n`` their squares; the weight
    itself is the minimiser of the linearised loss plus both penalties.
    """
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(rounds):
        for (buckets, values), own in zip(rows, classes):
            old_z, old_n = z[buckets], n[buckets]
            w = weights(old_z, old_n)
            error = _softmax(values @ w)
            error[own] -= 1
            gradient = values[:, None] * error
            new_n = old_n + gradient**2
            z[buckets] = old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / rate * w
            n[buckets] = new_n
    return weights(z, n)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frequency, rows = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            if counts := ngram_counts(text):
                frequency[counts[0]] += 1
                rows += 1
    used = np.flatnonzero(frequency)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, BUCKETS), pa.int32()), pa.array(np.append(frequency[used], rows), pa.int64())], names=["bucket", "docs"]
    )


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(lang, *counts) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) if (counts := ngram_counts(text))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int32())), pa.array([r[2] for r in rows], pa.list_(pa.int32()))],
            names=["lang", "buckets", "times"],
        )


def train_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 800
) -> LanguageModel:
    """Learn the languages of ``labelled``; rows without a language are left out.

    The n-grams' document frequencies are counted over all rows. The
    regression is fitted on at most ``rows_per_language`` texts of each
    language, chosen by a hash of the id; a fifth of them sets the temperature.
    Without any usable row the model knows no language.
    """
    rows = labelled.select(
        labelled[id_col].cast("string").alias("id"), labelled[text_col].alias("text"), labelled[lang_col].alias("lang")
    ).where("lang is not null")
    counted = dict(
        map(tuple, rows.select("text").mapInArrow(_document_frequency, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs")).toPandas().to_numpy())
    )
    total = counted.pop(BUCKETS, 0)
    idf = np.full(BUCKETS, np.log(total + 1.0) + 1)
    idf[list(counted)] = np.log((total + 1) / (np.array(list(counted.values())) + 1)) + 1

    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language)
    sample = (
        rows.join(chosen.select("id", "lang"), ["id", "lang"], "left_semi").select("lang", "text")
        .mapInArrow(_features, "lang string, buckets array<int>, times array<int>")
        .toPandas()
    )
    # A fixed order makes the same model on every run, however Spark returns the rows.
    sample["key"] = [hash((tuple(b[:50]), len(b))) for b in sample["buckets"]]
    sample = sample.sort_values(["key", "lang"])
    languages = sorted(sample["lang"].unique())
    classes = np.array([languages.index(lang) for lang in sample["lang"]], int)
    values = [_tf_idf((b, t), idf) for b, t in zip(sample["buckets"], sample["times"])]
    kept_out = np.arange(len(values)) % 5 == 4
    weights = train_follow_the_leader([v for v, out in zip(values, kept_out) if not out], classes[~kept_out], len(languages))
    temperature = 1.0
    if kept_out.any():
        scores = np.stack([v @ weights[b] for (b, v), out in zip(values, kept_out) if out])
        own = (np.arange(len(scores)), classes[kept_out])
        temperature = min(np.geomspace(0.02, 5, 60), key=lambda t: -np.log(_softmax(scores / t)[own] + 1e-9).mean())
    return LanguageModel(languages, idf, weights, float(temperature))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, lang_pred and score (the probability of that language) for each row.

    Texts that are null or have no letter, and all texts if the model knows no
    language, get ``und`` and score 0. Only the text is read; other columns of
    ``docs`` may have any names and values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                counts = ngram_counts(text) if model.languages else None
                p = model.probabilities(counts) if counts else None
                names.append(UNDETERMINED if p is None else model.languages[int(p.argmax())])
                scores.append(0.0 if p is None else float(p.max()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is surely in one of the model's languages.

    Null texts, texts without letters and texts whose best language scores
    below ``least_score`` go.
    """
    place = docs.columns.index(text_col)

    def surely_known(text: str | None) -> bool:
        counts = ngram_counts(text) if model.languages else None
        return counts is not None and bool(model.probabilities(counts).max() >= least_score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One text after another: the counts of a whole batch would take far more memory than its texts.
            yield batch.filter(pa.array([surely_known(text.as_py()) for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out_languages(docs: DataFrame, divisor: int = 4, remainder: int = 2) -> DataFrame:
    """Train on most documents of a table, set a stable quarter aside, and predict the language of all.

    ``held_out`` marks the rows that the model has not seen: those whose
    crc32 of the id leaves ``remainder``. Returns doc_id, held_out, lang_pred, score.
    """
    held_out = id_remainder("doc_id", divisor) == remainder
    model = train_language_model(docs.where(~held_out))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
