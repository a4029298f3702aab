"""Collocations, whitening and token files against brute force, dense linear algebra and a plain encoder."""

from __future__ import annotations

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spindle.llm.collocations import Frequent, collocations, frequent_table
from spindle.llm.text import run_hashes, word_hashes
from spindle.llm.token_files import checksums, read_token_files, write_token_files
from spindle.llm.whitening import leading_components, whitened

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _brute_force(rows, least, longest, first):
    """All phrases counted one by one, for each language."""
    found = []
    for lang in sorted({lang or "und" for _, lang in rows}):
        counts, n = Counter(), 0
        for text, own in rows:
            if (own or "und") != lang:
                continue
            text = "".join(c.lower() if c.isascii() else c for c in text or "")
            for mark in ".,;:!?\n\v\f\r":
                text = text.replace(mark, ".")
            for piece in text.split("."):
                words = [w for w in piece.replace("\t", " ").split(" ") if w]
                n += len(words)
                counts.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        frequent = {p for p, a in counts.items() if a >= least and len(p) > 1}
        scored = []
        for phrase in frequent:
            a = counts[phrase]
            inside = any(
                len(q) > len(phrase) and counts[q] >= a and any(q[i : i + len(phrase)] == phrase for i in range(len(q))) for q in frequent
            )
            if not inside:
                score, _, left, right = min(
                    (1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
                )
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:first])]
    return found


@pytest.mark.parametrize("longest", [2, 5])
def test_collocations_match_brute_force(spark, longest):
    source = random.Random(4)
    words = ["New", "york", "CITY", "é", "the", "of", "a-b", "\x1f", "hall", "x"]
    rows = []
    for number in range(300):
        text = " ".join(source.choices(words, weights=[9, 9, 5, 3, 20, 20, 2, 1, 3, 1], k=source.randrange(40)))
        if number % 3 == 0:
            text += " in new york city hall today. New\tYork\nin new  york city hall today"
        rows.append((text, source.choice(["en", "fr", None])))
    rows += [(None, "en"), ("", "de"), (" . ", "en"), rows[0], rows[0]]
    docs = spark.createDataFrame([(text, lang, 1) for text, lang in rows], "text string, lang string, phrase int")
    got = [tuple(r) for r in collocations(docs, least=6, longest=longest, first=40).orderBy("lang", "rank").collect()]
    assert len(got) > 60
    assert got == _brute_force(rows, 6, longest, 40)
    assert collocations(docs.limit(0)).count() == 0


def test_a_very_common_prefix_is_cut_into_parts(spark):
    # "the" begins half of all pairs, so its counter is merged in several tasks.
    rows = [(" ".join(f"the w{k % 40}" for k in range(i, i + 200)), "en") for i in range(30)]
    got = collocations(spark.createDataFrame(rows, "text string, lang string"), least=50, longest=3)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == _brute_force(rows, 50, 3, 2000)


def test_the_table_of_frequent_phrases_lets_all_of_them_through(spark):
    phrases = [f"w{i} é{i}" for i in range(5000)]
    table = frequent_table(spark.createDataFrame([(p,) for p in phrases], "phrase string"), 2)
    assert isinstance(table, Frequent)

    def has(texts):
        return table.has(np.array([run_hashes(word_hashes(t.encode().split()), 2)[0] for t in texts]))

    assert has(phrases).all() and has([f"x{i} y" for i in range(5000)]).mean() < 0.2


def _planted(n, width, seed=1):
    source = np.random.default_rng(seed)
    scale = np.linspace(1, 0.9, width)
    scale[:5] = [3, 1.5, 1.3, 1.25, 1.2][:width]
    return source.normal(size=(n, width)) * scale


@pytest.mark.parametrize("width", [3, 60])
def test_whitened_vectors_match_a_dense_decomposition(spark, width):
    vectors = _planted(2000, width)
    # Copies of one vector, and unusable ones.
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + i, vectors[7].tolist()) for i in range(300)]
    rows += [(9000, None), (9001, [None] * width), (9002, [float("nan")] * width), (9003, [float("inf")] * width), (9004, []), (9005, [1.0] * (width + 1))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("component", F.lit("x"))
    got = whitened(frame).collect()
    x = np.floor(256 * vectors)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    count = min(width, 4)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :count] / np.sqrt(values[:count])
    assert len(got) == 2300 * count
    ours = np.zeros((2000, count))
    for r in got:
        assert r.n == 2000 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        if r.vec_id < 2000:
            ours[r.vec_id, r.component - 1] = r.whitened
    assert np.abs(np.abs(ours) - np.abs(want)).max() < 1e-8
    sums = x.astype(int).sum(axis=0).tolist()
    deviation = {i: sum((2000 * int(c) - s) ** 2 for c, s in zip(x[i], sums)) for i in (0, 7, 1999)}
    assert all(r.deviation == deviation[r.vec_id] for r in got if r.vec_id in deviation)
    assert {r.whitened for r in got if r.vec_id in (7, 5000, 5299)} == {r.whitened for r in got if r.vec_id == 7}


def test_whitening_of_few_or_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    # Three points on a line have one component; a huge entry leaves no exact deviation.
    assert {r.component for r in whitened(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(3)], schema)).collect()} == {1}
    far = whitened(spark.createDataFrame([(1, [1e15, 0.0]), (2, [0.0, 1.0]), (3, [5.0, 1.0])], schema)).collect()
    assert len(far) > 0 and all(r.deviation is None or r.deviation >= 0 for r in far)


def test_components_with_one_dominant_direction():
    source = np.random.default_rng(2)
    axes = np.linalg.qr(source.normal(size=(200, 200)))[0]
    spectrum = np.concatenate([[1e6, 50, 40, 30], np.linspace(20, 0, 196)])
    values, found = leading_components(lambda q: axes @ (spectrum[:, None] * (axes.T @ q)), 200, 4)
    assert np.allclose(values, spectrum[:4], rtol=1e-9)
    assert np.allclose(np.abs((found * axes[:, :4]).sum(axis=0)), 1, atol=1e-9)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    source = random.Random(3)
    letters = "abcdeXYZ éÉßΣσİñ'’.,;:!?\"-_()«»01９漢字😀\t\n\v\f\r\x1c\x85\xa0 ́­<|endoftext|>"
    texts = ["".join(source.choices(letters, k=source.randrange(60))) for _ in range(3000)]
    texts += ["It's the dog's; they'RE \"here\"... (now).", "ΟΔΥΣΣΕΥΣ. ", "<|endoftext|> a <|startoftext|>", "x" * 5000, "é. é, ."]
    rows = [(3 * i, text, 0) for i, text in enumerate(texts)] + [(None, "no id", 0), (2, None, 0), (4, "", 0), (5, "twice", 0), (5, "twice", 0)]
    source.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, file int").repartition(5)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    for number, options in enumerate([{}, {"delta": True}, {"by_word": False}]):
        path = str(tmp_path / str(number))
        write_token_files(docs, path, VOCABULARY, **options)
        got = checksums(read_token_files(spark, path)).orderBy("start").collect()
        assert [tuple(r) for r in got] == want
        columns = {}
        for name in os.listdir(path):
            if name.endswith(".parquet") and (file := pq.ParquetFile(os.path.join(path, name))).metadata.num_rows:
                group = file.metadata.row_group(0)
                columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
                assert all(c.has_offset_index and c.has_column_index for c in columns.values())
        assert ("DELTA_BINARY_PACKED" if options.get("delta") else "RLE_DICTIONARY") in columns["ids.list.element"].encodings
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), VOCABULARY)
    assert checksums(read_token_files(spark, str(tmp_path / "none"))).count() == 0
