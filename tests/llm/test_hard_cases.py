"""Text operators on long values, ties, repeats and held-out rows. All personal values are made up."""

from __future__ import annotations

import random
from datetime import date, timedelta
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from spindle.llm.contamination import contaminated_passages
from spindle.llm.language import held_out_languages
from spindle.llm.near_duplicates import near_duplicates
from spindle.llm.permutation_index import nearest_neighbours
from spindle.llm.pseudonyms import pseudonymised
from spindle.llm.toxicity import held_out_toxicity


def _prose(seed, n, stem=""):
    source = random.Random(seed)
    return " ".join(stem + "".join(source.choices("abcdefghij", k=4)) for _ in range(n))


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_very_long_addresses_are_replaced(spark):
    texts = ["x@" + "a." * 5000 + "com", "a" * 20_000 + "@mail.example.com", "1." * 20_000, "+1 " * 20_000, "@" * 20_000]
    rows = {r.doc_id: r for r in pseudonymised(_docs(spark, texts), "key").collect()}
    assert rows[0].text.endswith("." + "a." * 4999 + "com") and rows[0].n_replaced == 1
    assert len(rows[1].text) == len(texts[1]) and rows[1].text != texts[1]


def test_different_dates_keep_different_pseudonyms(spark):
    days = [date(1960, 1, 1) + timedelta(n) for n in range(1500)]
    for form in ("%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%Y-%m-%d"):
        texts = sorted({d.strftime(form) for d in days} | ({d.strftime("%d/%m/%Y") for d in days} if form == "%m/%d/%Y" else set()))
        found = [r.text for r in pseudonymised(_docs(spark, texts), "key").collect()]
        assert len(set(found)) == len(texts)


def test_equal_cosines_go_to_the_smaller_ids(spark):
    source = np.random.default_rng(4)
    base = source.normal(size=16)
    rows = [(i, ((i * 7 % 40 + 1) * base).tolist()) for i in range(40)] + [(i, source.normal(size=16).tolist()) for i in range(40, 500)]
    source.shuffle(rows)
    frame = spark.createDataFrame([(int(i), [float(c) for c in v]) for i, v in rows], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id").isin(0, 20)).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]


def test_neighbours_among_many_vectors_are_mostly_found(spark):
    source = np.random.default_rng(5)
    vectors = source.normal(size=(6000, 24)) + 2 * source.normal(size=(30, 24))[np.arange(6000) % 30]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = units[::50] @ units.T
    scores[np.arange(120), np.arange(0, 6000, 50)] = -2
    want = {(50 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:5]}
    assert len(found & want) >= 0.9 * len(want)


def test_an_item_quoted_in_two_parts_gives_two_passages(spark):
    item = _prose(1, 100).split()
    text = " ".join([*_prose(2, 20).split(), *item[:30], *_prose(3, 30, "x").split(), *item[60:], "end"])
    rows = contaminated_passages(_docs(spark, [text]), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.start_word, r.n_words, r.n_equal) for r in rows) == [(20, 30, 30), (80, 40, 40)]


def test_a_large_group_of_near_copies_matches_brute_force(spark):
    # Each copy changes words of its own, so that most pairs are close and some are not.
    source, base, texts = random.Random(6), _prose(4, 80).split(), []
    for number in range(300):
        copy = list(base)
        for place in source.sample(range(80), source.randrange(2, 8)):
            copy[place] = f"w{number}"
        texts.append(" ".join(copy))
    sets = [set(zip(w, w[1:])) for w in (t.split() for t in texts)]
    component = list(range(300))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i in range(300):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    got = {r.doc_id: r.component_id for r in near_duplicates(_docs(spark, texts), shingle=2).collect()}
    assert got == {i: root(i) for i in range(300)}


def test_held_out_labels_are_not_learned(spark):
    # Held-out rows alone carry wrong labels: whoever learned from them would predict those.
    out = [crc32(str(i).encode()) % 4 == 2 for i in range(400)]
    texts = [_prose(i, 30, "qu" if i % 2 else "sch") + (" vile" if i % 2 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t, "wrong" if out[i] else "la" if i % 2 else "de") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = held_out_languages(docs).collect()
    assert all(r.held_out == out[r.doc_id] and r.lang_pred == ("la" if r.doc_id % 2 else "de") for r in rows)
    labels = spark.createDataFrame([(i, int((i % 2 == 1) != out[i])) for i in range(400)], "doc_id long, toxic int")
    rows = held_out_toxicity(docs, labels).collect()
    assert all(r.held_out == out[r.doc_id] for r in rows)
    assert np.mean([r.predicted == r.doc_id % 2 for r in rows if r.held_out]) > 0.95
