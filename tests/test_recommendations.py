"""Book recommendations: planted tastes are found, and the counts of popular books match SQL."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.operators import recommend
from spindle.operators.recommend import hits_of_popular, numbered_choices, recommended
from spindle.plans import books


def _planted():
    """Readers of three groups who choose books of their own group, and a reader of everything."""
    source = random.Random(8)
    pairs = {(user, 3 * source.randrange(40) + user % 3) for user in range(240) for _ in range(12)}
    return sorted(pairs | {(999, item) for item in range(118)})


@pytest.mark.parametrize("block", [4096, 50])
def test_planted_tastes_beat_popularity(spark, monkeypatch, block):
    monkeypatch.setattr(recommend, "BLOCK", block)
    pairs = _planted()
    held_out = {p for p in pairs if p[0] != 999 and hash(p) % 5 == 0}
    frame = spark.createDataFrame([p for p in pairs if p not in held_out] * 2, "user long, item long")
    choices = numbered_choices(frame, "user", "item")
    rows = recommended(choices, 10).collect()
    lists = {}
    for r in rows:
        lists.setdefault(r.user, {})[r.place] = r.item
    assert all(sorted(own) == list(range(1, len(own) + 1)) for own in lists.values())
    assert not {(r.user, r["item"]) for r in rows} & (set(pairs) - held_out)
    assert all(len(own) == 10 for user, own in lists.items() if user != 999)
    assert len(lists[999]) == len({item for _, item in pairs}) - 118
    hits = sum(item in own.values() for user, item in held_out for own in [lists[user]])
    popular = hits_of_popular(choices, spark.createDataFrame(sorted(held_out), "user long, item long"), 10)
    assert hits > 2 * popular


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_every_reader_gets_ten_unrated_books(spark, reference_db, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = books.recommend_books(spark, data_dir).collect()
    readers = {u for u, in reference_db.rows(data_dir, "SELECT DISTINCT userid FROM readers")}
    known = {b for b, in reference_db.rows(data_dir, "SELECT bookid FROM books")}
    assert {r.userid for r in rows} == readers and {r.bookid for r in rows} <= known
    assert not {(r.userid, r.bookid) for r in rows} & set(reference_db.rows(data_dir, "SELECT userid, bookid FROM ratings"))
    assert len({(r.userid, r["rank"]) for r in rows}) == len({(r.userid, r.bookid) for r in rows}) == len(rows) == 10 * len(readers)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hit_rate_counts_match_reference_sql(spark, reference_db, request, folder):
    data_dir = request.getfixturevalue(folder)
    row = books.recommendation_hit_rate(spark, data_dir).first()
    assert tuple(row)[:3] == reference_db.rows(data_dir, books.POPULAR_HITS_SQL)[0]
    assert 0 < row.learned_hits <= row.n_held_out


def test_no_ratings(spark):
    choices = numbered_choices(spark.createDataFrame([], "user long, item long"), "user", "item")
    assert choices.items.count() == choices.pairs.count() == 0
    assert choices.pairs.select(F.count("*")).first()[0] == 0


def test_passing_over_blocks_finds_what_trying_all_items_finds(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK", 8)
    monkeypatch.setattr(recommend, "USERS", 16)
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(60, 4)), rng.normal(size=(100, 4)) / np.arange(1, 101)[:, None]
    share = 1 / np.arange(1.0, 101)
    chosen = {(u, int(i)) for u in range(60) for i in rng.integers(0, 30, 5)}
    best = recommend._best_items(
        spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(users)], "id int, features array<float>"),
        spark.createDataFrame([(i, v.tolist(), float(s)) for i, (v, s) in enumerate(zip(items, share))], "id int, features array<float>, share double"),
        spark.createDataFrame(sorted(chosen), "number long, position long"), 5, 1.0,
    ).collect()
    scores = users.astype(np.float32).astype(float) @ items.astype(np.float32).astype(float).T + share
    for user, item in chosen:
        scores[user, item] = -np.inf
    for user in range(60):
        tried = sorted(((r.score, r.position) for r in best if r.number == user), reverse=True)[:5]
        assert [p for _, p in tried] == np.argsort(-scores[user])[:5].tolist()
    # Five from each of 13 blocks would be there if no block had been passed over.
    assert len(best) < 60 * 5 * 13 / 2


def test_learning_lets_go_of_old_shuffle_files(spark, monkeypatch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    left, fit = [], recommend.ALS.fit

    def shuffles():
        return {f.split("_")[1] for d in disk.localDirsString() for _, _, names in os.walk(d) for f in names if f.startswith("shuffle_")}

    def watched(learner, frame):
        before = shuffles()
        model = fit(learner, frame)
        # Files are deleted in the background.
        deadline = time.monotonic() + 20
        while len(shuffles() - before) >= 15 and time.monotonic() < deadline:
            time.sleep(0.2)
        left.append(len(shuffles() - before))
        return model

    monkeypatch.setattr(recommend.ALS, "fit", watched)
    choices = numbered_choices(spark.createDataFrame(_planted(), "user long, item long"), "user", "item")
    recommended(choices, 10)
    # Ten rounds of learning shuffle twenty times.
    assert left[0] < 15
