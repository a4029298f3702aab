"""Person profiles and similar names, against SQL and brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spindle.operators.spelling import one_slip_apart
from spindle.plans import people
from tests.reference import assert_same_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profiles_match_reference_sql(spark, reference_db, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(people.person_profiles(spark, data_dir).collect(), reference_db.rows(data_dir, people.PERSON_PROFILES_SQL))



def test_height_texts(spark):
    texts = {
        "178 cm": 178.0, " 178.5 cm ": 178.5, "5'": 152.4, "5' 10\"": 177.8, "5' 10 1/2\"": 179.07, "5' 0 3/4\"": 154.305,
        "tall": None, "5' 10": None, "5' 10 2/4\"": None, "178cm": None, ".5 cm": None, "5' 1/2\"": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", people.height_in_cm(F.col("t")).alias("cm")).collect()
    assert {r.t: r.cm if r.cm is None else round(r.cm, 6) for r in rows} == texts


def _one_slip(a, b):
    if abs(len(a) - len(b)) == 1:
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    if len(a) != len(b):
        return False
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    if len(differ) == 2:
        i, j = differ
        return j == i + 1 and a[i] == b[j] and a[j] == b[i]
    return len(differ) == 1


def test_pairs_match_brute_force(spark):
    source = random.Random(5)
    words = {"".join(source.choices("ab é漢😀", k=source.randrange(6))) for _ in range(250)} | {"", "a", "aaaaaaa", "aaaaaa", "x" * 300, "x" * 299 + "y"}
    rows = [(w,) for w in words] + [(None,), ("a",)]
    got = [(r.a, r.b) for r in one_slip_apart(spark.createDataFrame(rows, "name string"), "name").collect()]
    want = {tuple(sorted(p, key=str.encode)) for p in combinations(words, 2) if _one_slip(*p)}
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_similar_names_match_brute_force(spark, reference_db, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = Counter(" ".join(w for w in name.lower().split(" ") if w) for (name,) in reference_db.rows(data_dir, "SELECT name FROM name"))
    want = {(*(p := sorted(pair, key=str.encode)), counts[p[0]], counts[p[1]]) for pair in combinations(counts, 2) if _one_slip(*pair)}
    assert {tuple(r) for r in people.similar_person_names(spark, data_dir).collect()} == want
