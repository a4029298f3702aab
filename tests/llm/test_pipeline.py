"""The corpus pipeline's stages on made-up documents: what stays, what goes, and what nulls and empty tables do."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string"
ODD = [(None, "quabc qudef without an id", "la", None, 0, "x"), (901, None, "la", None, None, None), (902, "", None, None, 0, None)]


def _prose(seed, n, stem="qu"):
    source = random.Random(seed)
    return " ".join(stem + "".join(source.choices("abcdefghij", k=4)) for _ in range(n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "la", "s", len(t), "x") for i, t in enumerate(texts)] + ODD, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = [(1, _prose(500, 30)), (2, "quyes"), (3, None), (4, _prose(501, 4))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(stage, spark, docs, folder):
    kept = stage(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    return sorted((r.doc_id for r in kept.collect()), key=str)


@pytest.mark.parametrize("name,stage", pipeline.STAGES[:-1], ids=[name for name, _ in pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_empty_tables(spark, folder, name, stage):
    assert _ids(stage, spark, _docs(spark, []).limit(0), folder) == []


def test_texts_without_letters_go(spark, folder):
    docs = _docs(spark, [_prose(i, 30) for i in range(60)] + ["12 34 56", "?!"])
    assert _ids(pipeline.known_languages, spark, docs, folder) == sorted([*range(60), None], key=str)


def test_repeated_passages_are_cut_and_remains_go(spark, folder):
    lines = [_prose(i, 12) for i in range(30)]
    texts = ["\n".join(lines[:10]), "\n".join([*lines[10:20], *lines[:3]]), "\n".join([*lines[:9], "quown"]), "\n".join(lines[20:])]
    kept = pipeline.first_line_copies(spark, _docs(spark, texts), folder).collect()
    assert {r.doc_id: r.text for r in kept if r.doc_id in range(4)} == {0: texts[0], 1: "\n".join(lines[10:20]), 3: texts[3]}
    assert {r.doc_id for r in kept} >= {None, 901, 902} and all(r.n_lines in ("x", None) for r in kept)
    assert all(r.n_chars == len(r.text) for r in kept if r.text)


def test_one_of_each_group_stays(spark, folder):
    base = _prose(1, 200).split()
    near = [*base[:100], "quother", *base[101:]]
    docs = _docs(spark, [" ".join(base), _prose(2, 200), " ".join(near), " ".join(base)])
    assert _ids(pipeline.one_of_each_group, spark, docs, folder) == [0, 1, 901, 902, None]


def test_benchmark_passages_go_but_everyday_words_stay(spark, folder):
    texts = [f"{_prose(i, 40)} quyes {_prose(100 + i, 5)}" for i in range(6)]
    texts += [f"{_prose(50, 40)} {_prose(500, 30)} end", f"{_prose(51, 40)} {_prose(501, 4)} end"]
    assert _ids(pipeline.without_benchmarks, spark, _docs(spark, texts), folder) == [0, 1, 2, 3, 4, 5, 901, 902, None]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no vocabulary")
def test_the_whole_pipeline(spark, folder):
    texts = [_prose(i, 60) for i in range(40)]
    texts += [texts[0], f"{_prose(90, 40)} {_prose(500, 30)} end", "12 34"]
    _docs(spark, texts).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    rows = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} - {None} == set(range(40))
    assert all(r.lossless and r.n_ids == len(r.ids) > 0 for r in rows)
