"""Cubes, sketches and tables that are stored and used again."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spindle.operators.cube import add_to_cube, iceberg_cube, stored_cube
from spindle.operators.sketches import distinct_in_span, rolling_distinct, stored_sketches
from spindle.plans import books, pageviews, reports
from spindle.sources.stored import joined_in_place
from tests.reference import assert_same_rows
from tests.test_plans import plan_text

CASES = [
    (books.ratings_iceberg_cube, books.RATINGS_ICEBERG_CUBE_SQL),
    (pageviews.views_cube_by_batch, pageviews.VIEWS_CUBE_BY_BATCH_SQL),
    (reports.store_catalog_by_title, reports.STORE_CATALOG_BY_TITLE_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, reference_db, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir).collect(), reference_db.rows(data_dir, sql))


def test_iceberg_cube_with_any_minimum(spark):
    rows = [(i % 3 or None, i % 5, "x" if i % 7 else None, 1, i) for i in range(200)]
    frame = spark.createDataFrame(rows, "a int, b int, c string, n long, value long")
    full = frame.cube("a", "b", "c").agg(F.grouping_id().cast("int"), F.sum("n").alias("n"), F.sum("value"))
    for least in (1, 6, 1000):
        got = iceberg_cube(frame, ["a", "b", "c"], "n", ["value"], least)
        assert_same_rows(got.collect(), full.where(F.col("n") >= least).collect())
    assert iceberg_cube(frame.limit(0), ["a", "b", "c"], "n", ["value"], 1).count() == 0


def test_a_batch_that_runs_again_replaces_itself(spark, tmp_path):
    folder, schema = str(tmp_path), "day string, n long"
    first, second = (spark.createDataFrame(rows, schema) for rows in ([("mon", 1), ("mon", 2), ("tue", 4)], [("mon", 8), (None, 16)]))
    for batch, rows in (("1", first), ("2", second), ("1", first)):
        add_to_cube(rows, ["day"], ["n"], folder, batch)
    # Cells without a line in the list of batches are those of a run that failed.
    first.write.parquet(f"{folder}/cells/unfinished")
    got = {(r.day, r.grouping_id): r.n for r in stored_cube(spark, ["day"], ["n"], folder).collect()}
    assert got == {("mon", 0): 11, ("tue", 0): 4, (None, 0): 16, (None, 1): 31}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rolling_pages_are_within_their_error(spark, reference_db, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {(h.replace(tzinfo=None), p): n for h, p, n in reference_db.rows(data_dir, pageviews.EXACT_ROLLING_DISTINCT_PAGES_SQL)}
    rows = pageviews.rolling_distinct_pages(spark, data_dir).select(F.date_format("hour", "yyyyMMddHH").alias("h"), "prefix", "n_pages").collect()
    got = {(dt.datetime.strptime(r.h, "%Y%m%d%H"), r.prefix): r.n_pages for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_spans_of_any_length(spark, tmp_path):
    start = dt.datetime(2020, 1, 1)
    seen = [(hour, key, item) for hour, key, item in [(0, "a", 1), (0, "a", 2), (1, "a", 2), (7, "a", 3), (30, "a", 1), (3, "b", 9), (31, "b", 9)]]
    rows = spark.createDataFrame([(start + dt.timedelta(hours=h), k, i) for h, k, i in seen], "hour timestamp, key string, item long")
    sketches = stored_sketches(rows, "hour", "key", "item", os.path.join(tmp_path, "s"))
    for hours in (1, 2, 5, 8, 24, 100):
        want = {}
        for end in range(32):
            for h, k, i in seen:
                if end - hours < h <= end:
                    want.setdefault((end, k), set()).add(i)
        got = {((r.hour - start).total_seconds() / 3600, r.key): r.n for r in rolling_distinct(sketches, hours).collect()}
        assert got == {k: len(v) for k, v in want.items()}
    span = distinct_in_span(sketches, start, start + dt.timedelta(hours=7))
    assert {r.key: r.n for r in span.collect()} == {"a": 3, "b": 1}
    assert rolling_distinct(sketches.limit(0), 24).count() == 0


def test_stored_tables_join_without_moving_rows(spark, small_dir, reference_db):
    for _ in range(2):
        reports.store_catalog_by_title(spark, small_dir)
    joined = joined_in_place(spark, "by_title_cast_info", "movie_id", "by_title_title", "id")
    assert "Exchange" not in plan_text(joined)
    assert joined.count() == reference_db.rows(small_dir, "SELECT count(*) FROM cast_info c JOIN title t ON c.movie_id = t.id")[0][0]
    for name in reports.TITLE_TABLES:
        source, stored = spark.read.parquet(f"{small_dir}/{name}.parquet"), spark.table(f"by_title_{name}")
        assert stored.dtypes == source.dtypes
        assert stored.exceptAll(source).isEmpty() and source.exceptAll(stored).isEmpty()
