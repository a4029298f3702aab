"""Catalogue reports and exports against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import json

import pytest

from spindle.plans import catalog, reports as r
from tests.reference import assert_same_rows

CASES = [
    (r.catalog_reference_check, r.CATALOG_REFERENCE_CHECK_SQL),
    (r.produced_titles_report, r.PRODUCED_TITLES_REPORT_SQL),
    (r.title_documents, r.TITLE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, reference_db, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir).collect(), reference_db.rows(data_dir, sql))


def test_dangling_rows_are_set_aside(spark, odd_dir, tmp_path):
    report = r.catalog_reference_check(spark, odd_dir, str(tmp_path)).collect()
    kept = spark.read.parquet(str(tmp_path / "dangling")).groupBy("table_name", "column_name").count().collect()
    assert {(k.table_name, k.column_name): k["count"] for k in kept} == {
        (x.table_name, x.column_name): x.n_dangling for x in report if x.n_dangling
    }


def test_report_by_country_agrees_with_titles_per_country(spark, small_dir):
    by_country = r.produced_titles_report(spark, small_dir).where("grouping_id = 3").select("country_code", "n_titles")
    assert_same_rows(by_country.collect(), catalog.titles_per_company_country(spark, small_dir).collect())


def test_documents_are_lines_of_json(spark, tiny_dir, tmp_path):
    n = r.title_documents(spark, tiny_dir, str(tmp_path)).count()
    lines = [x.value for x in spark.read.text(str(tmp_path / "documents")).collect()]
    assert len(lines) == n
    assert all({"id", "genres", "credits", "companies"} <= json.loads(x).keys() for x in lines)
