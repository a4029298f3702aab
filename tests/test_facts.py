"""Facts read from free text, and the archive of page views."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spindle.plans import facts, pageviews
from tests.reference import assert_same_rows

CASES = [(facts.title_facts, facts.TITLE_FACTS_SQL), (pageviews.daily_page_archive, pageviews.DAILY_PAGE_ARCHIVE_SQL)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, reference_db, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir).collect(), reference_db.rows(data_dir, sql))


def test_values_of_each_form(spark):
    cases = {
        facts.runtime_minutes: {"93": 93, "USA:93": 93, "a:b:7": 7, "93 min": None, ":": None, "1234567890": None},
        facts.budget: {
            "$1,250,000": ("$", 1250000), "EUR 50,000": ("EUR", 50000), "EUR  5": None, "eur 5": None, "$": None, "$,": None,
            "$ 5": None, "EUR5": None, "$" + "9" * 18: ("$", 10**18 - 1), "$" + "9" * 19: None,
        },
        facts.certificate: {"UK:15": ("UK", "15"), "US:TV:MA": ("US", "TV:MA"), ":15": None, "UK:": None, "UK": None},
    }
    for parse, want in cases.items():
        rows = spark.createDataFrame([(text,) for text in want], "t string").select("t", parse(F.col("t")).alias("v")).collect()
        assert {r.t: tuple(r.v) if isinstance(r.v, tuple) else r.v for r in rows} == want


def test_unread_values_are_set_aside(spark, odd_dir, tmp_path):
    facts.title_facts(spark, odd_dir, str(tmp_path))
    unread = spark.read.parquet(os.path.join(tmp_path, "unread_values"))
    assert unread.columns == ["id", "attribute", "value"]
    assert unread.where("attribute in ('countries', 'languages') and trim(value) <> ''").isEmpty()


def test_one_day_of_the_archive_is_a_folder(spark, small_dir, tmp_path):
    whole = pageviews.daily_page_archive(spark, small_dir, str(tmp_path))
    day = whole.agg(F.min("day")).first()[0]
    alone = spark.read.parquet(os.path.join(tmp_path, "archive", f"day={day}"))
    assert alone.count() == whole.where(F.col("day") == day).count() > 0
