"""Page-view jobs against reference SQL, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spindle.plans import pageviews as p
from tests.reference import assert_same_rows

CASES = [
    (p.parse_count_lines, p.PARSE_COUNT_LINES_SQL),
    (p.views_by_key, p.VIEWS_BY_KEY_SQL),
    (p.views_by_prefix, p.VIEWS_BY_PREFIX_SQL),
    (p.top_pages_per_project, p.TOP_PAGES_PER_PROJECT_SQL),
    (p.hourly_views_by_prefix, p.HOURLY_VIEWS_BY_PREFIX_SQL),
    (p.text_lines_roundtrip, p.TEXT_LINES_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, reference_db, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).collect()
    assert_same_rows(got, reference_db.rows(data_dir, sql))


def test_distinct_pages_within_five_percent(spark, reference_db, odd_dir):
    got = {r.prefix: r.n_pages for r in p.approx_distinct_pages_by_prefix(spark, odd_dir).collect()}
    want = dict(reference_db.rows(odd_dir, p.EXACT_DISTINCT_PAGES_BY_PREFIX_SQL))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_line_classification_rules(spark):
    # Made-up count lines, one per rule.
    lines = [
        "en Page 3 24151", "en.d Page 12x 1", "en Page", "", "en  Page 3", "en Page 3 ",
        "EN Page 7", " en Page 3", "en Page 0123456789012345678 1", "commons.m A_b 5 1 extra",
    ]
    df = spark.createDataFrame([("views-20160101-000000", line) for line in lines], "file string, line string")
    good = {r.line: (r.project, r.page, r.views) for r in p.classify_count_lines(df).where("good").collect()}
    assert good == {
        "en Page 3 24151": ("en", "Page", 3),
        "en Page 3 ": ("en", "Page", 3),
        "EN Page 7": ("EN", "Page", 7),
        "commons.m A_b 5 1 extra": ("commons.m", "A_b", 5),
    }
    assert p.bad_count_lines(df).count() == len(lines) - 4


def test_file_hours(spark):
    from spindle.functions.dates import count_file_hour

    names = [
        "views-20160101-230000", "views-20160230-010000", "views-20160101-240000", "other", "views-20160101-0100",
        "views-20150229-050000", "views-00000101-000000", "views-20160101-230000x",
    ]
    df = spark.createDataFrame([(n,) for n in names], "file string")
    hours = [r.h for r in df.select(count_file_hour("file").alias("h")).collect()]
    assert str(hours[0]) == "2016-01-01 23:00:00"
    assert hours[1:] == [None] * 7


def test_prefix_totals_add_up(spark, small_dir):
    by_key = p.views_by_key(spark, small_dir)
    by_prefix = p.views_by_prefix(spark, small_dir)
    assert by_key.agg(F.sum("total_views")).first()[0] == by_prefix.agg(F.sum("total_views")).first()[0]


def test_quarantine_and_good_lines_partition_the_input(spark, odd_dir, tmp_path):
    from spindle.plans.pageviews import read_parsed_count_lines

    out = str(tmp_path / "parsed")
    good = p.parse_count_lines(spark, odd_dir, out)
    bad = read_parsed_count_lines(spark, f"{out}/count_lines", "quarantine")
    total = spark.read.parquet(f"{odd_dir}/count_lines.parquet").count()
    assert good.count() + bad.count() == total
    assert bad.where("line IS NULL").count() == 0
