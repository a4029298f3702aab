"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from spindle.plans import books, catalog, feeds, pageviews

LAZY_JOBS = [
    catalog.count_titles, catalog.kinds_in_use, catalog.titles_per_kind_id, catalog.titles_per_year,
    catalog.titles_per_year_summary, catalog.titles_with_kind, catalog.titles_per_kind_label,
    catalog.roles_per_person, catalog.top_persons_by_roles, catalog.roles_per_person_summary,
    catalog.sample_roles_per_person, catalog.approx_roles_per_person_quantiles,
    catalog.roles_per_kind_after_year, catalog.roles_cube_kind_year, catalog.title_attribute_detail,
    catalog.release_country_date_parts, catalog.titles_per_release_country,
    catalog.titles_with_optional_color, catalog.title_attribute_columns,
    catalog.release_year_gap, books.ratings_per_reader_summary,
    books.readers_in_country, books.books_rated_above_three, books.top_country,
    books.publishers_rated_from_country, books.publishers_never_rated_from_country,
    books.mean_rater_age_per_book, books.raw_age_domain_check, books.ratings_cube_country_year,
    pageviews.views_by_key, pageviews.views_by_prefix, pageviews.top_pages_per_project,
    pageviews.hourly_views_by_prefix, pageviews.approx_distinct_pages_by_prefix,
    feeds.split_feed_films, feeds.temperature_moments_per_year, feeds.roster_by_tag,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_cartesian_product_or_python(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in text, forbidden


def test_top_k_is_a_partial_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(catalog.top_persons_by_roles(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_text(books.top_country(spark, small_dir))


def test_top_pages_limit_rows_before_the_shuffle(spark, small_dir):
    text = plan_text(pageviews.top_pages_per_project(spark, small_dir))
    tree = text.split("\n\n")[0]
    limit_below_exchange = tree.index("WindowGroupLimit", tree.index("Exchange"))
    assert limit_below_exchange > 0


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    # Cached catalogue tables would be read from memory instead of Parquet.
    spark.catalog.clearCache()
    text = plan_text(catalog.roles_per_kind_after_year(spark, small_dir))
    assert "GreaterThan(production_year,2010)" in text
    assert "ReadSchema: struct<movie_id:bigint>" in text
    text = plan_text(books.readers_in_country(spark, small_dir))
    assert "EqualTo(country,france)" in text


def test_aggregations_combine_before_shuffling(spark, small_dir):
    spark.catalog.clearCache()
    text = plan_text(catalog.roles_per_person(spark, small_dir))
    assert "partial_count" in text
    text = plan_text(catalog.roles_per_kind_after_year(spark, small_dir))
    # Credits are counted per title before they meet the titles.
    assert text.index("partial_count") < text.index("partial_sum")
