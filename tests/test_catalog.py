"""Movie catalogue jobs against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spindle.plans import catalog as c
from tests.reference import assert_same_rows

CASES = [
    (c.load_movie_catalog, c.LOAD_MOVIE_CATALOG_SQL),
    (c.load_people_and_companies, c.LOAD_PEOPLE_AND_COMPANIES_SQL),
    (c.titles_per_company_country, c.TITLES_PER_COMPANY_COUNTRY_SQL),
    (c.count_titles, c.COUNT_TITLES_SQL),
    (c.kinds_in_use, c.KINDS_IN_USE_SQL),
    (c.titles_per_kind_id, c.TITLES_PER_KIND_ID_SQL),
    (c.titles_per_year, c.TITLES_PER_YEAR_SQL),
    (c.titles_per_year_summary, c.TITLES_PER_YEAR_SUMMARY_SQL),
    (c.titles_with_kind, c.TITLES_WITH_KIND_SQL),
    (c.titles_per_kind_label, c.TITLES_PER_KIND_LABEL_SQL),
    (c.count_cast_rows, c.COUNT_CAST_ROWS_SQL),
    (c.roles_per_person, c.ROLES_PER_PERSON_SQL),
    (c.top_persons_by_roles, c.TOP_PERSONS_BY_ROLES_SQL),
    (c.roles_per_person_summary, c.ROLES_PER_PERSON_SUMMARY_SQL),
    (c.roles_rank_frequency, c.ROLES_RANK_FREQUENCY_SQL),
    (c.roles_histogram, c.ROLES_HISTOGRAM_SQL),
    (c.sample_roles_per_person, c.SAMPLE_ROLES_PER_PERSON_SQL),
    (c.roles_per_kind_after_year, c.ROLES_PER_KIND_AFTER_YEAR_SQL),
    (c.roles_cube_kind_year, c.ROLES_CUBE_KIND_YEAR_SQL),
    (c.title_attribute_detail, c.TITLE_ATTRIBUTE_DETAIL_SQL),
    (c.release_date_values, c.RELEASE_DATE_VALUES_SQL),
    (c.release_country_date_parts, c.RELEASE_COUNTRY_DATE_PARTS_SQL),
    (c.titles_per_release_country, c.TITLES_PER_RELEASE_COUNTRY_SQL),
    (c.release_year_gap, c.RELEASE_YEAR_GAP_SQL),
    (c.color_info_titles, c.COLOR_INFO_TITLES_SQL),
    (c.titles_with_optional_color, c.TITLES_WITH_OPTIONAL_COLOR_SQL),
    (c.title_attribute_columns, c.TITLE_ATTRIBUTE_COLUMNS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, reference_db, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).collect()
    assert_same_rows(got, reference_db.rows(data_dir, sql))


def test_sorted_outputs_follow_their_order(spark, small_dir):
    rows = c.roles_per_person(spark, small_dir).collect()
    keys = [(-r.n_roles, r.person_id) for r in rows]
    assert keys == sorted(keys)
    rows = c.titles_with_kind(spark, small_dir).collect()
    years = [r.production_year for r in rows]
    known = [y for y in years if y is not None]
    assert known == sorted(known, reverse=True)
    assert all(y is None for y in years[len(known):])


def test_rank_frequency_positions_are_dense(spark, odd_dir):
    rows = c.roles_rank_frequency(spark, odd_dir).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(len(rows)))
    counts = [r.n_roles for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_quantiles_within_rank_tolerance(spark, reference_db, small_dir):
    got = {r.p: r.n_roles for r in c.approx_roles_per_person_quantiles(spark, small_dir).collect()}
    counts = sorted(
        r[0] for r in reference_db.rows(small_dir, "SELECT count(*) FROM cast_info GROUP BY person_id")
    )
    total = len(counts)
    for p in (0.5, 0.9, 0.99, 0.999):
        target = math.ceil(p * total)
        slack = 0.001 * total
        allowed = {counts[k - 1] for k in range(1, total + 1) if abs(k - target) <= slack}
        assert got[p] in allowed, (p, got[p], allowed)


def test_sample_is_about_one_percent_and_exact(spark, small_dir):
    sample = c.sample_roles_per_person(spark, small_dir)
    full = c.roles_per_person(spark, small_dir)
    persons = full.count()
    n = sample.count()
    assert abs(n - 0.01 * persons) <= 4 * math.sqrt(0.0099 * persons) + 1
    # Sampled counts are exact counts over all credits.
    joined = sample.alias("s").join(full.alias("f"), "person_id")
    assert joined.where(F.col("s.n_roles") != F.col("f.n_roles")).count() == 0
    assert joined.count() == n


def test_catalog_views_are_registered_and_cached(spark, small_dir):
    c.load_movie_catalog(spark, small_dir).collect()
    assert spark.sql("SELECT count(*) FROM Title").first()[0] == c.count_titles(spark, small_dir).first()[0]
    assert spark.catalog.isCached("cast_info")


def test_register_caches_lazily_or_at_once(spark, tiny_dir):
    from spindle.sources.tables import read_table, register

    kinds = read_table(spark, tiny_dir, "kind_type")
    lazy = register(spark, kinds.where("id > 2"), "kinds_lazy", cache=True)
    assert spark.catalog.isCached("kinds_lazy")
    eager = register(spark, kinds, "kinds_eager", cache=True, eager=True)
    assert spark.catalog.isCached("kinds_eager")
    # A view over a view resolves through both.
    layered = register(spark, spark.sql("SELECT id FROM kinds_lazy WHERE id < 6"), "kinds_layered")
    assert sorted(r.id for r in layered.collect()) == [3, 4, 5]
    assert eager.count() == kinds.count() and lazy.count() == kinds.where("id > 2").count()
    spark.catalog.uncacheTable("kinds_lazy")
    spark.catalog.uncacheTable("kinds_eager")


def test_histogram_edge_cases(spark):
    from spindle.operators.frequency import equal_width_histogram

    same = spark.createDataFrame([(i, 4) for i in range(5)], "person_id bigint, n_roles bigint")
    rows = equal_width_histogram(same, "n_roles", 20, "n_persons").collect()
    assert [tuple(r) for r in rows] == [(1, 4.0, 4.0, 5)]
    empty = spark.createDataFrame([], "person_id bigint, n_roles bigint")
    assert equal_width_histogram(empty, "n_roles", 20, "n_persons").count() == 0
    # The largest value falls in the last bin, a value on a boundary in the upper bin.
    spread = spark.createDataFrame([(1, 0), (2, 10), (3, 5), (4, 20)], "person_id bigint, n_roles bigint")
    bins = {r.bin: r.n_persons for r in equal_width_histogram(spread, "n_roles", 4, "n_persons").collect()}
    assert bins == {1: 1, 2: 1, 3: 1, 4: 1}


def test_headerless_csv_quotes_what_needs_quotes(spark, tmp_path):
    from spindle.sources.delimited import read_csv, write_csv

    rows = [(1, " edge "), (2, 'say "hi", now'), (3, None), (4, ""), (5, "two\nlines"), (6, "plain")]
    df = spark.createDataFrame(rows, "id bigint, title string")
    path = str(tmp_path / "csv")
    write_csv(df.coalesce(1), path, header=False)
    text = "".join(p.read_text() for p in sorted((tmp_path / "csv").glob("part-*")))
    assert text == '1," edge "\n2,"say ""hi"", now"\n3,\n4,""\n5,"two\nlines"\n6,plain\n'
    assert sorted(map(tuple, read_csv(spark, path, df.schema, header=False, strict=False).collect())) == rows


def test_cached_release_values_outlive_later_date_queries(spark, tiny_dir):
    c.release_date_values(spark, tiny_dir).count()
    stored = lambda: sum(r.numCachedPartitions() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before = stored()
    assert before and spark.catalog.isCached("release_date_values")
    c.release_country_date_parts(spark, tiny_dir).count()
    assert stored() >= before


def test_shared_folder_must_be_shared_on_a_cluster():
    from types import SimpleNamespace

    from spindle.session import shared_dir

    context = SimpleNamespace(
        master="yarn", getConf=lambda: {}, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    settings = {"spark.sql.warehouse.dir": "file:/tmp/warehouse"}
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, other=None: settings.get(key, other)))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session)
    settings["spark.sql.warehouse.dir"] = "hdfs://store/warehouse"
    assert shared_dir(session).startswith("hdfs://store/warehouse/")
