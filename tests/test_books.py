"""Book jobs against their reference SQL, plus the laws they must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spindle.operators import cube
from spindle.plans import books as b
from spindle.plans import catalog as c
from spindle.sources.delimited import multiset_difference_count, read_csv, write_csv
from spindle.sources.schemas import READERS, TITLE
from tests.reference import assert_same_rows

CASES = [
    (b.load_book_tables, b.LOAD_BOOK_TABLES_SQL),
    (b.ratings_rollup_publisher_year, b.RATINGS_ROLLUP_PUBLISHER_YEAR_SQL),
    (b.readers_in_country, b.READERS_IN_COUNTRY_SQL),
    (b.books_of_year, b.BOOKS_OF_YEAR_SQL),
    (b.books_rated_above_three, b.BOOKS_RATED_ABOVE_THREE_SQL),
    (b.readers_per_country, b.READERS_PER_COUNTRY_SQL),
    (b.top_country, b.TOP_COUNTRY_SQL),
    (b.top_book_year, b.TOP_BOOK_YEAR_SQL),
    (b.ratings_per_reader_summary, b.RATINGS_PER_READER_SUMMARY_SQL),
    (b.publishers_rated_from_country, b.PUBLISHERS_RATED_FROM_COUNTRY_SQL),
    (b.publishers_never_rated_from_country, b.PUBLISHERS_NEVER_RATED_FROM_COUNTRY_SQL),
    (b.mean_rater_age_per_book, b.MEAN_RATER_AGE_PER_BOOK_SQL),
    (b.reader_age_domain, b.READER_AGE_DOMAIN_SQL),
    (b.raw_age_domain_check, b.RAW_AGE_DOMAIN_CHECK_SQL),
    (b.ratings_cube_country_year, b.RATINGS_CUBE_COUNTRY_YEAR_SQL),
    (b.header_csv_roundtrip, b.HEADER_CSV_ROUNDTRIP_SQL),
    (c.headerless_csv_roundtrip, c.HEADERLESS_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, reference_db, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).collect()
    assert_same_rows(got, reference_db.rows(data_dir, sql))


def test_publisher_sets_partition_all_publishers(spark, odd_dir):
    rated = b.publishers_rated_from_country(spark, odd_dir)
    never = b.publishers_never_rated_from_country(spark, odd_dir)
    every = b._t(spark, odd_dir, "books").select("publisher").where("publisher IS NOT NULL").distinct()
    assert rated.join(never, "publisher").count() == 0
    assert rated.count() + never.count() == every.count()


def test_age_parsing_edge_cases(spark):
    # Made-up ages covering each parsing rule.
    texts = ["34", " 34", "0", "230", "36.5", "4O", "NULL", None, "", "1234567890", "34\n"]
    df = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], READERS)
    typed = {r.userid: r.age for r in b.typed_readers(df).collect()}
    assert [typed[i] for i in range(len(texts))] == [34, None, 0, 230, None, None, None, None, None, None, None]
    bad = {r.raw_age for r in b.malformed_ages(df).collect()}
    assert bad == {" 34", "36.5", "4O", "", "1234567890", "34\n"}


def test_mean_age_truncates_and_counts_each_rating(spark, tmp_path):
    # Two raters aged 20 and 21; the second rated the book twice.
    from pyspark.sql import Row

    folder = str(tmp_path)
    spark.createDataFrame([Row(userid=1, country="a", age="20"), Row(userid=2, country="a", age="21")],
                          READERS).write.parquet(f"{folder}/readers.parquet")
    spark.createDataFrame([(1, 9, 5), (2, 9, 1), (2, 9, 1)], "userid bigint, bookid bigint, rating int") \
        .write.parquet(f"{folder}/ratings.parquet")
    row = b.mean_rater_age_per_book(spark, folder).first()
    assert (row.bookid, row.mean_age, row.n_terms) == (9, 20, 3)


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up titles with quotes, commas, edge spaces, line breaks and empty strings.
    rows = [
        (1, ' spaced, "quoted" ', None, 9, None, None, "", None, None, None, None, "x"),
        (2, "multi\nline", "IV", None, 2001, 5, "P1", "12", 1, 2, "1999-2003", None),
        (3, "東京物語" * 100, None, 1, 1953, None, None, None, None, None, None, ""),
    ]
    df = spark.createDataFrame(rows, TITLE)
    path = str(tmp_path / "title_csv")
    write_csv(df, path, header=False)
    back = read_csv(spark, path, TITLE, header=False, strict=False)
    assert multiset_difference_count(df, back) == 0


def test_strict_header_read_fails_on_bad_row(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text("userid,country,age\n1,usa,3\nx,usa,4\n")
    with pytest.raises(Exception):
        read_csv(spark, str(path), READERS, header=True, strict=True).collect()
    lenient = read_csv(spark, str(path), READERS, header=False, strict=False).collect()
    assert [r.userid for r in lenient] == [None, 1, None]


def test_loaded_views_are_typed(spark, small_dir):
    b.load_book_tables(spark, small_dir)
    assert dict(spark.table("readers").dtypes)["age"] == "int"
    assert spark.sql("SELECT count(*) FROM ratings").first()[0] > 0
    assert spark.table("books").where(F.col("bookid").isNull()).count() == 0


def test_iceberg_cube_keeps_only_its_cells_as_a_checkpoint(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(cube, "reliable_checkpoint", lambda df: kept.append(df.columns) or df.localCheckpoint())
    rows = spark.createDataFrame([("x", i % 2, 1) for i in range(6)] + [(None, 5, 1)], "a string, b int, n long")
    got = {tuple(r) for r in cube.iceberg_cube(rows, ["a", "b"], "n", [], 3).collect()}
    assert got == {("x", 0, 0, 3), ("x", 1, 0, 3), ("x", None, 1, 6), (None, 0, 2, 3), (None, 1, 2, 3), (None, None, 3, 7)}
    assert kept == [["a", "b", "n"]]
