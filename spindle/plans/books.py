"""Jobs over readers, books and ratings.

``readers.age`` is raw text; ``reader_age`` turns it into an integer only
when it is 1 to 9 ASCII digits. Ratings may repeat, and their ids may point
to no reader or book; jobs keep such rows unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.parsing import strict_int
from spindle.operators.cube import data_cube, data_rollup, iceberg_cube
from spindle.operators.frequency import count_by_key, order_by_count, summarize_counts, top_k
from spindle.operators.recommend import best_penalty, hits_of_popular, numbered_choices, recommended
from spindle.operators.skew import heavy_keys, spread_join
from spindle.session import reliable_checkpoint, run_dir
from spindle.sources.schemas import BOOK_TABLES
from spindle.sources.tables import read_table

COUNTRY = "france"
YEAR = 2000


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def reader_age(raw: Column | str = "age") -> Column:
    """The typed age: an integer for 1 to 9 ASCII digits, else null (no range check)."""
    return strict_int(raw, 9)


def typed_readers(readers: DataFrame) -> DataFrame:
    return readers.select("userid", "country", reader_age("age").alias("age"))


def malformed_ages(readers: DataFrame) -> DataFrame:
    """Readers whose age text is present, not the literal 'NULL', and not an integer."""
    return readers.where(
        F.col("age").isNotNull() & (F.col("age") != "NULL") & reader_age("age").isNull()
    ).select("userid", F.col("age").alias("raw_age"))


def load_book_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the three book tables, typing reader ages and setting bad ones aside.

    Malformed age texts are written to a quarantine table (below the shared
    folder) together with the reader id; those readers stay in the result
    with a null age. The typed readers, books and ratings are registered as
    views ``readers``, ``books`` and ``ratings``. ``out_dir`` (a new folder)
    receives the quarantine; by default a fresh folder below the shared one.
    """
    readers = _t(spark, data_dir, "readers")
    quarantine = f"{out_dir or run_dir(spark, 'load_book_tables')}/reader_age_quarantine"
    malformed_ages(readers).write.parquet(quarantine)
    typed = typed_readers(readers)
    typed.createOrReplaceTempView("readers")
    for name in BOOK_TABLES[1:]:
        _t(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.table("readers")


LOAD_BOOK_TABLES_SQL = """
SELECT userid, country,
  CASE WHEN regexp_matches(age, '^[0-9]{1,9}$') THEN CAST(age AS INTEGER) END AS age
FROM readers
"""


def readers_in_country(spark: SparkSession, data_dir: str, country: str = COUNTRY) -> DataFrame:
    """Ids of readers whose country is exactly ``country`` (case and spaces count)."""
    return _t(spark, data_dir, "readers").where(F.col("country") == country).select("userid")


READERS_IN_COUNTRY_SQL = "SELECT userid FROM readers WHERE country = 'france'"


def books_of_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Ids of books published in ``year``."""
    return _t(spark, data_dir, "books").where(F.col("year") == year).select("bookid")


BOOKS_OF_YEAR_SQL = "SELECT bookid FROM books WHERE year = 2000"


def books_rated_above_three(spark: SparkSession, data_dir: str, bound: int = 3) -> DataFrame:
    """The book id of every rating above ``bound``, once per rating (no de-duplication)."""
    return _t(spark, data_dir, "ratings").where(F.col("rating") > bound).select("bookid")


BOOKS_RATED_ABOVE_THREE_SQL = "SELECT bookid FROM ratings WHERE rating > 3"


def readers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers per country as stored (null is one group), largest first."""
    counts = count_by_key(_t(spark, data_dir, "readers"), "country", "n_readers")
    return order_by_count(counts, "country", "n_readers")


READERS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS n_readers FROM readers GROUP BY country
ORDER BY n_readers DESC, country NULLS FIRST
"""


def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-null country with the most readers, a tie going to the smaller name."""
    readers = _t(spark, data_dir, "readers").where(F.col("country").isNotNull())
    return top_k(count_by_key(readers, "country", "n_readers"), "country", 1, "n_readers")


TOP_COUNTRY_SQL = """
SELECT country, count(*) AS n_readers FROM readers WHERE country IS NOT NULL
GROUP BY country ORDER BY n_readers DESC, country LIMIT 1
"""


def top_book_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known publication year with the most books, a tie going to the smaller year."""
    books = _t(spark, data_dir, "books").where(F.col("year").isNotNull())
    return top_k(count_by_key(books, "year", "n_books"), "year", 1, "n_books")


TOP_BOOK_YEAR_SQL = """
SELECT year, count(*) AS n_books FROM books WHERE year IS NOT NULL
GROUP BY year ORDER BY n_books DESC, year LIMIT 1
"""


def rated_from_country(books: DataFrame, ratings: DataFrame, readers: DataFrame, country: str) -> DataFrame:
    """Distinct publishers with a book rated by a reader of ``country``.

    Two semi joins: ratings by readers of the country, then books among the
    rated book ids (de-duplicated first, so a much-rated book is one row).
    Nothing is multiplied, and a hot reader or book cannot fan out rows.
    """
    local_readers = readers.where(F.col("country") == country).select("userid")
    rated_books = ratings.select("userid", "bookid").join(local_readers, "userid", "left_semi")
    rated_ids = rated_books.select("bookid").distinct()
    return (
        books.select("bookid", "publisher")
        .where(F.col("publisher").isNotNull())
        .join(rated_ids, "bookid", "left_semi")
        .select("publisher")
        .distinct()
    )


def ratings_per_reader_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of ratings per reader.

    Every ratings row counts, repeats and unknown readers included; one row
    of typed values, the deviation null for a single reader.
    """
    counts = count_by_key(_t(spark, data_dir, "ratings").select("userid"), "userid", "n_ratings")
    return summarize_counts(counts, "n_ratings")


RATINGS_PER_READER_SUMMARY_SQL = """
WITH c AS (SELECT userid, count(*) AS n FROM ratings GROUP BY userid)
SELECT count(*) AS n_groups, avg(n) AS mean_n, stddev_samp(n) AS stddev_n,
       min(n) AS min_n, max(n) AS max_n FROM c
"""


def publishers_rated_from_country(spark: SparkSession, data_dir: str, country: str = COUNTRY) -> DataFrame:
    """Publishers with at least one book rated by a reader of ``country``."""
    return rated_from_country(
        _t(spark, data_dir, "books"), _t(spark, data_dir, "ratings"), _t(spark, data_dir, "readers"), country
    )


PUBLISHERS_RATED_FROM_COUNTRY_SQL = """
SELECT DISTINCT b.publisher FROM books b
WHERE b.publisher IS NOT NULL AND EXISTS (
  SELECT 1 FROM ratings r JOIN readers u ON r.userid = u.userid
  WHERE r.bookid = b.bookid AND u.country = 'france')
"""


def publishers_never_rated_from_country(spark: SparkSession, data_dir: str, country: str = COUNTRY) -> DataFrame:
    """Publishers none of whose books was rated from ``country``.

    The set difference of all publishers and those rated from the country
    (EXCEPT DISTINCT): a publisher with one rated and one unrated book is out.
    """
    books = _t(spark, data_dir, "books")
    every = books.select("publisher").where(F.col("publisher").isNotNull()).distinct()
    rated = rated_from_country(books, _t(spark, data_dir, "ratings"), _t(spark, data_dir, "readers"), country)
    return every.subtract(rated)


PUBLISHERS_NEVER_RATED_FROM_COUNTRY_SQL = """
SELECT publisher FROM books WHERE publisher IS NOT NULL
EXCEPT
SELECT b.publisher FROM books b JOIN ratings r ON r.bookid = b.bookid
JOIN readers u ON r.userid = u.userid WHERE u.country = 'france'
"""


def mean_rater_age_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of each book's raters, floor of a 64-bit sum over the count.

    Every rating row with a known rater age is one term, so a reader who
    rated a book twice counts twice. Ratings are first counted per (book,
    reader) so repeated rows collapse before the join with readers.
    """
    ratings = _t(spark, data_dir, "ratings")
    # Counted once: the pairs are joined, and also tell which readers are heavy.
    pairs = reliable_checkpoint(ratings.groupBy("bookid", "userid").agg(F.count(F.lit(1)).alias("k")))
    ages = typed_readers(_t(spark, data_dir, "readers")).where(F.col("age").isNotNull()).select("userid", "age")
    # A reader with a large share of all ratings is spread over several tasks.
    terms = spread_join(pairs, ages, "userid", heavy_keys(pairs, "userid"))
    per_book = terms.groupBy("bookid").agg(
        F.sum(F.col("age").cast("bigint") * F.col("k")).alias("age_sum"),
        F.sum("k").cast("bigint").alias("n_terms"),
    )
    return per_book.select(
        "bookid",
        F.expr("age_sum div n_terms").cast("int").alias("mean_age"),
        "n_terms",
    )


MEAN_RATER_AGE_PER_BOOK_SQL = """
SELECT r.bookid, CAST(sum(CAST(u.age AS BIGINT)) // count(*) AS INTEGER) AS mean_age, count(*) AS n_terms
FROM ratings r JOIN readers u ON r.userid = u.userid
WHERE regexp_matches(u.age, '^[0-9]{1,9}$')
GROUP BY r.bookid
"""


def reader_age_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed reader ages, with one null row when any age is unknown."""
    return _t(spark, data_dir, "readers").select(reader_age("age").alias("age")).distinct()


READER_AGE_DOMAIN_SQL = """
SELECT DISTINCT CASE WHEN regexp_matches(age, '^[0-9]{1,9}$') THEN CAST(age AS INTEGER) END AS age
FROM readers
"""


def raw_age_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw age text with its typed value and number of readers.

    Rows with text but no typed value are exactly the texts that fail to parse.
    """
    counts = count_by_key(_t(spark, data_dir, "readers"), "age", "n_readers")
    return counts.select(
        F.col("age").alias("raw_age"), reader_age("age").alias("parsed_age"), "n_readers"
    )


RAW_AGE_DOMAIN_CHECK_SQL = """
SELECT age AS raw_age,
  CASE WHEN regexp_matches(age, '^[0-9]{1,9}$') THEN CAST(age AS INTEGER) END AS parsed_age,
  count(*) AS n_readers
FROM readers GROUP BY age
"""


def ratings_in_context(ratings: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """Ratings joined to the given columns of their reader and book, one row per pair.

    Ratings are first reduced per (reader, book) to a row count ``k``, a rating
    sum and a count of known ratings, which keeps the joins and what follows
    proportional to distinct pairs rather than rating rows; the joins split
    heavy readers and books (see ``spread_join``).
    """
    pairs = reliable_checkpoint(ratings.groupBy("userid", "bookid").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    ))
    by_reader = spread_join(pairs, readers, "userid", heavy_keys(pairs, "userid"))
    return spread_join(by_reader, books, "bookid", heavy_keys(pairs, "bookid"))


def ratings_cube_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube of ratings over (reader country, book year): counts and mean rating."""
    cube = data_cube(
        ratings_in_context(
            _t(spark, data_dir, "ratings"),
            _t(spark, data_dir, "readers").select("userid", "country"), _t(spark, data_dir, "books").select("bookid", "year"),
        ),
        ["country", "year"],
        [
            F.sum("k").cast("bigint").alias("n_ratings"),
            F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).cast("double").alias("avg_rating"),
        ],
    )
    return cube


RATINGS_CUBE_COUNTRY_YEAR_SQL = """
SELECT u.country, b.year,
  CAST(2 * grouping(u.country) + grouping(b.year) AS INTEGER) AS grouping_id,
  count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN readers u ON r.userid = u.userid JOIN books b ON r.bookid = b.bookid
GROUP BY CUBE (u.country, b.year)
"""


def header_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three book tables as CSV with a header and read them back strictly.

    Each table goes to its own new folder; the read binds the header to the
    declared schema and fails on a malformed row. The job checks that the
    rows read equal the source rows as a multiset and returns the rows read
    per table.
    """
    from spindle.sources.delimited import multiset_difference_count, read_csv, write_csv
    from spindle.sources.schemas import TABLES

    base = out_dir or run_dir(spark, "header_csv_roundtrip")
    result = None
    for name in BOOK_TABLES:
        source = _t(spark, data_dir, name)
        path = f"{base}/{name}"
        write_csv(source, path, header=True)
        back = read_csv(spark, path, TABLES[name], header=True, strict=True)
        differing = multiset_difference_count(source, back)
        if differing:
            raise ValueError(f"{name}: {differing} rows differ after the CSV round trip")
        one = back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        result = one if result is None else result.unionByName(one)
    return result


HEADER_CSV_ROUNDTRIP_SQL = """
SELECT 'readers' AS table_name, count(*) AS row_count FROM readers
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'ratings', count(*) FROM ratings
"""


def ratings_rollup_publisher_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per publisher and year, per publisher, and in total: counts and mean rating.

    Ratings are reduced to one row per book before the join, so a much-rated
    book is as light as any other.
    """
    rated = _t(spark, data_dir, "ratings").groupBy("bookid").agg(
        F.count(F.lit(1)).alias("k"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n")
    )
    joined = rated.join(_t(spark, data_dir, "books").select("bookid", "publisher", "year"), "bookid")
    return data_rollup(
        joined, ["publisher", "year"],
        [
            F.sum("k").cast("bigint").alias("n_ratings"),
            F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).cast("double").alias("avg_rating"),
        ],
    )


RATINGS_ROLLUP_PUBLISHER_YEAR_SQL = """
SELECT b.publisher, b.year,
  CAST(2 * grouping(b.publisher) + grouping(b.year) AS INTEGER) AS grouping_id,
  count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN books b ON r.bookid = b.bookid
GROUP BY ROLLUP (b.publisher, b.year)
"""


#: Dimensions of the cube over readers and books, in the order of its grouping ids.
RATING_DIMENSIONS = ("country", "age", "year", "publisher", "titlewords", "authorwords")


def ratings_iceberg_cube(spark: SparkSession, data_dir: str, least: int = 10) -> DataFrame:
    """Counts and mean rating by all subsets of six dimensions, for groups of ``least`` ratings or more.

    The mean of a few ratings says little, and most groups of a cube with many
    dimensions are tiny: they are never built (see ``iceberg_cube``).
    """
    rows = ratings_in_context(
        _t(spark, data_dir, "ratings"), typed_readers(_t(spark, data_dir, "readers")), _t(spark, data_dir, "books")
    )
    found = iceberg_cube(rows, list(RATING_DIMENSIONS), "k", ["rating_sum", "rating_n"], least)
    return found.select(
        *RATING_DIMENSIONS, "grouping_id", F.col("k").alias("n_ratings"),
        F.try_divide("rating_sum", "rating_n").cast("double").alias("avg_rating"),
    )


RATINGS_ICEBERG_CUBE_SQL = """
WITH r AS (
  SELECT u.country, CASE WHEN regexp_matches(u.age, '^[0-9]{1,9}$') THEN CAST(u.age AS INTEGER) END AS age,
    b.year, b.publisher, b.titlewords, b.authorwords, r.rating
  FROM ratings r JOIN readers u ON r.userid = u.userid JOIN books b ON r.bookid = b.bookid)
SELECT country, age, year, publisher, titlewords, authorwords,
  CAST(grouping(country, age, year, publisher, titlewords, authorwords) AS INTEGER) AS grouping_id,
  count(*) AS n_ratings, avg(rating) AS avg_rating
FROM r GROUP BY CUBE (country, age, year, publisher, titlewords, authorwords) HAVING count(*) >= 10
"""


#: Books on a reader's list.
LIST_LENGTH = 10


def recommend_books(spark: SparkSession, data_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """``k`` books for every reader, none of which the reader has rated, as userid, rank, bookid, score.

    Learned from who rated what: a rating says that someone chose the book, and
    most ratings of 0 say no more than that. Only books of the table ``books`` are
    recommended. Readers who rated none of them get the most popular ones, without a score.
    """
    books = _t(spark, data_dir, "books").select("bookid").distinct()
    ratings = _t(spark, data_dir, "ratings").select("userid", "bookid")
    choices = numbered_choices(ratings.join(books, "bookid", "left_semi"), "userid", "bookid")
    readers = _t(spark, data_dir, "readers").select(F.col("userid").alias("user")).distinct()
    learned = recommended(choices, k, regularised=best_penalty(choices, k), only=readers).select(
        F.col("user").alias("userid"), F.col("place").cast("int").alias("rank"), F.col("item").alias("bookid"), "score"
    )
    popular = [r["item"] for r in choices.items.where(F.col("position") < k).orderBy("position").collect()]
    if not popular:
        return learned
    new = readers.join(choices.users, "user", "left_anti").select(F.col("user").alias("userid"), F.posexplode(F.lit(popular)).alias("place", "bookid"))
    return learned.unionByName(new.select("userid", (F.col("place") + 1).alias("rank"), "bookid", F.lit(None).cast("double").alias("score")))


def recommendation_hit_rate(spark: SparkSession, data_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """How many ratings kept from the model its lists find, next to lists of the most popular books.

    A pair of reader and book is kept out if both ids end in the same digit. Each
    reader with such a pair gets two lists of ``k`` books that other pairs have.
    """
    pairs = _t(spark, data_dir, "ratings").select(F.col("userid").alias("user"), F.col("bookid").alias("item")).distinct()
    same_digit = F.abs(F.col("user")) % 10 == F.abs(F.col("item")) % 10
    held_out = pairs.where(same_digit)
    choices = numbered_choices(pairs.where(~same_digit), "user", "item")
    found = recommended(choices, k, regularised=best_penalty(choices, k), only=held_out).join(held_out, ["user", "item"], "left_semi").count()
    known = held_out.select("user").distinct().join(choices.users, "user", "left_anti")
    # Readers without a learning pair get the popular books from the model, too.
    found += held_out.join(known, "user", "left_semi").join(choices.items.where(F.col("position") < k), "item", "left_semi").count()
    return held_out.agg(
        F.countDistinct("user").alias("n_readers"), F.count(F.lit(1)).alias("n_held_out"),
        F.lit(hits_of_popular(choices, held_out, k)).cast("long").alias("popular_hits"), F.lit(found).cast("long").alias("learned_hits"),
    )


POPULAR_HITS_SQL = """
WITH p AS (SELECT DISTINCT userid, bookid, userid % 10 = bookid % 10 AS held FROM ratings),
c AS (SELECT bookid, count(*) AS n FROM p WHERE NOT held GROUP BY 1),
u AS (SELECT DISTINCT userid FROM p WHERE held),
l AS (SELECT userid, bookid, row_number() OVER (PARTITION BY userid ORDER BY n DESC, bookid) AS place
      FROM u CROSS JOIN c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.userid = u.userid AND p.bookid = c.bookid AND NOT held))
SELECT (SELECT count(*) FROM u), (SELECT count(*) FROM p WHERE held),
  (SELECT count(*) FROM l JOIN p USING (userid, bookid) WHERE held AND place <= 10)
"""
