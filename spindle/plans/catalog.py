"""Jobs over the movie catalogue.

The catalogue has five tables: ``title`` (one row per title), ``kind_type``
(kind labels), ``info_type`` (attribute names), ``movie_info`` (attribute
rows of titles, entity-attribute-value style) and ``cast_info`` (credits of
persons on titles, the largest table). ``movie_info`` and ``cast_info`` may
hold repeated rows and ids that point nowhere; jobs keep them unless stated.

Each job has a ``*_SQL`` constant beside it: the same result written as
plain SQL over tables of the same names, used by the tests as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from spindle.functions.dates import split_release_value, valid_date
from spindle.operators.frequency import (
    approx_quantiles,
    count_by_key,
    equal_width_histogram,
    global_positions,
    md5_sample_flag,
    order_by_count,
    summarize_counts,
    top_k,
)
from spindle.sources.schemas import MOVIE_CATALOG, PEOPLE_AND_COMPANIES
from spindle.sources.tables import read_table

RELEASE_DATES = "release dates"
COLOR_INFO = "color info"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _replace_view(spark: SparkSession, name: str, df: DataFrame, cache: bool = False) -> DataFrame:
    """Register ``df`` as temp view ``name``; an older one's cache is kept if it holds the same rows."""
    if spark.catalog.tableExists(name) and spark.catalog.isCached(name):
        if spark.table(name).sameSemantics(df):
            return spark.table(name)
        spark.catalog.uncacheTable(name)
    df.createOrReplaceTempView(name)
    if cache:
        spark.table(name).persist(StorageLevel.MEMORY_AND_DISK)
    return spark.table(name)


# ---------------------------------------------------------------- loading

def load_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five catalogue tables with declared schemas and expose them to SQL.

    Each table becomes a temp view under its own name (SQL names are not
    case-sensitive, so ``Title`` works too) and is cached for the queries
    that follow. Nothing is filtered or repaired. Returns one row per table:
    ``table_name`` and ``row_count``, every repeated row included.
    """
    counts = None
    for name in MOVIE_CATALOG:
        view = _replace_view(spark, name, _t(spark, data_dir, name), cache=True)
        one = view.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def load_people_and_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue's people and companies with declared schemas and expose them to SQL.

    As ``load_movie_catalog``; companies are few and not cached.
    """
    counts = None
    for name in PEOPLE_AND_COMPANIES:
        view = _replace_view(spark, name, _t(spark, data_dir, name), cache=name != "company_name")
        one = view.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


LOAD_PEOPLE_AND_COMPANIES_SQL = """
SELECT 'name' AS table_name, count(*) AS row_count FROM name
UNION ALL SELECT 'person_info', count(*) FROM person_info
UNION ALL SELECT 'movie_companies', count(*) FROM movie_companies
UNION ALL SELECT 'company_name', count(*) FROM company_name
"""


PRODUCTION_COMPANY = 2


def titles_per_company_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of titles per country, as stored, of their production companies.

    The parts of a company in a title are reduced to distinct (title,
    country) pairs, so a broadcaster with very many titles adds one row for each.
    """
    parts = _t(spark, data_dir, "movie_companies").where(F.col("company_type_id") == PRODUCTION_COMPANY).select("movie_id", "company_id")
    companies = _t(spark, data_dir, "company_name").select(F.col("id").alias("company_id"), "country_code")
    titles = _t(spark, data_dir, "title").select(F.col("id").alias("movie_id"))
    pairs = parts.join(companies, "company_id").select("movie_id", "country_code").distinct()
    return pairs.join(titles, "movie_id", "left_semi").groupBy("country_code").agg(F.count(F.lit(1)).alias("n_titles"))


TITLES_PER_COMPANY_COUNTRY_SQL = """
SELECT c.country_code, count(DISTINCT t.id) AS n_titles
FROM movie_companies m JOIN title t ON m.movie_id = t.id JOIN company_name c ON m.company_id = c.id
WHERE m.company_type_id = 2 GROUP BY c.country_code
"""


LOAD_MOVIE_CATALOG_SQL = """
SELECT 'title' AS table_name, count(*) AS row_count FROM title
UNION ALL SELECT 'kind_type', count(*) FROM kind_type
UNION ALL SELECT 'info_type', count(*) FROM info_type
UNION ALL SELECT 'movie_info', count(*) FROM movie_info
UNION ALL SELECT 'cast_info', count(*) FROM cast_info
"""


# ---------------------------------------------------------------- titles

def count_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of titles, every row counted."""
    return _t(spark, data_dir, "title").agg(F.count(F.lit(1)).alias("n_titles"))


COUNT_TITLES_SQL = "SELECT count(*) AS n_titles FROM title"


def kinds_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct kind ids used by titles, ascending with null first."""
    return _t(spark, data_dir, "title").select("kind_id").distinct().orderBy(
        F.col("kind_id").asc_nulls_first()
    )


KINDS_IN_USE_SQL = "SELECT DISTINCT kind_id FROM title ORDER BY kind_id NULLS FIRST"


def titles_per_kind_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per kind id (null and unknown ids kept), largest first."""
    return order_by_count(count_by_key(_t(spark, data_dir, "title"), "kind_id"), "kind_id")


TITLES_PER_KIND_ID_SQL = """
SELECT kind_id, count(*) AS n FROM title GROUP BY kind_id ORDER BY n DESC, kind_id NULLS FIRST
"""


def _titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    title = _t(spark, data_dir, "title").where(F.col("production_year").isNotNull())
    return count_by_key(title, "production_year")


def titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per known production year, largest first: the data of a per-year chart."""
    return order_by_count(_titles_per_year(spark, data_dir), "production_year")


TITLES_PER_YEAR_SQL = """
SELECT production_year, count(*) AS n FROM title WHERE production_year IS NOT NULL
GROUP BY production_year ORDER BY n DESC, production_year
"""


def titles_per_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the per-year title counts."""
    return summarize_counts(_titles_per_year(spark, data_dir), "n")


TITLES_PER_YEAR_SUMMARY_SQL = """
WITH c AS (SELECT production_year, count(*) AS n FROM title
           WHERE production_year IS NOT NULL GROUP BY production_year)
SELECT count(*) AS n_groups, avg(n) AS mean_n, stddev_samp(n) AS stddev_n,
       min(n) AS min_n, max(n) AS max_n FROM c
"""


def titles_with_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title with a known kind and its label, newest year first."""
    title = _t(spark, data_dir, "title").select("id", "title", "kind_id", "production_year")
    kind = _t(spark, data_dir, "kind_type")
    return (
        title.join(kind, title.kind_id == kind.id)
        .select(title.id, title.title, kind.kind, title.production_year)
        .orderBy(F.col("production_year").desc_nulls_last(), F.col("id").asc())
    )


TITLES_WITH_KIND_SQL = """
SELECT t.id, t.title, k.kind, t.production_year
FROM title t JOIN kind_type k ON t.kind_id = k.id
ORDER BY t.production_year DESC NULLS LAST, t.id
"""


def titles_per_kind_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per kind label, largest first; unused labels are absent.

    Titles are first counted per kind id (a partial aggregate), so only one
    row per kind id and map task reaches the join with the label table.
    """
    per_kind = count_by_key(_t(spark, data_dir, "title").where(F.col("kind_id").isNotNull()), "kind_id")
    kind = _t(spark, data_dir, "kind_type")
    joined = per_kind.join(kind, per_kind.kind_id == kind.id)
    return order_by_count(joined.groupBy("kind").agg(F.sum("n").cast("bigint").alias("n")), "kind")


TITLES_PER_KIND_LABEL_SQL = """
SELECT k.kind, count(*) AS n FROM title t JOIN kind_type k ON t.kind_id = k.id
GROUP BY k.kind ORDER BY n DESC, k.kind
"""


# ---------------------------------------------------------------- credits per person

def count_cast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of credit rows, repeated rows included."""
    return _t(spark, data_dir, "cast_info").agg(F.count(F.lit(1)).alias("n_rows"))


COUNT_CAST_ROWS_SQL = "SELECT count(*) AS n_rows FROM cast_info"


def credits_per_person(cast: DataFrame) -> DataFrame:
    """(person_id, n_roles): every credit row counts."""
    return count_by_key(cast.select("person_id"), "person_id", "n_roles")


def roles_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per person, largest first, ties by person id."""
    return order_by_count(credits_per_person(_t(spark, data_dir, "cast_info")), "person_id", "n_roles")


ROLES_PER_PERSON_SQL = """
SELECT person_id, count(*) AS n_roles FROM cast_info GROUP BY person_id
ORDER BY n_roles DESC, person_id
"""


def top_persons_by_roles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` persons with the most credits, ranked 1 to k."""
    counts = credits_per_person(_t(spark, data_dir, "cast_info"))
    return top_k(counts, "person_id", k, name="n_roles", rank="rank")


TOP_PERSONS_BY_ROLES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_roles DESC, person_id) AS INTEGER) AS rank,
         person_id, n_roles
  FROM (SELECT person_id, count(*) AS n_roles FROM cast_info GROUP BY person_id)
) WHERE rank <= 5
"""


def roles_per_person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of credits per person."""
    return summarize_counts(credits_per_person(_t(spark, data_dir, "cast_info")), "n_roles")


ROLES_PER_PERSON_SUMMARY_SQL = """
WITH c AS (SELECT person_id, count(*) AS n FROM cast_info GROUP BY person_id)
SELECT count(*) AS n_groups, avg(n) AS mean_n, stddev_samp(n) AS stddev_n,
       min(n) AS min_n, max(n) AS max_n FROM c
"""


def roles_rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-frequency curve: every person's 0-based position by credits, largest first."""
    counts = credits_per_person(_t(spark, data_dir, "cast_info"))
    return global_positions(counts, [F.col("n_roles").desc(), F.col("person_id").asc()]).select(
        "pos", "person_id", "n_roles"
    )


ROLES_RANK_FREQUENCY_SQL = """
SELECT row_number() OVER (ORDER BY n_roles DESC, person_id) - 1 AS pos, person_id, n_roles
FROM (SELECT person_id, count(*) AS n_roles FROM cast_info GROUP BY person_id)
"""


def roles_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of credits per person, empty bins included."""
    counts = credits_per_person(_t(spark, data_dir, "cast_info"))
    return equal_width_histogram(counts, "n_roles", bins, label="n_persons")


ROLES_HISTOGRAM_SQL = """
WITH c AS (SELECT person_id, count(*) AS n FROM cast_info GROUP BY person_id),
     s AS (SELECT min(n) AS lo, max(n) AS hi, count(*) AS p FROM c),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)),
     placed AS (
       SELECT LEAST(20, 1 + ((c.n - s.lo) * 20) // (s.hi - s.lo)) AS bin, count(*) AS k
       FROM c, s WHERE s.hi > s.lo GROUP BY 1)
SELECT b.bin, s.lo + (b.bin - 1) * (s.hi - s.lo) / 20.0 AS lower,
       s.lo + b.bin * (s.hi - s.lo) / 20.0 AS upper, coalesce(placed.k, 0) AS n_persons
FROM b CROSS JOIN s LEFT JOIN placed ON placed.bin = b.bin WHERE s.hi > s.lo
UNION ALL
SELECT 1, lo, hi, p FROM s WHERE s.hi = s.lo
"""


def sample_roles_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample of persons with their exact credit counts.

    Whether a person is in depends only on its id (an md5 test), so the
    filter runs on the credit rows before the aggregation: the shuffle moves
    about 1% of the rows, and every sampled person still gets all of its
    credits counted.
    """
    cast = _t(spark, data_dir, "cast_info").select("person_id").where(md5_sample_flag("person_id"))
    return credits_per_person(cast)


SAMPLE_ROLES_PER_PERSON_SQL = """
SELECT person_id, count(*) AS n_roles FROM cast_info
WHERE substr(md5(CAST(person_id AS VARCHAR)), 1, 8) < '028f5c29'
GROUP BY person_id
"""


def approx_roles_per_person_quantiles(
    spark: SparkSession, data_dir: str, probs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate quantiles of credits per person, from a mergeable sketch."""
    counts = credits_per_person(_t(spark, data_dir, "cast_info"))
    return approx_quantiles(counts, "n_roles", list(probs))


# Exact quantiles: the value at position ceil(p * P) of the ascending counts.
EXACT_ROLES_PER_PERSON_QUANTILES_SQL = """
WITH c AS (SELECT count(*) AS n FROM cast_info GROUP BY person_id),
     r AS (SELECT n, row_number() OVER (ORDER BY n) AS k, count(*) OVER () AS p FROM c),
     q AS (SELECT unnest([0.5, 0.9, 0.99, 0.999]) AS p)
SELECT q.p, r.n AS n_roles FROM q JOIN r ON r.k = greatest(1, CAST(ceil(q.p * r.p) AS BIGINT))
"""


# ---------------------------------------------------------------- credits by kind and year

def _credits_per_title(cast: DataFrame) -> DataFrame:
    """Credit rows per movie id, computed before any join.

    The partial aggregate shrinks the largest table to one row per title and
    map task before it is shuffled, and a hot title cannot overload a join task.
    """
    return cast.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_credits"))


def roles_per_kind_after_year(spark: SparkSession, data_dir: str, year: int = 2010) -> DataFrame:
    """Credit rows per kind label on titles produced after ``year``, largest first.

    Counts credit rows, not distinct people. The year filter reaches the
    Parquet scan of ``title``; credits are pre-aggregated per title before
    they meet the filtered titles.
    """
    per_title = _credits_per_title(_t(spark, data_dir, "cast_info"))
    title = _t(spark, data_dir, "title").where(F.col("production_year") > year).select("id", "kind_id")
    kind = _t(spark, data_dir, "kind_type")
    joined = per_title.join(title, per_title.movie_id == title.id).join(kind, title.kind_id == kind.id)
    result = joined.groupBy(kind.kind).agg(F.sum("n_credits").cast("bigint").alias("n_roles"))
    return result.orderBy(F.col("n_roles").desc(), F.col("kind").asc())


ROLES_PER_KIND_AFTER_YEAR_SQL = """
SELECT k.kind, count(*) AS n_roles
FROM cast_info c JOIN title t ON c.movie_id = t.id JOIN kind_type k ON t.kind_id = k.id
WHERE t.production_year > 2010
GROUP BY k.kind ORDER BY n_roles DESC, k.kind
"""


def roles_cube_kind_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data cube of credit counts over (kind, production_year) with all subtotals.

    ``grouping_id`` is 2 * (kind aggregated) + (year aggregated), which tells
    a subtotal apart from a group of titles whose year is null.
    """
    from spindle.operators.cube import data_cube

    per_title = _credits_per_title(_t(spark, data_dir, "cast_info"))
    title = _t(spark, data_dir, "title").select("id", "kind_id", "production_year")
    kind = _t(spark, data_dir, "kind_type")
    joined = per_title.join(title, per_title.movie_id == title.id).join(kind, title.kind_id == kind.id)
    return data_cube(
        joined.select("kind", "production_year", "n_credits"),
        ["kind", "production_year"],
        [F.sum("n_credits").cast("bigint").alias("n_roles")],
    )


ROLES_CUBE_KIND_YEAR_SQL = """
SELECT k.kind, t.production_year,
       CAST(2 * grouping(k.kind) + grouping(t.production_year) AS INTEGER) AS grouping_id,
       count(*) AS n_roles
FROM cast_info c JOIN title t ON c.movie_id = t.id JOIN kind_type k ON t.kind_id = k.id
GROUP BY CUBE (k.kind, t.production_year)
"""


# ---------------------------------------------------------------- attributes

def attribute_detail(title: DataFrame, movie_info: DataFrame, info_type: DataFrame) -> DataFrame:
    """Resolve attribute rows to (id, title, attribute, value); rows that find
    no title or no attribute name are dropped, repeats are kept."""
    mi = movie_info.select("movie_id", "info_type_id", F.col("info").alias("value"))
    it = info_type.select(F.col("id").alias("info_type_id"), F.col("info").alias("attribute"))
    t = title.select(F.col("id").alias("movie_id"), "title")
    return mi.join(it, "info_type_id").join(t, "movie_id").select(
        F.col("movie_id").alias("id"), "title", "attribute", "value"
    )


def _register_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    detail = attribute_detail(
        _t(spark, data_dir, "title"), _t(spark, data_dir, "movie_info"), _t(spark, data_dir, "info_type")
    )
    return _replace_view(spark, "title_attribute_detail", detail)


def title_attribute_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows as readable (id, title, attribute, value), registered as a view."""
    return _register_detail(spark, data_dir)


TITLE_ATTRIBUTE_DETAIL_SQL = """
SELECT t.id, t.title, it.info AS attribute, mi.info AS value
FROM movie_info mi JOIN title t ON mi.movie_id = t.id JOIN info_type it ON mi.info_type_id = it.id
"""


def release_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw release-date values of every title, registered as a cached view."""
    _register_detail(spark, data_dir)
    values = spark.sql(
        "SELECT id, title, value AS release_date FROM title_attribute_detail "
        f"WHERE attribute = '{RELEASE_DATES}'"
    )
    return _replace_view(spark, "release_date_values", values, cache=True)


RELEASE_DATE_VALUES_SQL = """
SELECT t.id, t.title, mi.info AS release_date
FROM movie_info mi JOIN title t ON mi.movie_id = t.id JOIN info_type it ON mi.info_type_id = it.id
WHERE it.info = 'release dates'
"""


def release_country_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, day, month, year and date of every release value.

    Built as a chain of views: attribute detail, release values, split
    values, date parts. See ``split_release_value`` for the parsing rules.
    """
    release_date_values(spark, data_dir)
    parts = split_release_value("release_date")
    split = spark.table("release_date_values").select(
        "id", "title", parts["country"].alias("country"), parts["day"].alias("day"),
        parts["month"].alias("month"), parts["year"].alias("year"),
    )
    _replace_view(spark, "release_split_values", split)
    dated = spark.table("release_split_values").withColumn(
        "release_date", valid_date(F.col("year"), F.col("month"), F.col("day"))
    )
    return _replace_view(spark, "release_country_date_parts", dated)


RELEASE_COUNTRY_DATE_PARTS_SQL = """
WITH v AS (
  SELECT t.id, t.title, mi.info AS value
  FROM movie_info mi JOIN title t ON mi.movie_id = t.id JOIN info_type it ON mi.info_type_id = it.id
  WHERE it.info = 'release dates'),
s AS (
  SELECT id, title, split_part(value, ':', 1) AS country,
         regexp_split_to_array(trim(coalesce(string_split(value, ':')[2], ''), ' '), ' +') AS tok
  FROM v),
p AS (
  SELECT id, title, country,
    CASE WHEN regexp_matches(tok[-3], '^[0-9]{1,9}$') THEN CAST(tok[-3] AS INTEGER) END AS day,
    CASE lower(tok[-2]) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3
      WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7
      WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10
      WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month,
    CASE WHEN regexp_matches(tok[-1], '^[0-9]{1,9}$') THEN CAST(tok[-1] AS INTEGER) END AS year
  FROM s)
SELECT id, title, country, day, month, year,
  CASE WHEN year BETWEEN 1 AND 9999 THEN
    CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) END
    AS release_date
FROM p
"""


def titles_per_release_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release country: distinct titles released there and release rows.

    Counted in two steps (per country and title, then per country) so a
    country holding most release rows is still combined on the map side.
    """
    parts = release_country_date_parts(spark, data_dir)
    per_title = parts.groupBy("country", "id").agg(F.count(F.lit(1)).alias("k"))
    return per_title.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_titles"), F.sum("k").cast("bigint").alias("n_values")
    )


TITLES_PER_RELEASE_COUNTRY_SQL = """
SELECT split_part(mi.info, ':', 1) AS country, count(DISTINCT t.id) AS n_titles, count(*) AS n_values
FROM movie_info mi JOIN title t ON mi.movie_id = t.id JOIN info_type it ON mi.info_type_id = it.id
WHERE it.info = 'release dates'
GROUP BY 1
"""


def release_year_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title with a complete release date: its earliest release date and
    the years from its production year to that release (null when the
    production year is unknown; negative when the release comes first).

    Release rows are reduced to one earliest date per title (a partial
    aggregate) before they meet the title table.
    """
    parts = release_country_date_parts(spark, data_dir).where(F.col("release_date").isNotNull())
    first = parts.groupBy("id").agg(F.min("release_date").alias("first_release"))
    title = _t(spark, data_dir, "title").select("id", "production_year")
    return first.join(title, "id").select(
        "id",
        "production_year",
        "first_release",
        (F.year("first_release") - F.col("production_year")).cast("int").alias("gap_years"),
    )


RELEASE_YEAR_GAP_SQL = """
WITH parts AS (""" + RELEASE_COUNTRY_DATE_PARTS_SQL + """),
first AS (SELECT id, min(release_date) AS first_release FROM parts
          WHERE release_date IS NOT NULL GROUP BY id)
SELECT f.id, t.production_year, f.first_release,
       CAST(year(f.first_release) - t.production_year AS INTEGER) AS gap_years
FROM first f JOIN title t ON t.id = f.id
"""


def color_info_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour attribute rows of titles that have one, ordered by id."""
    detail = _register_detail(spark, data_dir)
    return detail.where(F.col("attribute") == COLOR_INFO).orderBy("id")


COLOR_INFO_TITLES_SQL = """
SELECT t.id, t.title, it.info AS attribute, mi.info AS value
FROM movie_info mi JOIN title t ON mi.movie_id = t.id JOIN info_type it ON mi.info_type_id = it.id
WHERE it.info = 'color info' ORDER BY t.id
"""


def titles_with_optional_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title, once per colour value or once with null attribute and value.

    The attribute test is part of the outer join's match (the right side is
    filtered first), so titles without a colour value are kept.
    """
    detail = _register_detail(spark, data_dir)
    colour = detail.where(F.col("attribute") == COLOR_INFO).select(
        F.col("id").alias("cid"), "attribute", "value"
    )
    title = _t(spark, data_dir, "title").select("id", "title")
    return (
        title.join(colour, title.id == colour.cid, "left")
        .select("id", "title", "attribute", "value")
        .orderBy("id")
    )


TITLES_WITH_OPTIONAL_COLOR_SQL = """
SELECT t.id, t.title, d.attribute, d.value
FROM title t LEFT JOIN (
  SELECT mi.movie_id, it.info AS attribute, mi.info AS value
  FROM movie_info mi JOIN info_type it ON mi.info_type_id = it.id) d
ON d.movie_id = t.id AND d.attribute = 'color info'
ORDER BY t.id
"""


def title_attribute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per title with its release dates and colour values as sorted
    lists (repeats kept, empty when none) and its number of attribute rows.

    Attribute rows are aggregated per movie id first; the title table is
    then left-joined to the aggregates, so titles without attributes get
    empty lists and a zero, and attribute rows whose movie id has no title
    drop out.
    """
    mi = _t(spark, data_dir, "movie_info").select("movie_id", "info_type_id", "info")
    it = _t(spark, data_dir, "info_type").select(
        F.col("id").alias("info_type_id"), F.col("info").alias("attribute")
    )
    per_title = (
        mi.join(it, "info_type_id")
        .groupBy("movie_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("attribute") == RELEASE_DATES, F.col("info")))).alias("rd"),
            F.sort_array(F.collect_list(F.when(F.col("attribute") == COLOR_INFO, F.col("info")))).alias("ci"),
            F.count(F.lit(1)).alias("na"),
        )
    )
    title = _t(spark, data_dir, "title").select("id", "title")
    empty = F.array().cast("array<string>")
    return title.join(per_title, title.id == per_title.movie_id, "left").select(
        "id",
        "title",
        F.coalesce("rd", empty).alias("release_dates"),
        F.coalesce("ci", empty).alias("color_info"),
        F.coalesce("na", F.lit(0)).cast("bigint").alias("n_attributes"),
    )


TITLE_ATTRIBUTE_COLUMNS_SQL = """
WITH d AS (
  SELECT mi.movie_id, it.info AS attribute, mi.info AS value
  FROM movie_info mi JOIN info_type it ON mi.info_type_id = it.id)
SELECT t.id, t.title,
  coalesce(list(d.value ORDER BY d.value) FILTER (WHERE d.attribute = 'release dates'), []) AS release_dates,
  coalesce(list(d.value ORDER BY d.value) FILTER (WHERE d.attribute = 'color info'), []) AS color_info,
  count(d.movie_id) AS n_attributes
FROM title t LEFT JOIN d ON d.movie_id = t.id
GROUP BY t.id, t.title
"""


def headerless_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``title`` as headerless CSV to a new folder and read it back by position.

    The read binds the twelve columns by position to the declared schema and
    is permissive: a field that does not parse becomes null, missing trailing
    fields are null and extra ones are dropped. Returns the rows read.
    """
    from spindle.session import run_dir
    from spindle.sources.delimited import read_csv, write_csv
    from spindle.sources.schemas import TITLE

    path = f"{out_dir or run_dir(spark, 'headerless_csv_roundtrip')}/title"
    write_csv(_t(spark, data_dir, "title"), path, header=False)
    return read_csv(spark, path, TITLE, header=False, strict=False)


HEADERLESS_CSV_ROUNDTRIP_SQL = "SELECT * FROM title"
