"""Reports and exports that combine all tables of the movie catalogue.

As in ``catalog``, tables may hold repeated rows and ids that point nowhere,
and a ``*_SQL`` constant beside each job states its result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.plans.catalog import PRODUCTION_COMPANY
from spindle.session import reliable_checkpoint, run_dir
from spindle.sources.stored import joined_in_place, store_by_key
from spindle.sources.tables import read_table

#: Which column refers to the ids of which table.
REFERENCES = (
    ("title", "kind_id", "kind_type"),
    ("movie_info", "movie_id", "title"),
    ("cast_info", "movie_id", "title"),
    ("movie_companies", "movie_id", "title"),
    ("movie_info", "info_type_id", "info_type"),
    ("person_info", "info_type_id", "info_type"),
    ("cast_info", "person_id", "name"),
    ("person_info", "person_id", "name"),
    ("movie_companies", "company_id", "company_name"),
)


def catalog_reference_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, for every reference between the tables, the values that match no id.

    The rows that hold them are written as JSON text to
    ``out_dir/dangling``, in a sub-folder for each table and column. Values
    are counted before they are looked up, so an id with very many rows is
    looked up once. The rows are then found by the few ids that point nowhere.
    """
    reports, dangling = [], []
    for table, column, target in REFERENCES:
        rows = read_table(spark, data_dir, table)
        ids = read_table(spark, data_dir, target).select(F.col("id").alias("value")).where("value is not null").distinct()
        marks = (F.lit(table).alias("table_name"), F.lit(column).alias("column_name"))
        lost = F.col("value").isNotNull() & F.col("known").isNull()
        counted = reliable_checkpoint(
            rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).join(ids.withColumn("known", F.lit(True)), "value", "left")
        )
        reports.append(
            counted
            .agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
                F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias("n_dangling"),
                F.count(F.when(lost, True)).alias("n_dangling_ids"),
            )
            .select(*marks, F.lit(target).alias("refers_to"), "n_rows", "n_null", "n_dangling", "n_dangling_ids")
        )
        dangling.append(
            rows.join(counted.where(lost).select("value"), rows[column] == F.col("value"), "left_semi")
            .select(*marks, F.to_json(F.struct(*rows.columns)).alias("row"))
        )
    report, quarantine = reports[0], dangling[0]
    for more, rows in zip(reports[1:], dangling[1:]):
        report, quarantine = report.unionByName(more), quarantine.unionByName(rows)
    out = out_dir or run_dir(spark, "catalog_reference_check")
    quarantine.write.partitionBy("table_name", "column_name").parquet(f"{out.rstrip('/')}/dangling")
    return report


CATALOG_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS refers_to, count(*) AS n_rows,
  count(*) - count(v) AS n_null, count(*) FILTER (lost) AS n_dangling, count(DISTINCT v) FILTER (lost) AS n_dangling_ids
FROM (SELECT {column} AS v, {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL) AS lost
      FROM {table})"""
    for table, column, target in REFERENCES
)


def produced_titles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and production companies by country and kind, by country and year, by country, and in total.

    ``grouping_id`` tells the four levels apart (1, 2, 3 and 7): a column
    outside a level is null there, as is an unknown value inside it.
    """
    parts = read_table(spark, data_dir, "movie_companies").where(F.col("company_type_id") == PRODUCTION_COMPANY)
    companies = read_table(spark, data_dir, "company_name").select(F.col("id").alias("company_id"), "country_code")
    titles = read_table(spark, data_dir, "title").select(F.col("id").alias("movie_id"), "kind_id", "production_year")
    kinds = read_table(spark, data_dir, "kind_type").select(F.col("id").alias("kind_id"), "kind")
    country, kind, year = (F.col(c) for c in ("country_code", "kind", "production_year"))
    return (
        parts.select("movie_id", "company_id").join(companies, "company_id").join(titles, "movie_id").join(kinds, "kind_id", "left")
        .groupingSets([(country, kind), (country, year), (country,), ()], country, kind, year)
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.countDistinct("movie_id").alias("n_titles"),
            F.countDistinct("company_id").alias("n_companies"),
        )
    )


PRODUCED_TITLES_REPORT_SQL = """
SELECT country_code, kind, production_year, CAST(grouping(country_code, kind, production_year) AS INT) AS grouping_id,
  count(DISTINCT t.id) AS n_titles, count(DISTINCT m.company_id) AS n_companies
FROM movie_companies m JOIN title t ON m.movie_id = t.id JOIN company_name c ON m.company_id = c.id
LEFT JOIN kind_type k ON t.kind_id = k.id
WHERE m.company_type_id = 2
GROUP BY GROUPING SETS ((country_code, kind), (country_code, production_year), (country_code), ())
"""


def _entries(rows: DataFrame, name: str, order: list[Column], fields: list[str]) -> DataFrame:
    """One sorted list of structs per title; repeated rows give one entry."""
    keys = F.struct(*(key.alias(f"k{i}") for i, key in enumerate(order)))
    entry = F.struct(keys.alias("keys"), F.struct(*fields).alias("entry"))
    return rows.groupBy("movie_id").agg(
        F.transform(F.sort_array(F.collect_set(entry)), lambda e: e["entry"]).alias(name)
    ).withColumnRenamed("movie_id", "id")


def title_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export one nested document per title: its kind, genres, named credits and companies.

    The documents are written to ``out_dir/documents`` as JSON text, one
    object per line, and read back from there.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    kinds = table("kind_type").select(F.col("id").alias("kind_id"), "kind")
    titles = table("title").select("id", "title", "kind_id", "production_year").join(kinds, "kind_id", "left").dropDuplicates(["id"])
    attribute = table("info_type").where("info = 'genres'").select(F.col("id").alias("info_type_id"))
    genres = (
        table("movie_info").join(attribute, "info_type_id", "left_semi")
        .groupBy(F.col("movie_id").alias("id")).agg(F.sort_array(F.collect_set("info")).alias("genres"))
    )
    people = table("name").select(F.col("id").alias("person_id"), "name")
    credits = _entries(
        table("cast_info").select("id", "movie_id", "person_id", "role_id", "nr_order").join(people, "person_id", "left"),
        "credits", [F.col("nr_order").isNull(), F.col("nr_order"), F.col("id")], ["person_id", "name", "role_id", "nr_order"],
    )
    firms = table("company_name").select(F.col("id").alias("company_id"), "name", "country_code")
    companies = _entries(
        table("movie_companies").select("id", "movie_id", "company_id", "company_type_id").join(firms, "company_id", "left"),
        "companies", [F.col("id")], ["company_id", "name", "country_code", "company_type_id"],
    )
    documents = titles.join(genres, "id", "left").join(credits, "id", "left").join(companies, "id", "left")
    lists = [F.coalesce(c, F.array().cast(documents.schema[c].dataType)).alias(c) for c in ("genres", "credits", "companies")]
    documents = documents.select("id", "title", "kind", "production_year", *lists)
    path = f"{(out_dir or run_dir(spark, 'title_documents')).rstrip('/')}/documents"
    documents.write.json(path, ignoreNullFields=False)
    return spark.read.schema(documents.schema).json(path)


TITLE_DOCUMENTS_SQL = """
WITH titles AS (SELECT DISTINCT id, title, kind_id, production_year FROM title),
kinds AS (SELECT DISTINCT id, kind FROM kind_type),
genres AS (
  SELECT movie_id, list(DISTINCT info ORDER BY info) AS genres FROM movie_info
  WHERE info IS NOT NULL AND info_type_id IN (SELECT id FROM info_type WHERE info = 'genres') GROUP BY movie_id),
credits AS (
  SELECT movie_id, list({'person_id': person_id, 'name': n.name, 'role_id': role_id, 'nr_order': nr_order}
                        ORDER BY nr_order NULLS LAST, c.id) AS credits
  FROM (SELECT DISTINCT id, movie_id, person_id, role_id, nr_order FROM cast_info) c
  LEFT JOIN (SELECT DISTINCT id, name FROM name) n ON c.person_id = n.id GROUP BY movie_id),
companies AS (
  SELECT movie_id, list({'company_id': company_id, 'name': n.name, 'country_code': country_code,
                         'company_type_id': company_type_id} ORDER BY m.id) AS companies
  FROM (SELECT DISTINCT id, movie_id, company_id, company_type_id FROM movie_companies) m
  LEFT JOIN (SELECT DISTINCT id, name, country_code FROM company_name) n ON m.company_id = n.id GROUP BY movie_id)
SELECT t.id, t.title, k.kind, t.production_year, coalesce(g.genres, []) AS genres,
  coalesce(c.credits, []) AS credits, coalesce(m.companies, []) AS companies
FROM titles t LEFT JOIN kinds k ON t.kind_id = k.id LEFT JOIN genres g ON g.movie_id = t.id
LEFT JOIN credits c ON c.movie_id = t.id LEFT JOIN companies m ON m.movie_id = t.id
"""


#: The large tables with a title's id, and their column for it.
TITLE_TABLES = {"title": "id", "movie_info": "movie_id", "cast_info": "movie_id", "movie_companies": "movie_id"}


def store_catalog_by_title(spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "by_title_", buckets: int | None = None) -> DataFrame:
    """Store the four large title tables for good, laid out by title id, and count the rows whose title exists.

    Each becomes a table named ``prefix`` and its own name, with its files in
    ``out_dir``. Jobs that join them by title then move no rows, which pays as soon
    as two jobs do (see ``joined_in_place``). Rows are stored as they are. A further
    run replaces the tables. ``buckets`` is the session's number of shuffle
    partitions by default.
    """
    folder = (out_dir or run_dir(spark, "store_catalog_by_title")).rstrip("/")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, key in TITLE_TABLES.items():
        store_by_key(read_table(spark, data_dir, name), prefix + name, key, buckets, f"{folder}/{name}")
    report = None
    for name, key in TITLE_TABLES.items():
        rows = spark.table(prefix + name).agg(F.count(F.lit(1)).alias("n_rows"))
        matched = joined_in_place(spark, prefix + name, key, prefix + "title", "id", "left_semi").agg(F.count(F.lit(1)).alias("n_matched"))
        line = rows.join(matched).select(F.lit(name).alias("table_name"), "n_rows", "n_matched")
        report = line if report is None else report.unionByName(line)
    return report


STORE_CATALOG_BY_TITLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER ({key} IN (SELECT id FROM title)) AS n_matched FROM {name}"
    for name, key in TITLE_TABLES.items()
)
