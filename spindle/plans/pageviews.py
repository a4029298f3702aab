"""Jobs over raw hourly page-view count lines.

A line of an hourly count file is ``project page views bytes``, separated
by single spaces. ``parse_count_lines`` defines which lines are good; every
other job here works on the good lines. The project key is kept as stored
(``en``, ``en.d``, ``EN`` are different keys); its prefix is the text before
the first dot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.dates import count_file_hour
from spindle.functions.parsing import field, fields, is_digits, key_prefix
from spindle.operators.cube import add_to_cube, stored_cube
from spindle.operators.sketches import rolling_distinct, stored_sketches
from spindle.session import run_dir
from spindle.sources.delimited import read_lines, write_lines
from spindle.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_lines")


def classify_count_lines(lines: DataFrame) -> DataFrame:
    """Add ``project``, ``page``, ``views`` and the flag ``good`` to raw lines.

    A line is good when, split on single spaces, it has at least three
    fields, the first two are non-empty and the third is 1 to 18 ASCII
    digits. Further fields are ignored.
    """
    tok = fields("line", " ")
    project, page, views = field(tok, 0), field(tok, 1), field(tok, 2)
    good = (
        (F.size(tok) >= 3)
        & (F.length(project) > 0)
        & (F.length(page) > 0)
        & F.coalesce(is_digits(views, 1, 18), F.lit(False))
    )
    return lines.select(
        "*",
        project.alias("project"),
        page.alias("page"),
        F.when(good, views.cast("bigint")).alias("views"),
        good.alias("good"),
    )


def good_count_lines(lines: DataFrame) -> DataFrame:
    """The good lines as (file, project, page, views) plus any other input columns."""
    classified = classify_count_lines(lines)
    keep = [c for c in lines.columns if c != "line"]
    return classified.where("good").select(*keep, "project", "page", "views")


def bad_count_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not good, with their file and raw text."""
    return classify_count_lines(lines).where(~F.col("good")).select("file", "line")


def parse_count_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse count lines into typed (file, project, page, views) rows.

    Malformed lines go to a quarantine table with their file and raw text;
    the typed good lines are written as a table, which is what is returned.
    Good and quarantined lines together are exactly the input.
    """
    path = f"{out_dir or run_dir(spark, 'parse_count_lines')}/count_lines"
    classified = classify_count_lines(_lines(spark, data_dir).select("file", "line"))
    # One scan, one write: good rows go to status=good and keep only typed
    # fields; malformed ones go to status=quarantine with their raw text.
    classified.select(
        "file",
        F.when(~F.col("good"), F.col("line")).alias("line"),
        F.when(F.col("good"), F.col("project")).alias("project"),
        F.when(F.col("good"), F.col("page")).alias("page"),
        "views",
        F.when(F.col("good"), F.lit("good")).otherwise(F.lit("quarantine")).alias("status"),
    ).write.partitionBy("status").parquet(path)
    return read_parsed_count_lines(spark, path)


def read_parsed_count_lines(spark: SparkSession, path: str, status: str = "good") -> DataFrame:
    """Read back the good lines (or, with ``status='quarantine'``, the malformed ones)."""
    stored = spark.read.parquet(path).where(F.col("status") == status)
    if status == "good":
        return stored.select("file", "project", "page", "views")
    return stored.select("file", "line")


PARSE_COUNT_LINES_SQL = """
WITH s AS (SELECT file, string_split(line, ' ') AS t FROM count_lines)
SELECT file, t[1] AS project, t[2] AS page, CAST(t[3] AS BIGINT) AS views FROM s
WHERE len(t) >= 3 AND t[1] <> '' AND t[2] <> '' AND regexp_matches(t[3], '^[0-9]{1,18}$')
"""

_GOOD_LINES_SQL = """
WITH s AS (SELECT file, arrived_at, string_split(line, ' ') AS t FROM count_lines),
g AS (SELECT file, arrived_at, t[1] AS project, t[2] AS page, CAST(t[3] AS BIGINT) AS views FROM s
      WHERE len(t) >= 3 AND t[1] <> '' AND t[2] <> '' AND regexp_matches(t[3], '^[0-9]{1,18}$'))
"""


def views_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total views per project key over all hours (64-bit sums)."""
    good = good_count_lines(_lines(spark, data_dir).select("file", "line"))
    return good.groupBy("project").agg(F.sum("views").cast("bigint").alias("total_views"))


VIEWS_BY_KEY_SQL = _GOOD_LINES_SQL + """
SELECT project, CAST(sum(views) AS BIGINT) AS total_views FROM g GROUP BY project
"""


def views_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total views per project prefix (text before the first dot)."""
    good = good_count_lines(_lines(spark, data_dir).select("file", "line"))
    return good.groupBy(key_prefix("project").alias("prefix")).agg(
        F.sum("views").cast("bigint").alias("total_views")
    )


VIEWS_BY_PREFIX_SQL = _GOOD_LINES_SQL + """
SELECT split_part(project, '.', 1) AS prefix, CAST(sum(views) AS BIGINT) AS total_views
FROM g GROUP BY 1
"""


def top_pages_per_project(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of each project prefix over the whole period.

    Views are summed per (prefix, page) first. The rank filter is planned as
    a window group limit, so every task keeps only its best ``k`` pages per
    prefix before rows are shuffled by prefix: a prefix holding most pages
    does not send them all to one task.
    """
    good = good_count_lines(_lines(spark, data_dir).select("file", "line"))
    totals = good.groupBy(key_prefix("project").alias("prefix"), "page").agg(
        F.sum("views").cast("bigint").alias("total_views")
    )
    w = Window.partitionBy("prefix").orderBy(F.col("total_views").desc(), F.col("page").asc())
    return (
        totals.select("prefix", F.row_number().over(w).alias("rank"), "page", "total_views")
        .where(F.col("rank") <= k)
        .select("prefix", F.col("rank").cast("int").alias("rank"), "page", "total_views")
    )


TOP_PAGES_PER_PROJECT_SQL = _GOOD_LINES_SQL + """
SELECT * FROM (
  SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY total_views DESC, page) AS INTEGER)
         AS rank, page, total_views
  FROM (SELECT split_part(project, '.', 1) AS prefix, page, CAST(sum(views) AS BIGINT) AS total_views
        FROM g GROUP BY 1, 2))
WHERE rank <= 10
"""


def hourly_lines(lines: DataFrame) -> DataFrame:
    """The good lines with the UTC ``hour`` of their file and the ``prefix`` of their project.

    Lines of a file whose name names no real hour are left out.
    """
    good = good_count_lines(lines)
    return good.select("*", count_file_hour("file").alias("hour"), key_prefix("project").alias("prefix")).where("hour is not null")


def hourly_views_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and good lines per (UTC hour of the file, project prefix)."""
    return (
        hourly_lines(_lines(spark, data_dir).select("file", "line"))
        .groupBy("hour", "prefix")
        .agg(F.sum("views").cast("bigint").alias("total_views"), F.count(F.lit(1)).alias("n_lines"))
    )


HOURLY_VIEWS_BY_PREFIX_SQL = _GOOD_LINES_SQL + """
SELECT CAST(try_strptime(substr(file, 7, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour,
       split_part(project, '.', 1) AS prefix,
       CAST(sum(views) AS BIGINT) AS total_views, count(*) AS n_lines
FROM g
WHERE regexp_matches(file, '^views-[0-9]{8}-[0-9]{2}0000$')
  AND try_strptime(substr(file, 7, 11), '%Y%m%d-%H') IS NOT NULL
GROUP BY 1, 2
"""


def approx_distinct_pages_by_prefix(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pages per project prefix (HyperLogLog++).

    Each task keeps a fixed-size sketch per prefix, so the shuffle does not
    grow with the number of pages; relative standard error is ``rsd``.
    """
    good = good_count_lines(_lines(spark, data_dir).select("file", "line"))
    return good.groupBy(key_prefix("project").alias("prefix")).agg(
        F.approx_count_distinct("page", rsd).cast("bigint").alias("n_pages")
    )


EXACT_DISTINCT_PAGES_BY_PREFIX_SQL = _GOOD_LINES_SQL + """
SELECT split_part(project, '.', 1) AS prefix, count(DISTINCT page) AS n_pages FROM g GROUP BY 1
"""


def text_lines_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw lines as UTF-8 text files to a new folder and read them back."""
    path = f"{out_dir or run_dir(spark, 'text_lines_roundtrip')}/lines"
    write_lines(_lines(spark, data_dir).select("line"), path)
    return read_lines(spark, path)


TEXT_LINES_ROUNDTRIP_SQL = "SELECT line FROM count_lines"


VIEW_DIMENSIONS, VIEW_SUMS = ["prefix", "day", "hour_of_day"], ["total_views", "n_lines"]


def views_cube_by_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data cube of views over prefix, day and hour of day, kept in ``out_dir/cube`` and fed one batch per day of arrival.

    Late lines may add to days that earlier batches brought. A batch reads its
    own lines only (see ``add_to_cube``).
    """
    folder = f"{(out_dir or run_dir(spark, 'views_cube_by_batch')).rstrip('/')}/cube"
    lines = _lines(spark, data_dir)
    arrived = F.to_date("arrived_at")
    for day in sorted(r.day for r in lines.select(arrived.alias("day")).distinct().collect()):
        # Bounds on the column itself, unlike a condition on its date, reach the files' statistics.
        batch = lines.where((F.col("arrived_at") >= F.lit(day)) & (F.col("arrived_at") < F.date_add(F.lit(day), 1)))
        rows = hourly_lines(batch).select(
            "prefix", F.to_date("hour").alias("day"), F.hour("hour").alias("hour_of_day"),
            F.col("views").alias("total_views"), F.lit(1).cast("long").alias("n_lines"),
        )
        add_to_cube(rows, VIEW_DIMENSIONS, VIEW_SUMS, folder, str(day))
    return stored_cube(spark, VIEW_DIMENSIONS, VIEW_SUMS, folder)


VIEWS_CUBE_BY_BATCH_SQL = _GOOD_LINES_SQL + """,
h AS (SELECT split_part(project, '.', 1) AS prefix, CAST(try_strptime(substr(file, 7, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour, views FROM g
      WHERE regexp_matches(file, '^views-[0-9]{8}-[0-9]{2}0000$') AND try_strptime(substr(file, 7, 11), '%Y%m%d-%H') IS NOT NULL),
d AS (SELECT prefix, CAST(hour AS DATE) AS day, CAST(hour(hour) AS INTEGER) AS hour_of_day, views FROM h)
SELECT prefix, day, hour_of_day, CAST(grouping(prefix, day, hour_of_day) AS INTEGER) AS grouping_id,
  CAST(sum(views) AS BIGINT) AS total_views, count(*) AS n_lines
FROM d GROUP BY CUBE (prefix, day, hour_of_day) HAVING count(*) > 0
"""


def rolling_distinct_pages(spark: SparkSession, data_dir: str, hours: int = 24, out_dir: str | None = None) -> DataFrame:
    """Distinct pages per prefix in every span of ``hours`` hours, estimated from one stored sketch per hour.

    The sketches stay in ``out_dir/hourly_pages``; ``distinct_in_span`` answers any
    other span from them without the lines.
    """
    folder = f"{(out_dir or run_dir(spark, 'rolling_distinct_pages')).rstrip('/')}/hourly_pages"
    hourly = hourly_lines(_lines(spark, data_dir).select("file", "line"))
    sketches = stored_sketches(hourly, "hour", "prefix", "page", folder)
    return rolling_distinct(sketches, hours).select(F.col("hour"), F.col("key").alias("prefix"), F.col("n").alias("n_pages"))


EXACT_ROLLING_DISTINCT_PAGES_SQL = _GOOD_LINES_SQL + """,
h AS (SELECT DISTINCT split_part(project, '.', 1) AS prefix, page, CAST(try_strptime(substr(file, 7, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour FROM g
      WHERE regexp_matches(file, '^views-[0-9]{8}-[0-9]{2}0000$') AND try_strptime(substr(file, 7, 11), '%Y%m%d-%H') IS NOT NULL),
spans AS (SELECT prefix, page, hour + k * INTERVAL 1 HOUR AS hour FROM h, range(24) r(k))
SELECT hour, prefix, count(DISTINCT page) AS n_pages FROM spans WHERE hour <= (SELECT max(hour) FROM h) GROUP BY 1, 2
"""


def daily_page_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One lasting record per page and day, with its total and its views by hour.

    Written to ``out_dir/archive`` with a folder for each day, so that a day can be
    read or replaced alone. Late lines count for the day of their file.
    """
    hourly = (
        hourly_lines(_lines(spark, data_dir).select("file", "line"))
        .groupBy(F.to_date("hour").alias("day"), "project", "page", F.hour("hour").alias("hour_of_day")).agg(F.sum("views").alias("views"))
    )
    pages = hourly.groupBy("day", "project", "page").agg(
        F.sum("views").alias("total_views"), F.sort_array(F.collect_list(F.struct("hour_of_day", "views"))).alias("hourly_views")
    )
    path = f"{(out_dir or run_dir(spark, 'daily_page_archive')).rstrip('/')}/archive"
    pages.repartition("day", F.pmod(F.xxhash64("page"), F.lit(8))).write.partitionBy("day").parquet(path)
    return spark.read.schema(pages.schema).parquet(path).select(pages.columns)


DAILY_PAGE_ARCHIVE_SQL = _GOOD_LINES_SQL + """,
h AS (SELECT project, page, CAST(try_strptime(substr(file, 7, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour, sum(views) AS views FROM g
      WHERE regexp_matches(file, '^views-[0-9]{8}-[0-9]{2}0000$') AND try_strptime(substr(file, 7, 11), '%Y%m%d-%H') IS NOT NULL GROUP BY ALL)
SELECT CAST(hour AS DATE) AS day, project, page, CAST(sum(views) AS BIGINT) AS total_views,
  list({'hour_of_day': CAST(hour(hour) AS INTEGER), 'views': CAST(views AS BIGINT)} ORDER BY hour) AS hourly_views
FROM h GROUP BY 1, 2, 3
"""
