"""Jobs over raw delimited feeds (``landing_lines``).

Three feeds share the table, told apart by ``source``: ``mixed`` (rating
and film lines, with stray headers), ``stations`` (temperature records) and
``roster`` (people tagged as students or teachers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.parsing import field, fields, is_digits
from spindle.operators.records import MIXED_FEED_KINDS, route_by_arity
from spindle.session import run_dir
from spindle.sources.tables import read_table

MIXED, STATIONS, ROSTER = "mixed", "stations", "roster"
# Column names of the mixed feed's two header lines.
MIXED_HEADER_NAMES = ("userid", "movieid")
# Roster tags and the kind each one stands for; other tags are dropped.
ROSTER_KINDS = {"etu": "student", "ens": "teacher"}


def _feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines").where(F.col("source") == source)


def feed_lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-feed lines that contain no column name (case-sensitive substring test)."""
    lines = _feed(spark, data_dir, MIXED)
    for name in MIXED_HEADER_NAMES:
        lines = lines.where(~F.col("line").contains(name))
    return lines.select("line")


FEED_LINES_WITHOUT_HEADERS_SQL = """
SELECT line FROM landing_lines
WHERE source = 'mixed' AND strpos(line, 'userid') = 0 AND strpos(line, 'movieid') = 0
"""


def route_mixed_feed(lines: DataFrame) -> dict[str, DataFrame]:
    """Ratings, films and quarantine of mixed-feed lines (see ``route_by_arity``)."""
    return route_by_arity(lines, "line", ",", MIXED_FEED_KINDS)


def split_feed_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rating records of the mixed feed.

    Film records and quarantined lines are written to their own tables in a
    new folder; the ratings are returned.
    """
    base = out_dir or run_dir(spark, "split_feed")
    routed = route_mixed_feed(_feed(spark, data_dir, MIXED).select("line"))
    routed["films"].write.parquet(f"{base}/films")
    routed["quarantine"].write.parquet(f"{base}/quarantine")
    return routed["ratings"]


def split_feed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records (movieid, title, genre) from the three-field lines of the mixed feed."""
    return route_mixed_feed(_feed(spark, data_dir, MIXED).select("line"))["films"]


_MIXED_SPLIT_SQL = """
WITH s AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS t
           FROM landing_lines WHERE source = 'mixed')
"""

SPLIT_FEED_RATINGS_SQL = _MIXED_SPLIT_SQL + """
SELECT CAST(t[1] AS INTEGER) AS userid, t[2] AS movieid, CAST(t[3] AS INTEGER) AS rating,
       CAST(t[4] AS INTEGER) AS ts
FROM s WHERE len(t) = 4 AND regexp_matches(t[1], '^[0-9]{1,9}$')
  AND regexp_matches(t[3], '^[0-9]{1,9}$') AND regexp_matches(t[4], '^[0-9]{8}$')
"""

SPLIT_FEED_FILMS_SQL = _MIXED_SPLIT_SQL + """
SELECT CAST(t[1] AS BIGINT) AS movieid, t[2] AS title, t[3] AS genre
FROM s WHERE len(t) = 3 AND regexp_matches(t[1], '^[0-9]{1,18}$')
"""


def station_records(lines: DataFrame) -> DataFrame:
    """Valid station records: exactly five fields and a whole-degree temperature.

    Returns the raw year text (``year_text``) and the temperature as an integer.
    """
    tok = fields("line", ",")
    temp = field(tok, 3)
    valid = (F.size(tok) == 5) & F.coalesce(temp.rlike(r"\A-?[0-9]{1,3}\z"), F.lit(False))
    return lines.where(valid).select(field(tok, 1).alias("year_text"), temp.cast("int").alias("temperature"))


def station_year_temperature(spark: SparkSession, data_dir: str, year: str = "2009") -> DataFrame:
    """Record count, maximum and mean temperature of one year (one row, even if empty)."""
    records = station_records(_feed(spark, data_dir, STATIONS).select("line"))
    return records.where(F.col("year_text") == year).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").cast("double").alias("mean_temp"),
    )


_STATIONS_SQL = """
WITH s AS (SELECT string_split(line, ',') AS t FROM landing_lines WHERE source = 'stations'),
r AS (SELECT t[2] AS year_text, CAST(t[4] AS INTEGER) AS temperature FROM s
      WHERE len(t) = 5 AND regexp_matches(t[4], '^-?[0-9]{1,3}$'))
"""

STATION_YEAR_TEMPERATURE_SQL = _STATIONS_SQL + """
SELECT count(*) AS n_records, max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM r WHERE year_text = '2009'
"""


def temperature_moments_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per four-digit year: record count, maximum, 64-bit sum of squares and mean."""
    records = station_records(_feed(spark, data_dir, STATIONS).select("line"))
    t = F.col("temperature").cast("bigint")
    return (
        records.where(is_digits("year_text", 4, 4))
        .groupBy(F.col("year_text").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.max("temperature").alias("max_temp"),
            F.sum(t * t).cast("bigint").alias("sum_squares"),
            F.avg("temperature").cast("double").alias("mean_temp"),
        )
    )


TEMPERATURE_MOMENTS_PER_YEAR_SQL = _STATIONS_SQL + """
SELECT CAST(year_text AS INTEGER) AS year, count(*) AS n_records, max(temperature) AS max_temp,
       CAST(sum(CAST(temperature AS BIGINT) * temperature) AS BIGINT) AS sum_squares,
       avg(temperature) AS mean_temp
FROM r WHERE regexp_matches(year_text, '^[0-9]{4}$') GROUP BY 1
"""


def roster_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster lines labelled student or teacher by their exact tag; other tags dropped.

    ``years`` is the enrolment year of a student and the seniority of a
    teacher, kept as the same integer column.
    """
    tok = fields("line", ",")
    tag = field(tok, 1)
    kind = None
    for code, label in ROSTER_KINDS.items():
        kind = F.when(tag == code, label) if kind is None else kind.when(tag == code, label)
    lines = _feed(spark, data_dir, ROSTER).select("line")
    valid = (F.size(tok) == 3) & F.coalesce(is_digits(field(tok, 2), 1, 9), F.lit(False)) & kind.isNotNull()
    return lines.where(valid).select(
        field(tok, 0).alias("name"), kind.alias("kind"), field(tok, 2).cast("int").alias("years")
    )


ROSTER_BY_TAG_SQL = """
WITH s AS (SELECT string_split(line, ',') AS t FROM landing_lines WHERE source = 'roster')
SELECT t[1] AS name, CASE t[2] WHEN 'etu' THEN 'student' ELSE 'teacher' END AS kind,
       CAST(t[3] AS INTEGER) AS years
FROM s WHERE len(t) = 3 AND t[2] IN ('etu', 'ens') AND regexp_matches(t[3], '^[0-9]{1,9}$')
"""
