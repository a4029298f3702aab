"""Jobs about the persons of the movie catalogue: profiles, and names that may be misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.dates import full_date
from spindle.operators.spelling import one_slip_apart
from spindle.sources.tables import read_table


def spelling(name: Column | str) -> Column:
    """A name in lower case, without outer spaces and with single spaces inside."""
    name = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def similar_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of names that are one typing slip apart, with the number of persons that have each.

    They may be one person who is in the catalogue twice.
    """
    counts = read_table(spark, data_dir, "name").groupBy(spelling("name").alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    pairs = one_slip_apart(counts, "spelling")
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("spelling").alias(side), F.col("n").alias(f"n_{side}")), side)
    return pairs.select(
        F.col("a").alias("spelling_a"), F.col("b").alias("spelling_b"), F.col("n_a").alias("n_persons_a"), F.col("n_b").alias("n_persons_b")
    )


def height_in_cm(text: Column) -> Column:
    """Centimetres from ``178 cm``, ``178.5 cm``, ``5'``, ``5' 10"`` or ``5' 10 1/2"``; null for anything else."""
    text = F.trim(text)
    metric, feet = r"\A([0-9]+(?:\.[0-9]+)?) cm\z", r"\A([0-9]+)'(?: ([0-9]+)(?: (1/4|1/2|3/4))?\")?\z"
    whole_feet, whole_inches, part = (F.regexp_extract(text, feet, i) for i in range(1, 4))
    quarters = F.when(part == "1/4", 0.25).when(part == "1/2", 0.5).when(part == "3/4", 0.75).otherwise(0.0)
    inches = 12 * whole_feet.try_cast("double") + F.coalesce(whole_inches.try_cast("double"), F.lit(0.0)) + quarters
    return F.when(text.rlike(metric), F.regexp_extract(text, metric, 1).try_cast("double")).when(text.rlike(feet), 2.54 * inches)


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth date, height, and number and years of titles of every person.

    Of several values the earliest date and the largest height count; texts that
    are neither are passed over.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    kinds = table("info_type").where(F.col("info").isin("birth date", "height")).select(F.col("id").alias("info_type_id"), F.col("info").alias("kind"))
    facts = (
        table("person_info").select("person_id", "info_type_id", "info").join(kinds, "info_type_id").groupBy("person_id")
        .agg(
            F.min(F.when(F.col("kind") == "birth date", full_date("info"))).alias("birth_date"),
            F.max(F.when(F.col("kind") == "height", height_in_cm(F.col("info")))).alias("height_cm"),
        )
    )
    titles = table("title").select(F.col("id").alias("movie_id"), "production_year")
    careers = (
        table("cast_info").select("person_id", "movie_id").distinct().join(titles, "movie_id").groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("n_titles"), F.min("production_year").alias("first_year"), F.max("production_year").alias("last_year"))
    )
    return (
        table("name").select(F.col("id").alias("person_id"), "name").join(facts, "person_id", "left").join(careers, "person_id", "left")
        .select("person_id", "name", "birth_date", "height_cm", F.coalesce("n_titles", F.lit(0)).alias("n_titles"), "first_year", "last_year")
    )


PERSON_PROFILES_SQL = r"""
WITH p AS (SELECT person_id, t.info AS kind, trim(p.info) AS v, regexp_split_to_array(trim(p.info), ' +') AS w
           FROM person_info p JOIN info_type t ON p.info_type_id = t.id),
h AS (SELECT person_id, regexp_extract(v, '^([0-9]+(\.[0-9]+)?) cm$', 1) AS cm,
        regexp_extract(v, '^([0-9]+)''( ([0-9]+)( (1/4|1/2|3/4))?")?$', ['f', 'r', 'i', 's', 'q']) AS g FROM p WHERE kind = 'height'),
heights AS (SELECT person_id, max(CASE WHEN cm <> '' THEN TRY_CAST(cm AS DOUBLE) WHEN g.f <> '' THEN 2.54 * (12 * TRY_CAST(g.f AS DOUBLE)
        + coalesce(TRY_CAST(g.i AS DOUBLE), 0) + CASE g.q WHEN '1/4' THEN 0.25 WHEN '1/2' THEN 0.5 WHEN '3/4' THEN 0.75 ELSE 0 END) END) AS cm
        FROM h GROUP BY 1),
births AS (SELECT person_id, min(CAST(try_strptime(lpad(w[1], 2, '0') || ' ' || w[2] || ' ' || w[3], '%d %B %Y') AS DATE)) AS born FROM p
        WHERE kind = 'birth date' AND len(w) = 3 AND regexp_matches(w[1], '^[0-9]+$') AND regexp_matches(w[3], '^[0-9]{4}$') GROUP BY 1),
careers AS (SELECT person_id, count(DISTINCT t.id) AS n, min(production_year) AS a, max(production_year) AS b
        FROM cast_info c JOIN title t ON c.movie_id = t.id GROUP BY 1)
SELECT n.id, n.name, born, cm, coalesce(c.n, 0), a, b
FROM name n LEFT JOIN births b ON b.person_id = n.id LEFT JOIN heights h ON h.person_id = n.id LEFT JOIN careers c ON c.person_id = n.id
"""
