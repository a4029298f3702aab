"""Typed facts from the free-text attributes of titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.parsing import strict_int, strict_long
from spindle.session import run_dir
from spindle.sources.tables import read_table


def runtime_minutes(value: Column) -> Column:
    """Minutes from ``93`` or ``USA:93``; null for anything else."""
    return strict_int(F.substring_index(value, ":", -1))


def budget(value: Column) -> Column:
    """Currency and amount from ``$1,250,000`` or ``EUR 50,000``; null for anything else."""
    pattern = r"\A(?:(\$)|([A-Z]{3}) )([0-9,]+)\z"
    amount = strict_long(F.regexp_replace(F.regexp_extract(value, pattern, 3), ",", ""))
    currency = F.concat(F.regexp_extract(value, pattern, 1), F.regexp_extract(value, pattern, 2))
    return F.when(amount.isNotNull(), F.struct(currency.alias("currency"), amount.alias("amount")))


def certificate(value: Column) -> Column:
    """Country and certificate from ``UK:15``; null if either is missing."""
    country = F.substring_index(value, ":", 1)
    rest = value.substr(F.length(country) + 2, F.length(value))
    return F.when((country != "") & (rest != ""), F.struct(country.alias("country"), rest.alias("certificate")))


def _text(value: Column) -> Column:
    return F.when(value != "", value)


#: Each fact's attribute and how its values are read.
FACTS = {
    "countries": ("countries", _text), "languages": ("languages", _text), "runtimes": ("runtimes", runtime_minutes),
    "budgets": ("budget", budget), "certificates": ("certificates", certificate),
}


def title_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Countries, languages, running times, budgets and certificates of every title, as sorted lists.

    Values that don't have the form of their attribute are written to
    ``out_dir/unread_values`` with the title's id.
    """
    names = read_table(spark, data_dir, "info_type").select(F.col("id").alias("info_type_id"), F.col("info").alias("attribute"))
    titles = read_table(spark, data_dir, "title").select("id").distinct()
    values = (
        read_table(spark, data_dir, "movie_info").select(F.col("movie_id").alias("id"), "info_type_id", F.col("info").alias("value"))
        .join(names.where(F.col("attribute").isin([attribute for attribute, _ in FACTS.values()])), "info_type_id")
    )
    trimmed = F.trim("value")
    read = {name: F.when(F.col("attribute") == attribute, parse(trimmed)) for name, (attribute, parse) in FACTS.items()}
    unread = values.where(F.greatest(*(column.isNotNull() for column in read.values())) == F.lit(False))
    folder = (out_dir or run_dir(spark, "title_facts")).rstrip("/")
    unread.join(titles, "id", "left_semi").select("id", "attribute", "value").write.parquet(f"{folder}/unread_values")
    lists = values.groupBy("id").agg(*(F.sort_array(F.collect_set(column)).alias(name) for name, column in read.items()))
    found = titles.join(lists, "id", "left")
    return found.select("id", *(F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name) for name in FACTS))


TITLE_FACTS_SQL = r"""
WITH v AS (SELECT m.movie_id AS id, t.info AS a, trim(m.info, ' ') AS v FROM movie_info m JOIN info_type t ON m.info_type_id = t.id),
f AS (SELECT id, a, v, split_part(v, ':', -1) AS minutes, regexp_extract(v, '^(\$|[A-Z]{3} )([0-9,]+)$', 1) AS currency,
        replace(regexp_extract(v, '^(\$|[A-Z]{3} )([0-9,]+)$', 2), ',', '') AS amount, split_part(v, ':', 1) AS country,
        substr(v, strpos(v, ':') + 1) AS certificate FROM v),
l AS (SELECT id,
  list_sort(list(DISTINCT v) FILTER (a = 'countries' AND v <> '')) AS countries,
  list_sort(list(DISTINCT v) FILTER (a = 'languages' AND v <> '')) AS languages,
  list_sort(list(DISTINCT TRY_CAST(minutes AS INTEGER)) FILTER (a = 'runtimes' AND regexp_matches(minutes, '^[0-9]{1,9}$'))) AS runtimes,
  list_sort(list(DISTINCT {'currency': trim(currency), 'amount': TRY_CAST(amount AS BIGINT)})
            FILTER (a = 'budget' AND regexp_matches(amount, '^[0-9]{1,18}$'))) AS budgets,
  list_sort(list(DISTINCT {'country': country, 'certificate': certificate})
            FILTER (a = 'certificates' AND contains(v, ':') AND country <> '' AND certificate <> '')) AS certificates
  FROM f GROUP BY id)
SELECT t.id, coalesce(countries, []), coalesce(languages, []), coalesce(runtimes, []), coalesce(budgets, []), coalesce(certificates, [])
FROM (SELECT DISTINCT id FROM title) t LEFT JOIN l ON l.id = t.id
"""
