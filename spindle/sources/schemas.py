"""Declared schemas of the input tables.

Schemas are declared up front and never inferred: ids and id references are
64-bit, other integers 32-bit, text is string. Reading with a declared schema
also lets the Parquet reader prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_SIMPLE_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "long": LongType(),
    "double": DoubleType(), "timestamp": TimestampType(), "boolean": BooleanType(),
}


def simple_schema(ddl: str) -> StructType:
    """Schema from ``"name type, ..."`` with flat types; needs no Spark session."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[dtype.lower()], True))
    return StructType(fields)


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()

TITLE = _schema(
    ("id", L), ("title", S), ("imdb_index", S), ("kind_id", L), ("production_year", I),
    ("imdb_id", L), ("phonetic_code", S), ("episode_id", S), ("season_nr", I),
    ("episode_nr", I), ("series_years", S), ("md5sum", S),
)
KIND_TYPE = _schema(("id", L), ("kind", S))
INFO_TYPE = _schema(("id", L), ("info", S))
MOVIE_INFO = _schema(("id", L), ("movie_id", L), ("info_type_id", L), ("info", S), ("note", S))
CAST_INFO = _schema(
    ("id", L), ("person_id", L), ("movie_id", L), ("person_role_id", L), ("note", S),
    ("nr_order", I), ("role_id", I),
)
NAME = _schema(
    ("id", L), ("name", S), ("imdb_index", S), ("imdb_id", L), ("gender", S), ("name_pcode_cf", S),
    ("name_pcode_nf", S), ("surname_pcode", S), ("md5sum", S),
)
PERSON_INFO = _schema(("id", L), ("person_id", L), ("info_type_id", L), ("info", S), ("note", S))
COMPANY_NAME = _schema(
    ("id", L), ("name", S), ("country_code", S), ("imdb_id", L), ("name_pcode_nf", S), ("name_pcode_sf", S), ("md5sum", S),
)
MOVIE_COMPANIES = _schema(("id", L), ("movie_id", L), ("company_id", L), ("company_type_id", L), ("note", S))
COUNT_LINES = _schema(("file", S), ("line", S), ("arrived_at", TS))
READERS = _schema(("userid", L), ("country", S), ("age", S))
BOOKS = _schema(("bookid", L), ("titlewords", I), ("authorwords", I), ("year", I), ("publisher", L))
RATINGS = _schema(("userid", L), ("bookid", L), ("rating", I))
LANDING_LINES = _schema(("source", S), ("line", S), ("arrived_at", TS))
APPLICANTS = _schema(
    ("applicant_id", L), ("age", S), ("income", S), ("student", S), ("credit_rating", S), ("label", S),
)
PLAY_DAYS = _schema(
    ("day_id", L), ("outlook", S), ("temp", S), ("humidity", S), ("windy", S), ("hours", D),
)

TABLES: dict[str, StructType] = {
    "title": TITLE,
    "kind_type": KIND_TYPE,
    "info_type": INFO_TYPE,
    "movie_info": MOVIE_INFO,
    "cast_info": CAST_INFO,
    "name": NAME,
    "person_info": PERSON_INFO,
    "movie_companies": MOVIE_COMPANIES,
    "company_name": COMPANY_NAME,
    "count_lines": COUNT_LINES,
    "readers": READERS,
    "books": BOOKS,
    "ratings": RATINGS,
    "landing_lines": LANDING_LINES,
    "applicants": APPLICANTS,
    "play_days": PLAY_DAYS,
}

MOVIE_CATALOG = ("title", "kind_type", "info_type", "movie_info", "cast_info")
PEOPLE_AND_COMPANIES = ("name", "person_info", "movie_companies", "company_name")
BOOK_TABLES = ("readers", "books", "ratings")
