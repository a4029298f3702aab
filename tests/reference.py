"""Compare Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "title", "kind_type", "info_type", "movie_info", "cast_info", "count_lines", "readers",
    "books", "ratings", "landing_lines", "applicants", "play_days",
    "name", "person_info", "movie_companies", "company_name",
)


class ReferenceDB:
    """DuckDB connections with one view per table of a data folder."""

    def __init__(self):
        self._cons: dict[str, duckdb.DuckDBPyConnection] = {}

    def con(self, data_dir: str) -> duckdb.DuckDBPyConnection:
        if data_dir not in self._cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for name in TABLE_NAMES:
                path = os.path.join(data_dir, f"{name}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            self._cons[data_dir] = con
        return self._cons[data_dir]

    def rows(self, data_dir: str, sql: str) -> list[tuple]:
        return self.con(data_dir).execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x) for x in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in tuple(r)) for r in rows]
    return sorted(out, key=lambda r: repr(_sort_key(r)))


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, ref_rows, rel=1e-9):
    got, want = normalize(spark_rows), normalize(ref_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(same_value(x, y, rel) for x, y in zip(g, w)), (g, w)
