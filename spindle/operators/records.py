"""Routing lines of a mixed delimited feed into typed record tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.functions.parsing import field, fields, is_digits, strip_trailing


@dataclass(frozen=True)
class RecordKind:
    """One kind of record: its field count, a validity test and typed columns.

    ``valid`` and ``columns`` receive the array of fields.
    """

    name: str
    arity: int
    valid: Callable[[Column], Column]
    columns: Callable[[Column], list[Column]]


def route_by_arity(lines: DataFrame, line_col: str, sep: str, kinds: list[RecordKind],
                   strip_trailing_sep: bool = True) -> dict[str, DataFrame]:
    """Split ``lines`` into one typed frame per kind plus a ``quarantine`` frame.

    Trailing separators are stripped before counting fields (so ``1,a,b,``
    has three fields); quotes have no special meaning. A line belongs to the
    first kind whose field count matches and whose test passes; all other
    lines go to the quarantine with their raw text. Every frame is a filter
    of the same projection, so all of them are pipelined with the scan.
    """
    text = strip_trailing(line_col, sep) if strip_trailing_sep else F.col(line_col)
    tok = fields(text, sep)
    n = F.size(tok)
    matched = [(k, (n == k.arity) & F.coalesce(k.valid(tok), F.lit(False))) for k in kinds]
    out: dict[str, DataFrame] = {}
    claimed: Column | None = None
    for kind, test in matched:
        this = test if claimed is None else (test & ~claimed)
        out[kind.name] = lines.where(this).select(*kind.columns(tok))
        claimed = test if claimed is None else (claimed | test)
    out["quarantine"] = lines.where(~claimed) if claimed is not None else lines
    return out


# The mixed feed: ratings "userid,movieid,rating,yyyyMMdd" and films "movieid,title,genre".
RATING = RecordKind(
    name="ratings",
    arity=4,
    valid=lambda t: is_digits(field(t, 0), 1, 9) & is_digits(field(t, 2), 1, 9) & is_digits(field(t, 3), 8, 8),
    columns=lambda t: [
        field(t, 0).cast("int").alias("userid"),
        field(t, 1).alias("movieid"),
        field(t, 2).cast("int").alias("rating"),
        field(t, 3).cast("int").alias("ts"),
    ],
)
FILM = RecordKind(
    name="films",
    arity=3,
    valid=lambda t: is_digits(field(t, 0), 1, 18),
    columns=lambda t: [
        field(t, 0).cast("bigint").alias("movieid"),
        field(t, 1).alias("title"),
        field(t, 2).alias("genre"),
    ],
)
MIXED_FEED_KINDS = [RATING, FILM]
