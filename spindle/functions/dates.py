"""Dates and hours written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindle.functions.parsing import col_of

# Full English month names, January to December; compared without regard to case.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def month_number(c: Column | str) -> Column:
    """1 to 12 for a full English month name in any case, else null."""
    c = F.lower(col_of(c))
    expr = None
    for number, name in enumerate(MONTH_NAMES, start=1):
        expr = (F.when(c == name, F.lit(number)) if expr is None
                else expr.when(c == name, F.lit(number)))
    return expr.cast("int")


def valid_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of (year, month, day), null unless it is a real date."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = year.isNotNull() & month.isNotNull() & day.isNotNull() & year.between(1, 9999)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def full_date(text: Column | str) -> Column:
    """The date of ``5 March 1970``: a day in digits, a full month name and a year of four digits.

    Null for anything else, and for dates that don't exist. Outer spaces and
    runs of spaces make no difference.
    """
    tokens = F.split(F.trim(col_of(text)), " +", -1)
    day, month, year = (F.get(tokens, i) for i in range(3))
    fits = (F.size(tokens) == 3) & day.rlike(r"\A[0-9]{1,9}\z") & year.rlike(r"\A[0-9]{4}\z")
    return F.when(fits, valid_date(year.try_cast("int"), month_number(month), day.try_cast("int")))


def split_release_value(value: Column | str) -> dict[str, Column]:
    """Split ``Country:[day] [Month] year`` into its parts.

    The country is the text before the first ``:`` (the whole value when
    there is none). The second segment is trimmed and split on runs of
    spaces, and the tokens are read from the right: the last is the year if
    all digits, the one before a full month name, the one before that the
    day if all digits. Later segments are ignored.
    """
    value = col_of(value)
    country = F.substring_index(value, ":", 1)
    segments = F.split(value, ":", -1)
    tokens = F.split(F.trim(F.coalesce(F.get(segments, 1), F.lit(""))), " +", -1)
    last = F.try_element_at(tokens, F.lit(-1))
    second_last = F.try_element_at(tokens, F.lit(-2))
    third_last = F.try_element_at(tokens, F.lit(-3))
    year = F.when(last.rlike(r"\A[0-9]{1,9}\z"), last.cast("int"))
    day = F.when(third_last.rlike(r"\A[0-9]{1,9}\z"), third_last.cast("int"))
    month = month_number(second_last)
    return {
        "country": country,
        "day": day,
        "month": month,
        "year": year,
        "release_date": valid_date(year, month, day),
    }


def count_file_hour(file: Column | str) -> Column:
    """The UTC hour named by a count file ``views-YYYYMMDD-HH0000``.

    Null when the name does not follow the pattern or names no real hour
    (31 February, hour 24, year 0). The text is parsed with an explicit
    ``+0000`` offset, so the instant does not depend on the session time
    zone, and strict parsing rejects impossible dates.
    """
    file = col_of(file)
    ok = file.rlike(r"\Aviews-[0-9]{8}-[0-9]{2}0000\z") & (F.substring(file, 7, 4) != "0000")
    stamp = F.try_to_timestamp(F.concat(F.substring(file, 7, 11), F.lit(" +0000")), F.lit("yyyyMMdd-HH Z"))
    return F.when(ok, stamp)
