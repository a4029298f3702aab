"""Replace personal numbers and dates by pseudonyms of the same format, with SQL functions only.

Found are e-mail addresses, IPv4 addresses, payment card numbers with a right
check digit, phone numbers, social security numbers and full dates that exist.
Each is permuted by a keyed Feistel network within its own format: the value is
cut in two, and each half is shifted in turn by an amount that a keyed hash of
the other half gives. Different values so keep different pseudonyms, and equal
values get equal ones in every document, also when they are spaced
differently. A card number stays valid, a date stays a date of about the same
century, and an address stays an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Possessive: such a group is matched in a loop, however long the domain; others are matched by recursion.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
DATE = r"(?<![\w-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w-])"
CARD = r"(?<![\w-])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?![\w-])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = (
    r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4})(?!\w)"
)
ANY = "|".join([EMAIL, ADDRESS, DATE, SOCIAL, CARD, PHONE])
#: Dates move within blocks of 250 x 146 days (99.9 years), counted from 1900.
_DAYS = (250, 146)


def _chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def _number(key: str, number: Column, half: Column) -> Column:
    """A whole number of 48 bits from the key, the round and one half."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permuted_pair(key: str, left: Column, right: Column, sizes: tuple[int, int]) -> Column:
    """Permute pairs of numbers below ``sizes``; a struct with left and right."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")),
        lambda pair, n: F.when(
            n % 2 == 1, F.struct(((pair["left"] + _number(key, n, pair["right"])) % sizes[0]).alias("left"), pair["right"].alias("right"))
        ).otherwise(F.struct(pair["left"].alias("left"), ((pair["right"] + _number(key, n, pair["left"])) % sizes[1]).alias("right"))),
    )


def _shifted(key: str, number: Column, half: Column, other: Column) -> Column:
    """Shift each letter and digit of a half within its kind, by the keyed hash of the other half."""

    def one(char: Column, place: Column, digest: Column) -> Column:
        amount = _number(key, place, digest)
        code = F.ascii(char)
        turned = lambda first, size: F.chr((code - first + amount) % size + first)
        return (
            F.when(char.rlike("^[0-9]$"), turned(48, 10)).when(char.rlike("^[a-z]$"), turned(97, 26))
            .when(char.rlike("^[A-Z]$"), turned(65, 26)).otherwise(char)
        )

    # As the element of an array, the other half's hash is worked out once and not for every character.
    digests = F.array(F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), other), 256))
    return F.transform(digests, lambda digest: F.array_join(F.transform(_chars(half), lambda c, n: one(c, n, digest)), ""))[0]


def permuted_text(key: str, value: Column) -> Column:
    """Permute the letters and digits of a string; each place keeps its kind."""
    middle = F.floor(F.length(value) / 2).cast("int")
    pair = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.substr(value, F.lit(1), middle).alias("left"), F.substr(value, middle + 1).alias("right")),
        lambda pair, n: F.when(
            n % 2 == 1, F.struct(_shifted(key, n, pair["left"], pair["right"]).alias("left"), pair["right"].alias("right"))
        ).otherwise(F.struct(pair["left"].alias("left"), _shifted(key, n, pair["right"], pair["left"]).alias("right"))),
    )
    return F.concat(pair["left"], pair["right"])


def _check_digit(body: Column) -> Column:
    """The digit that makes a card number valid: every second digit counts twice, from the right."""
    doubled = lambda d, n: F.when(n % 2 == 0, (d * 2) % 10 + F.floor(d * 2 / 10)).otherwise(d)
    digits = F.transform(_chars(F.reverse(body)), lambda c, n: doubled(c.cast("int"), n).cast("int"))
    return ((10 - F.aggregate(digits, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _refilled(shape: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones."""
    before = lambda n: F.length(F.regexp_replace(F.substr(shape, F.lit(1), n + 1), r"\D", ""))
    return F.array_join(
        F.transform(_chars(shape), lambda c, n: F.when(c.rlike("^[0-9]$"), F.substr(digits, before(n), F.lit(1))).otherwise(c)), ""
    )


def _moved(key: str, day: Column) -> Column:
    """The pseudonym of a day, both counted from 1900."""
    place = F.pmod(day, F.lit(_DAYS[0] * _DAYS[1]))
    pair = permuted_pair(key, F.floor(place / _DAYS[1]), place % _DAYS[1], _DAYS)
    return (day - place + pair["left"] * _DAYS[1] + pair["right"]).cast("int")


def _date(key: str, value: Column) -> Column:
    """The pseudonym of a date, null if the date does not exist.

    A date with slashes is read day first if it can be. One that can't moves
    on until it lands on a day that can't either: then no two dates get one pseudonym.
    """
    start, result = F.lit("1900-01-01").cast("date"), F.lit(None).cast("string")
    for shape, pattern in ((r"^\d{2}/", "MM/dd/yyyy"), (r"^\d{2}/", "dd/MM/yyyy"), (r"^\d{2}\.", "dd.MM.yyyy"), (r"^\d{4}-", "yyyy-MM-dd")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), start)
        if pattern.startswith("MM"):
            # Three of five days are after the 12th, so 60 moves always do.
            moved = F.aggregate(
                F.sequence(F.lit(1), F.lit(60)), _moved(key, day),
                lambda now, _: F.when(F.dayofmonth(F.date_add(start, now)) > 12, now).otherwise(_moved(key, now)),
            )
        else:
            moved = _moved(key, day)
        result = F.when(value.rlike(shape) & day.isNotNull(), F.date_format(F.date_add(start, moved), pattern)).otherwise(result)
    return result


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of a value that one of the patterns found; the value itself if it is not valid."""
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    card = F.concat(F.substr(body, F.lit(1), F.lit(1)), permuted_text(key, F.substr(body, F.lit(2))))
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    pair = permuted_pair(key, octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536))
    last = F.greatest(F.length(digits) - 10, F.lit(0))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), F.concat(permuted_text(key, F.lower(F.substring_index(value, "@", 1))), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole(ADDRESS), F.concat_ws(".", F.floor(pair["left"] / 256), pair["left"] % 256, F.floor(pair["right"] / 256), pair["right"] % 256))
        .when(whole(DATE), F.coalesce(_date(key, value), value))
        .when(whole(SOCIAL), _refilled(value, permuted_text(key, digits)))
        .when(whole(CARD), F.when(_check_digit(body) == F.right(digits, F.lit(1)), _refilled(value, F.concat(card, _check_digit(card)))).otherwise(value))
        .otherwise(_refilled(value, F.concat(F.substr(digits, F.lit(1), last), permuted_text(key, F.substr(digits, last + 1)))))
    )


def pseudonymised(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the personal numbers and dates in every text.

    Returns doc_id, text, pseudonyms (those put in, in order) and n_replaced, a
    row for each row of ``docs``. ``key`` is secret: who has it can link
    values to pseudonyms. Of an e-mail address the part before the @ is
    replaced, of a phone number the last ten digits. Numbers with a wrong
    check digit and dates that do not exist stay. Null texts stay null with
    no pseudonyms; texts without such values stay as they are. Other columns
    are not read.
    """
    found = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).withColumn(
        "found", F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    )
    some = F.size("found") > 0
    put_in = found.withColumn("put_in", F.when(some, F.transform("found", lambda v: pseudonym(key, v))))
    gaps = F.split("text", ANY, -1)
    joined = F.array_join(F.zip_with(gaps, "put_in", lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    changed = F.filter(F.zip_with("found", "put_in", lambda old, new: F.when(old != new, new)), lambda v: v.isNotNull())
    empty = F.array().cast("array<string>")
    return put_in.select(
        "doc_id", F.when(some, joined).otherwise(F.col("text")).alias("text"), F.when(some, changed).otherwise(empty).alias("pseudonyms")
    ).withColumn("n_replaced", F.size("pseudonyms"))
