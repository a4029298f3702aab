"""Writing tables as delimited or plain text and reading them back.

Writers quote what needs quoting and keep an empty string distinct from
null (null is an empty field, the empty string a quoted empty field).
Readers bind columns to a declared schema, either by header or by position,
and either strictly (a bad row fails the job) or permissively (a field that
does not fit becomes null). Multi-line parsing is on, so quoted values may
hold line breaks; each file is then parsed by one task, which the writer
keeps parallel by writing one file per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NULL_MARKER = "\u0000null\u0000"

_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def _field(value: Column) -> Column:
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike(r'[,"\r\n]|^\s|\s$'), quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str, header: bool) -> None:
    """Write ``df`` as comma-separated UTF-8 text into the new folder ``path``.

    Fields with a comma, a quote, a line end or a space at an edge are quoted.
    Nulls are empty, and empty strings are an empty pair of quotes.
    """
    if not header:
        df.select(F.concat_ws(",", *[_field(df[c]) for c in df.columns])).write.mode("errorifexists").text(path)
        return
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool, strict: bool) -> DataFrame:
    """Read comma-separated text with a declared schema.

    With ``header`` the first line of each file names the columns and is
    skipped (a data row that merely contains a column name is kept); without
    it columns are bound by position. ``strict`` fails the job on a row that
    does not fit; otherwise bad fields become null, missing trailing fields
    are null and extra fields are dropped.
    """
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("enforceSchema", "false" if header else "true")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("multiLine", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        # An unquoted empty field is reported as the marker and read as null;
        # a quoted empty field is the empty string.
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as UTF-8 text, one ``\\n``-terminated line per row."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read text files back as one row per ``\\n``-separated line, unparsed."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias(column))


def multiset_difference_count(left: DataFrame, right: DataFrame) -> int:
    """Number of rows whose multiplicity differs between two frames.

    One aggregation over the tagged union: each row counts +1 on the left
    and -1 on the right, grouped by every column (nulls group together).
    Zero means the frames are equal as multisets.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(
        right.select(*cols, F.lit(-1).alias("_side"))
    )
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_d")).where(F.col("_d") != 0).count()
