"""Delete line runs that repeat an earlier passage, with DataFrame functions only.

Every line starts a suffix: the lines from there to the end of its document.
Suffixes are put in classes by their first 1, 2, 4, ... lines (prefix
doubling): those that agree in the first 2n lines agree in the first n, and so
do their continuations n lines further on. A class is an interval of the
suffix array in which the longest common prefix has at least that many lines;
it is named after its earliest member, so that later copies know what they
repeat. Suffixes that are alone in their class drop out, and the doubling ends
with the longest repeated run. Blank lines are passed over: a passage goes on
behind them, also where its copies have more or fewer of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.tables import written


def _n_words(line: str) -> Column:
    return F.size(F.filter(F.split(line, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != ""))


def _filled_lines(text: str) -> Column:
    """The lines that are not blank, each with its number in the text."""
    numbered = F.transform(F.split(text, "\n"), lambda line, n: F.struct(n.cast("long").alias("line_n"), line.alias("line")))
    return F.filter(numbered, lambda entry: entry["line"].rlike("[^ \\t\\n\\x0B\\f\\r]"))


def _classes(suffixes: DataFrame, same: list[str]) -> DataFrame:
    """The classes with several members among suffixes that agree in the columns ``same``."""
    return (
        suffixes.groupBy(*same).agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count("*").alias("members"))
        .where("members > 1").select(*same, F.col("first.doc_id").alias("first_doc"), F.col("first.n").alias("first_n"))
    )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The line runs that occur earlier: in a document with a smaller id, or further up in their own.

    Returns doc_id, first_line (from 0), last_line and n_words. Runs that
    overlap are given as one. A run may be as short as one word. Blank lines
    belong to a run if it has lines on both sides of them. Rows with a null id
    or text are left out.
    """
    lines = (
        docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
        .where("doc_id is not null").select("doc_id", F.posexplode(_filled_lines("text")).alias("n", "entry"))
        .select("doc_id", F.col("n").cast("long"), "entry.line_n", "entry.line")
        .select("doc_id", "n", "line_n", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(7), "line").alias("h2"), _n_words("line").alias("n_words"))
    )
    named = _classes(lines, ["h1", "h2"])
    level = written(lines.join(named, ["h1", "h2"]).select("doc_id", "n", "line_n", "first_doc", "first_n", "n_words").distinct(), "line_classes")
    single, reach, length = level, None, 1
    while not level.isEmpty():
        later = level.where("first_doc < doc_id or first_n < n").select("doc_id", "n", F.lit(length).alias("reach"))
        reach = later if reach is None else reach.unionByName(later)
        further = level.select("doc_id", (F.col("n") - length).alias("n"), F.col("first_doc").alias("next_doc"), F.col("first_n").alias("next_n"))
        pairs = level.select("doc_id", "n", "first_doc", "first_n").join(further, ["doc_id", "n"]).toDF("doc_id", "n", "d1", "n1", "d2", "n2")
        same = ["d1", "n1", "d2", "n2"]
        level = written(pairs.join(_classes(pairs, same), same).select("doc_id", "n", "first_doc", "first_n"), "suffix_classes")
        length *= 2
    if reach is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, first_line long, last_line long, n_words long")
    reach = reach.groupBy("doc_id", "n").agg(F.max("reach").alias("reach"))
    before = Window.partitionBy("doc_id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("doc_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    covered = single.select("doc_id", "n", "line_n", "n_words").join(reach, ["doc_id", "n"], "left")
    return (
        covered.withColumn("end", F.max(F.col("n") + F.col("reach")).over(so_far)).where("n < end")
        .withColumn("new", F.coalesce(F.col("n") >= F.max("end").over(before), F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(so_far))
        .groupBy("doc_id", "run").agg(F.min("line_n").alias("first_line"), F.max("line_n").alias("last_line"), F.sum("n_words").alias("n_words"))
        .drop("run")
    )


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counts: tuple[str, str] = ("n_lines", "n_deleted")
) -> DataFrame:
    """Keep the first copy of every repeated line run and delete the later ones.

    Returns the rows of ``docs`` with all their columns, the text cut, and two
    more columns: the number of lines before the cut and of those deleted, named
    by ``counts``; columns that already have these names are replaced. Null texts stay null, with 0 lines; a text
    that is one later copy becomes empty. Rows that repeat an id are one
    document and are cut alike. Rows with a null id stay as they are.
    """
    cuts = (
        repeated_runs(docs, id_col, text_col).groupBy("doc_id")
        .agg(F.collect_list(F.struct("first_line", "last_line")).alias("cuts"))
    )
    lines = F.split(docs[text_col], "\n")
    left = F.filter(lines, lambda _, n: ~F.exists(cuts["cuts"], lambda c: n.between(c["first_line"], c["last_line"])))
    size = F.coalesce(F.size(lines), F.lit(0))
    text = F.when(cuts["cuts"].isNotNull(), F.array_join(left, "\n")).otherwise(docs[text_col])
    others = [docs[c] for c in docs.columns if c not in (*counts, text_col)]
    deleted = F.when(cuts["cuts"].isNotNull(), size - F.size(left)).otherwise(0)
    return docs.join(cuts, docs[id_col].cast("long") == cuts["doc_id"], "left").select(
        *others, text.alias(text_col), size.alias(counts[0]), deleted.alias(counts[1])
    )
