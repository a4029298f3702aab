"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode it.

Each stage takes the session, the documents its predecessor kept and the
folder of the tables, and returns the documents it keeps. ``run`` writes every
stage's result to the session's shared folder before the next one reads it, so
a failed run loses one stage at most. All stages keep the columns of the
documents; the last one returns their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.contamination import LEAST_WORDS, contaminated_passages
from spindle.llm.language import in_known_language, train_language_model
from spindle.llm.merge_dropout import encoded
from spindle.llm.near_duplicates import near_duplicates
from spindle.llm.queries import merge_model
from spindle.llm.repeated_lines import without_repeated_lines
from spindle.llm.tables import read_table, written

#: The share of a text that must be left after its repeated lines are cut.
LEAST_LEFT = 0.2
#: Short benchmark items that a larger share of the documents hold are everyday phrases.
COMMON_SHARE = 0.001


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no language that the documents' labels teach."""
    return in_known_language(docs, train_language_model(docs))


def first_line_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut line runs that an earlier document has.

    Documents of which less than ``LEAST_LEFT`` remains were copies for the most
    part: they go, as their remains would no longer be recognised as such. Null
    texts and documents without an id stay as they are. Rows that repeat an id are
    cut alike.
    """
    whole = docs.withColumn("_length", F.length("text"))
    cut = without_repeated_lines(whole, counts=("_lines", "_deleted"))
    left = (F.length("text") >= LEAST_LEFT * F.col("_length")) & F.col("text").rlike("[^ \\t\\n]")
    kept = cut.where((F.col("_deleted") == 0) | left)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and all documents without an id."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    An item of few words may be an everyday phrase. One that more than
    ``COMMON_SHARE`` of the documents hold gives nothing away and is passed over.
    Null texts hold nothing. Documents without an id can't be told apart and stay.
    """
    found = contaminated_passages(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "item_id", "item_words").distinct()
    common = (
        found.where(F.col("item_words") < LEAST_WORDS).groupBy("item_id").agg(F.count("doc_id").alias("n"))
        .where(F.col("n") > max(1.0, COMMON_SHARE * docs.count()))
    )
    return docs.join(found.join(common, "item_id", "left_anti").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents as piece ids; null texts give null, and each row that repeats an id its own row."""
    return encoded(docs, merge_model())


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", first_line_copies),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("piece encoding", pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
