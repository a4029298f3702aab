"""The corpus operators applied to whole tables; each function takes the session and the tables' folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.collocations import collocations
from spindle.llm.contamination import contaminated_passages
from spindle.llm.language import held_out_languages
from spindle.llm.merge_dropout import encoded
from spindle.llm.near_duplicates import near_duplicates
from spindle.llm.permutation_index import nearest_neighbours
from spindle.llm.pseudonyms import pseudonymised
from spindle.llm.repeated_lines import without_repeated_lines
from spindle.llm.resampling import resampled
from spindle.llm.tables import read_table
from spindle.llm.token_files import checksums, read_token_files, write_token_files
from spindle.llm.toxicity import held_out_toxicity
from spindle.llm.whitening import whitened
from spindle.session import run_dir

PSEUDONYM_KEY = "SPINDLE_PSEUDONYM_KEY"
#: Good documents that the quality sample's target model is learned from, at most.
TARGET_DOCUMENTS = 20_000


def merge_model() -> str:
    """The merge-type vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal numbers and dates replaced.

    The key is read from SPINDLE_PSEUDONYM_KEY. Without one, each run draws its
    own: then nobody can undo the pseudonyms, but two runs don't agree on them.
    """
    return pseudonymised(read_table(spark, data_dir, "documents"), os.environ.get(PSEUDONYM_KEY) or secrets.token_hex(32))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return held_out_languages(read_table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by pairs of neighbouring words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=2)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    return held_out_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for how much they read like those labelled as good.

    The target's model is learned from up to ``TARGET_DOCUMENTS`` good ones, chosen by
    a hash. Their ids are few enough to be sent to every task, so texts needn't move.
    """
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    return resampled(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the line runs that an earlier document has."""
    return without_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_deleted")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat benchmark items."""
    return contaminated_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, segmented with merge-dropout."""
    return encoded(read_table(spark, data_dir, "documents"), merge_model())


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their four leading components, scaled to unit variance."""
    return whitened(read_table(spark, data_dir, "embeddings"))


def stored_token_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files below ``out_dir``; where each document lies in them, and its checksum."""
    path = f"{out_dir or run_dir(spark, 'stored_token_ids')}/tokens"
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return checksums(read_token_files(spark, path))
