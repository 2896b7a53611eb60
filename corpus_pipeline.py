"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables.  All stages but the last return documents with the same
columns; their results are written between stages, so a lost executor costs no
more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontaminate import without_items
from shelfwise.llm.encoding import tokenizer_path
from shelfwise.llm.languages import NO_LANGUAGE, identify_languages, learn_languages
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.repeated_runs import remove_repeated_runs
from shelfwise.llm.simhash import one_of_each
from shelfwise.llm.store import stored
from shelfwise.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents written in a language, with the one found as their ``lang``; those without a letter, or a text, go."""
    model = learn_languages(docs)
    if not model.names:  # no document is labelled, so none can be told from the others
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != NO_LANGUAGE).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages of 50 words that stood in an earlier one; those left without a word go."""
    found = remove_repeated_runs(docs, run=50)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.where(r"text rlike '[^\\x20\\x09-\\x0D]'").withColumn("n_chars", n_chars).select(docs.columns)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints differ in two bits or fewer from one to the next."""
    return one_of_each(docs, words=3, most=2)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return without_items(docs, read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=0)


STAGES = [
    ("language identification", known_languages),
    ("repeated passages", unrepeated_passages),
    ("near duplicates", no_near_duplicates),
    ("benchmark decontamination", no_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``: a row for each piece of a document in a training sequence."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
