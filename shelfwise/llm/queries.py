"""Each operator over the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_pairs import decode_ids, encode_texts
from shelfwise.llm.decontaminate import find_items
from shelfwise.llm.divergence import audit_sources
from shelfwise.llm.encoding import tokenizer_path
from shelfwise.llm.importance import draw_similar
from shelfwise.llm.languages import identify_languages, learn_languages
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.personal_data import KINDS, find_personal_data, listed
from shelfwise.llm.repeated_runs import remove_repeated_runs
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.simhash import near_duplicates
from shelfwise.llm.similar_texts import similar_texts
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.sources.tables import read_table

#: The shards that documents are placed on for training.
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, most=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, look every one up again, and report where and what it is."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder, shards = write_token_files(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)
    found = read_token_files(docs, folder, shards)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a sequence of 1024."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=1024)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and a digest of what the exact patterns find."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [f"n_{k}" for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of every document, with its size in bytes."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return assign_shards(rows, F.col("doc_id"), SHARDS).select("doc_id", "n_bytes", "slot", "shard")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, their likeness, and the document's group of similar texts."""
    return similar_texts(read_table(spark, data_dir, "documents"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stood in an earlier one."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"), run=50)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much their words are those of the benchmark."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return draw_similar(docs, target, percent=10, longest=1, buckets=10_000, least_words=20, seed=2024)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and ten terms that mark each source."""
    return audit_sources(read_table(spark, data_dir, "documents"), least_docs=10, top=10)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids in a vocabulary for many languages, and of the bytes they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    rows = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
