"""Raw JSON review lines from the landing zone: typed review rows and a quarantine.

Identical lines (after trimming surrounding white space) count once, under
their smallest offset: a line re-sent by the source adds nothing.  The
repeats are dropped with a ``min_by`` aggregation keyed by the SHA-256 of the
trimmed text, which combines map-side, so even the one text shared by all
blank lines costs a single row per partition in the shuffle, and a long text
crosses the shuffle once (as the raw line) rather than also as the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shelfwise.functions.review_json import parse_review_line, trim_space

#: Declared schema of the raw line table.
REVIEW_LINES_SCHEMA = StructType([
    StructField("offset", LongType()),
    StructField("file_name", StringType()),
    StructField("line", StringType()),
    StructField("arrived_at", TimestampType()),
])

#: Columns of a parsed review row.
REVIEW_COLUMNS = ("offset", "file_name", "reviewerID", "asin", "overall", "verified", "reviewTime",
                  "reviewerName", "reviewText", "summary", "unixReviewTime", "vote", "format")
QUARANTINE_COLUMNS = ("offset", "file_name", "line", "reason")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of JSON text files, gzip or plain, with the columns of a raw line table.

    Offsets follow the order in which Spark reads the files; they are unique,
    and gaps between files mean nothing.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("offset"), F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def text_digest(text: str | F.Column) -> F.Column:
    """SHA-256 of a trimmed line text: the identity of a line for de-duplication."""
    return F.sha2(F.col(text) if isinstance(text, str) else text, 256)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct trimmed text: ``text``, its ``digest`` and the
    offset, file and raw line of its smallest offset."""
    keyed = lines.select(text_digest(trim_space("line")).alias("digest"), "offset", "file_name", "line")
    first = keyed.groupBy("digest").agg(F.min_by(F.struct("offset", "file_name", "line"), F.col("offset")).alias("f"))
    return first.select(trim_space("f.line").alias("text"), "f.offset", "f.file_name", "f.line", "digest")


def classify(distinct: DataFrame) -> DataFrame:
    """Distinct lines with their parsed fields and rejection ``reason`` (null if valid)."""
    return distinct.select("text", "offset", "file_name", "line", parse_review_line(F.col("text")).alias("p"))


def valid_reviews(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("p.reason").isNull()).select(
        "offset", "file_name", *[F.col(f"p.{c}").alias(c) for c in REVIEW_COLUMNS[2:]]
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("p.reason").isNotNull()).select(
        "offset", "file_name", "line", F.col("p.reason").alias("reason")
    )


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(reviews, quarantine)`` of a raw line table; their offsets are disjoint
    and together give one offset per distinct trimmed text."""
    classified = classify(distinct_lines(lines))
    return valid_reviews(classified), rejected_lines(classified)
