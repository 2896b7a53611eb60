"""Jobs that bring raw data in: JSON review lines, the text rating export,
the rating CSV the models read, and the current-review table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.review_json import trim_space
from shelfwise.operators.latest import upsert_in_batches
from shelfwise.operators.merging import dated_ratings, merge_ratings, utc_day
from shelfwise.operators.positions import nth_smallest
from shelfwise.plans import inputs
from shelfwise.sources import rating_export as X
from shelfwise.sources import review_lines as RL
from shelfwise.sources.csv_files import read_csv, write_csv
from shelfwise.sources.tables import table_path
from shelfwise.sources.workspace import new_run_dir, write_parquet

#: Columns of the rating CSV, in file order.
RATING_CSV_SCHEMA = "productID string, rating double, reviewerID string, reviewTime string, verified boolean"


def _ingested(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    return ingest_lines(spark.read.schema(RL.REVIEW_LINES_SCHEMA).parquet(table_path(data_dir, "review_lines")), out_dir)


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the reviews and the rejected lines of a raw line table under ``out_dir``."""
    classified = RL.classify(RL.distinct_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    reviews = write_parquet(RL.valid_reviews(classified), f"{out_dir}/reviews")
    quarantine = write_parquet(RL.rejected_lines(classified), f"{out_dir}/quarantine")
    classified.unpersist()
    return reviews, quarantine


def ingest_review_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw JSON lines into review rows (written as a table), quarantine the
    rest with a reason, count re-sent copies once."""
    return _ingested(spark, data_dir, out_dir or new_run_dir(spark, "ingest_review_lines"))[0]


def quarantine_review_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw lines that cannot become review rows, one reason each (written as a table)."""
    return _ingested(spark, data_dir, out_dir or new_run_dir(spark, "quarantine_review_lines"))[1]


def prepare_rating_csv(spark: SparkSession, data_dir: str, n: int = 100_000, out_dir: str | None = None) -> DataFrame:
    """The preparation job: the first ``n`` parsed reviews by offset, renamed to
    the rating columns, written as header CSV in offset order; returns the file
    read back.

    The parsed rating columns are written once; the offset of the ``n``-th row
    is then found from bucket counts (offsets are unique), so the cut is a
    filter rather than a top-``n`` merge in a single task.
    """
    out = out_dir or new_run_dir(spark, "prepare_rating_csv")
    lines = spark.read.schema(RL.REVIEW_LINES_SCHEMA).parquet(table_path(data_dir, "review_lines"))
    reviews, _ = RL.ingest(lines)
    parsed = write_parquet(
        reviews.select("offset", "asin", "overall", "reviewerID", "reviewTime", "verified"), f"{out}/parsed"
    )
    cutoff = nth_smallest(parsed, "offset", n)
    first = parsed.where(F.col("offset") <= cutoff) if cutoff is not None else parsed.limit(0)
    return rating_csv(first.orderBy("offset"), f"{out}/ratings_csv")


def rating_csv(reviews: DataFrame, path: str) -> DataFrame:
    """Write parsed reviews as the rating CSV and read it back."""
    renamed = reviews.select(
        F.col("asin").alias("productID"), F.col("overall").alias("rating"),
        "reviewerID", "reviewTime", "verified",
    )
    write_csv(renamed, path)
    return read_csv(reviews.sparkSession, path, RATING_CSV_SCHEMA)


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.normalise(X.read_export(spark, table_path(data_dir, "rating_export")))


def read_rating_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted rows of the text export with normalised values; rejected rows
    are written with a reason to a quarantine table."""
    out = out_dir or new_run_dir(spark, "read_rating_export")
    norm = _export(spark, data_dir)
    write_parquet(X.rejected(norm), f"{out}/quarantine")
    return X.accepted(norm)


READ_RATING_EXPORT_SQL = """SELECT upper(regexp_replace(productID, '^\\s+|\\s+$', '', 'g')) AS productID, reviewerID,
       CAST(regexp_replace(rating, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS rating,
       CASE WHEN lower(verified) = 'true' THEN true WHEN lower(verified) = 'false' THEN false END AS verified,
       try_strptime(reviewTime, '%m %-d, %Y')::DATE AS review_date
FROM rating_export
WHERE regexp_matches(regexp_replace(rating, '^\\s+|\\s+$', '', 'g'), '^[0-9]+(\\.[0-9]+)?$')
  AND CAST(regexp_replace(rating, '^\\s+|\\s+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5
  AND regexp_matches(reviewTime, '^[0-9]{2} [0-9]{1,2}, [0-9]{4}$')
  AND try_strptime(reviewTime, '%m %-d, %Y') IS NOT NULL"""


def export_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models' input path: accepted export rows as (productID, rating, reviewerID)."""
    return X.accepted(_export(spark, data_dir)).select("productID", "rating", "reviewerID")


EXPORT_RATINGS_SQL = f"SELECT productID, rating, reviewerID FROM ({READ_RATING_EXPORT_SQL}) a"


def upsert_latest_reviews(spark: SparkSession, data_dir: str, years_per_batch: int = 4,
                          out_dir: str | None = None) -> DataFrame:
    """Merge the reviews, cut into batches by ingestion time, into a table with
    the current review per reader and book (latest review day, then latest
    ingestion); returns the final version of the table."""
    out = out_dir or new_run_dir(spark, "upsert_latest_reviews")
    reviews = inputs.reviews(spark, data_dir)
    era = F.floor(F.year("ingested_at") / years_per_batch)
    eras = sorted(r[0] for r in reviews.select(era.alias("e")).distinct().collect())
    batches = [reviews.where(era == e) for e in eras]
    return upsert_in_batches(batches, out, ["reviewerID", "asin"], ["unixReviewTime", "ingested_at"])


def merge_rating_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One rating per reader and book from the reviews, the raw review lines and
    the text export together (written as a table); no rating counts twice.

    Repeats need no step of their own: equal ratings are one, so neither review
    texts nor raw lines are shuffled.
    """
    lines = spark.read.schema(RL.REVIEW_LINES_SCHEMA).parquet(table_path(data_dir, "review_lines"))
    parsed = RL.valid_reviews(RL.classify(lines.withColumn("text", trim_space("line"))))
    reviews = inputs.reviews(spark, data_dir).where(F.col("overall").between(1.0, 5.0))
    merged = merge_ratings({
        "reviews": dated_ratings(reviews, "asin", "overall", utc_day("unixReviewTime")),
        "lines": dated_ratings(parsed, "asin", "overall", utc_day("unixReviewTime")),
        "export": dated_ratings(X.accepted(_export(spark, data_dir)), "productID", "rating", F.col("review_date")),
    })
    return write_parquet(merged, f"{out_dir or new_run_dir(spark, 'merge_rating_sources')}/ratings")
