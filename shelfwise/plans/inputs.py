"""Shared inputs of the jobs: rating rows, pair ratings and the hash split.

The ``*_CTE`` constants state the same derivations in plain SQL; the
reference SQL of the jobs is built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import ratings as R
from shelfwise.operators.split import train_test_split
from shelfwise.sources.tables import read_table
from shelfwise.sources.workspace import new_run_dir, write_parquet


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_ratings(reviews(spark, data_dir))


def pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pair_ratings(review_ratings(spark, data_dir))


def stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating rows, written once as a narrow table.

    Finding repeated deliveries takes every column of the reviews, their texts
    included, so a job that needs the ratings more than once starts from here.
    """
    return write_parquet(review_ratings(spark, data_dir), f"{new_run_dir(spark, 'ratings')}/rows")


def split_of(ratings: DataFrame) -> DataFrame:
    """Pairs of rating rows with ``rating, bucket, split``, written as a table."""
    pairs = train_test_split(R.pair_ratings(ratings)).select("reviewerID", "asin", "rating", "bucket", "split")
    return write_parquet(pairs, f"{new_run_dir(ratings.sparkSession, 'ratings')}/split")


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs of the reviews with ``rating, bucket, split``; one scan, however often the result is read."""
    return split_of(review_ratings(spark, data_dir))


def rated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rating rows and the split of their pairs, from one scan of the reviews."""
    ratings = stored_ratings(spark, data_dir)
    return ratings, split_of(ratings)


# Rating rows: distinct reviews with a 1..5 star rating.
REVIEW_RATINGS_CTE = """review_ratings AS (
  SELECT reviewerID, asin, overall AS rating, unixReviewTime
  FROM (SELECT DISTINCT * FROM reviews) d
  WHERE overall BETWEEN 1 AND 5)"""

# Pair ratings: mean rating and row count per (reader, book).
PAIR_RATINGS_CTE = """pair_ratings AS (
  SELECT reviewerID, asin, avg(rating) AS rating, count(*) AS n_rows
  FROM review_ratings GROUP BY reviewerID, asin)"""

# Hash split: first 8 hex digits of md5(reviewerID|asin) mod 100, train below 80.
PAIR_SPLIT_CTE = """pair_split AS (
  SELECT reviewerID, asin, rating, bucket,
         CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, (('0x' || substr(md5(reviewerID || '|' || asin), 1, 8))::UBIGINT % 100)::INTEGER AS bucket
        FROM pair_ratings) b)"""

SPLIT_CTES = f"{REVIEW_RATINGS_CTE},\n{PAIR_RATINGS_CTE},\n{PAIR_SPLIT_CTE}"
