"""From review records to the rating rows every model and metric uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfwise.functions.hashing import pair_bucket

USER, ITEM = "reviewerID", "asin"


def row_digest(df: DataFrame) -> F.Column:
    """128-bit digest of a whole row, nulls, nesting and microseconds included.

    Lets a job drop exact repeats of wide rows (long review texts) while
    shuffling only the digest and the few columns it keeps.
    """
    columns = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name) for f in df.schema]
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct review row (equal in every column, null equal to null).

    Edits and re-ingested copies that differ in any column stay.  Partial
    aggregation drops repeats inside each input partition before the shuffle.
    """
    return reviews.dropDuplicates()


def review_ratings(reviews: DataFrame, *more: str) -> DataFrame:
    """Rating rows ``(reviewerID, asin, rating, unixReviewTime)`` of the distinct
    reviews whose ``overall`` lies in 1..5 (null and 0.0 ratings are dropped),
    with the columns ``more``.

    Repeated deliveries count once, but distinct reviews that look alike in
    the kept columns (an edit on the same day, a re-ingested copy) all stay.
    """
    keyed = reviews.select(
        F.col(USER), F.col(ITEM), F.col("overall").alias("rating"), F.col("unixReviewTime"), *more,
        row_digest(reviews).alias("_digest"),
    ).where(F.col("rating").between(1.0, 5.0))
    return keyed.dropDuplicates(["_digest", USER, ITEM, "rating", "unixReviewTime", *more]).drop("_digest")


def pair_ratings(ratings: DataFrame, user: str = USER, item: str = ITEM, rating: str = "rating") -> DataFrame:
    """One row per (user, item): the mean of its ratings (edits are averaged)
    and ``n_rows``, the number of rating rows of the pair."""
    return ratings.groupBy(user, item).agg(
        F.avg(rating).alias("rating"), F.count(F.lit(1)).alias("n_rows")
    )


def book_rating_stats(ratings: DataFrame, split: DataFrame) -> DataFrame:
    """Per book: rating rows, readers, train pairs and mean pair rating."""
    rows = ratings.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_rows"))
    pairs = split.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("split") == "train").alias("n_train_pairs"),
        F.avg("rating").alias("mean_rating"),
    )
    return rows.join(pairs, ITEM).select(ITEM, "n_rows", "n_pairs", "n_train_pairs", "mean_rating")


def reader_rating_stats(ratings: DataFrame, split: DataFrame) -> DataFrame:
    """Per reader: rating rows, books, train/test pairs, mean pair rating and
    the first and last review time."""
    rows = ratings.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("unixReviewTime").alias("first_review"),
        F.max("unixReviewTime").alias("last_review"),
    )
    pairs = split.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("split") == "train").alias("n_train_pairs"),
        F.count_if(F.col("split") == "test").alias("n_test_pairs"),
        F.avg("rating").alias("mean_rating"),
    )
    return rows.join(pairs, USER).select(
        USER, "n_rows", "n_pairs", "n_train_pairs", "n_test_pairs", "mean_rating", "first_review", "last_review"
    )


def dataset_summary(ratings: DataFrame, split: DataFrame) -> DataFrame:
    """One row of headline counts: rows, pairs, readers, books, density, split sizes.

    Every figure is a plain or partial aggregate; the two distinct counts run
    as their own aggregations so no single task sees all ids.
    """
    test_pairs = split.where(F.col("split") == "test").select(USER, ITEM)
    row_counts = ratings.agg(F.count(F.lit(1)).alias("n_rows"))
    test_rows = ratings.join(test_pairs, [USER, ITEM], "left_semi").agg(F.count(F.lit(1)).alias("n_test_rows"))
    pair_counts = split.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("split") == "train").alias("n_train_pairs"),
        F.count_if(F.col("split") == "test").alias("n_test_pairs"),
        F.avg("rating").alias("mean_rating"),
    )
    n_users = split.select(USER).distinct().agg(F.count(F.lit(1)).alias("n_users"))
    n_items = split.select(ITEM).distinct().agg(F.count(F.lit(1)).alias("n_items"))
    one = row_counts.crossJoin(pair_counts).crossJoin(n_users).crossJoin(n_items).crossJoin(test_rows)
    return one.select(
        "n_rows", "n_pairs", "n_users", "n_items",
        F.try_divide(F.col("n_pairs").cast("double"), F.col("n_users").cast("double") * F.col("n_items")).alias("density"),
        "n_train_pairs", "n_test_pairs", "n_test_rows", "mean_rating",
    )


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.003) -> DataFrame:
    """HyperLogLog++ estimates of distinct readers, books and pairs.

    ``rsd`` 0.003 puts an error of 2% at more than six standard deviations;
    each sketch takes some hundred kilobytes and is merged map-side.
    """
    return ratings.agg(
        F.approx_count_distinct(USER, rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct(ITEM, rsd).cast("double").alias("approx_items"),
        F.approx_count_distinct(F.struct(USER, ITEM), rsd).cast("double").alias("approx_pairs"),
    )


def rating_histogram(ratings: DataFrame, train_buckets: int = 80) -> DataFrame:
    """Rating rows per star value, overall and by the side of the hash split
    their pair falls on, with each value's share of all rows.

    The split side is a function of the pair ids alone, so it is computed on
    each row without joining the split; the aggregation is a map-side
    partial count over a handful of values.
    """
    train = pair_bucket(USER, ITEM) < train_buckets
    counts = ratings.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(train).alias("n_train_rows"),
        F.count_if(~train).alias("n_test_rows"),
    )
    total = F.sum("n_rows").over(Window.partitionBy(F.lit(0)))  # over the few star values only
    return counts.select("rating", "n_rows", "n_train_rows", "n_test_rows", (F.col("n_rows") / total).alias("share"))
