"""One rating table from several deliveries of the same ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.review_json import trim_space


def dated_ratings(rows: DataFrame, book: str, rating: str, day: Column) -> DataFrame:
    """``(reviewerID, productID, day, rating)`` with book ids trimmed and in upper case."""
    return rows.select("reviewerID", F.upper(trim_space(book)).alias("productID"), day.alias("day"), F.col(rating).cast("double").alias("rating"))


def utc_day(seconds: str) -> Column:
    """The UTC day of a time in seconds since 1970, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def merge_ratings(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per reader and book over all ``sources`` of ``dated_ratings`` rows.

    Equal reader, book, day and stars are one rating, from whichever sources and
    however often it comes.  ``rating`` is the mean of the pair's distinct
    ratings, ``n_ratings`` their number, and a column ``in_<name>`` for each source
    says whether it has a rating of the pair.  A missing day equals another.
    """
    names = [f"in_{name}" for name in sources]
    tagged = [rows.select("*", *[F.lit(name == f"in_{own}").alias(name) for name in names]) for own, rows in sources.items()]
    anywhere = [F.bool_or(name).alias(name) for name in names]
    distinct = reduce(DataFrame.unionByName, tagged).groupBy("reviewerID", "productID", "day", "rating").agg(*anywhere)
    return distinct.groupBy("reviewerID", "productID").agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n_ratings"), *anywhere)
