"""How personal recommendation lists are, taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reach_report(lists: DataFrame, ratings: DataFrame, popular: DataFrame) -> DataFrame:
    """One row on how much of the catalogue ``lists`` reach and how alike they are.

    ``lists`` has one row for each reader (reviewerID, recommendations),
    ``ratings`` the catalogue's books and ``popular`` the best-sellers (asin).
    mean_overlap is the number of books that two readers' lists share, averaged
    over all pairs of readers.  A book in c lists is shared by c(c-1)/2 pairs, so
    counts by book give it exactly, and no pair is formed.
    """
    entries = lists.select("reviewerID", F.explode("recommendations.productID").alias("asin")).where("asin is not null").distinct()
    n_readers = entries.select("reviewerID").distinct().agg(F.count(F.lit(1)).alias("n_readers"))
    books = entries.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    known = ratings.select("asin").distinct().withColumn("known", F.lit(1))
    marked = books.join(known, "asin", "full").join(F.broadcast(popular.select("asin", F.lit(1).alias("popular"))), "asin", "left")
    n = F.col("n").cast("decimal(19, 0)")
    sums = marked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_entries"), F.count("n").alias("n_books"), F.count("known").alias("n_known"),
        F.count_if(F.col("n").isNotNull() & F.col("known").isNotNull()).alias("n_reached"),
        F.sum(F.when(F.col("popular") == 1, F.col("n"))).alias("n_popular"), F.sum(n * (n - 1)).alias("shared"),
    )
    n_pairs = F.col("n_readers").cast("double") * (F.col("n_readers") - 1)
    return sums.crossJoin(n_readers).select(  # one row each
        "n_readers", "n_entries", "n_books",
        F.try_divide(F.col("n_reached").cast("double"), "n_known").alias("coverage"),
        F.try_divide(F.coalesce("n_popular", F.lit(0)).cast("double"), "n_entries").alias("popular_share"),
        F.try_divide(F.coalesce(F.col("shared"), F.lit(0)).cast("double"), n_pairs).alias("mean_overlap"),
    )
