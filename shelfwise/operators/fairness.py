"""Telling good books from generous readers.

Each reader u has a level g and each book i a level q, such that

    sum of (rating - mean - g - q)^2 + ridge * (sum of g^2 + sum of q^2)

is smallest.  A reader's level follows from those of their books, so only the
books' are unknown.  Their equations are solved by conjugate gradients: a pass
sends one number per book to its readers and one back, as joins and sums over
the ratings.

Every row of these equations has a positive sum and no positive entry beside
the diagonal.  So the greatest error of any level is at most the greatest ratio
of what is left of a row to its sum, and passes go on until that is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.positions import with_positions
from shelfwise.operators.ratings import ITEM, USER
from shelfwise.operators.svd import BOOK_ROWS, RatingMatrix
from shelfwise.sources.workspace import new_run_dir, write_parquet


def _book_levels(m: RatingMatrix, books: DataFrame, ridge: float, error: float) -> DataFrame:
    """asin and x, the levels of ``books`` (asin, n_pairs, target, weight)."""

    def applied(rows: DataFrame, column: str) -> DataFrame:
        sent = m.product(rows.select(ITEM, "n_keys", F.array(column).alias("v")), 1)
        return rows.join(sent, ITEM).withColumn("out", (F.col("n_pairs") + ridge) * F.col(column) - F.col("w")[0]).drop("w")

    r, p = F.col("r"), F.col("p")
    diagonal, row_sum = F.col("n_pairs") + ridge - F.col("weight"), ridge * (1 + F.col("weight"))
    size = [F.sum(r * r / diagonal), F.max(F.abs(r) / row_sum)]
    now = books.join(m.books, ITEM).withColumns({"x": F.lit(0.0), "r": F.col("target")}).checkpoint()
    before = float("inf")
    while True:
        rr, bound = now.agg(*size).first()
        if bound <= error:
            return now.select(ITEM, "x")
        if bound > before / 2:
            raise RuntimeError(f"the levels are known to {bound:.3g} and rounding keeps them from {error:.3g}")
        before, now = bound, now.withColumn("p", r / diagonal)
        while bound > error / 2:
            now = applied(now, "p").checkpoint()
            step = rr / now.agg(F.sum(p * F.col("out"))).first()[0]
            now = now.withColumns({"x": F.col("x") + step * p, "r": r - step * F.col("out")}).drop("out")
            last, (rr, bound) = rr, now.agg(*size).first()
            now = now.withColumn("p", r / diagonal + rr / last * p)
        now = applied(now, "x").withColumn("r", F.col("target") - F.col("out")).drop("out", "p").checkpoint()


def fair_levels(pairs: DataFrame, ridge: float = 0.5, error: float = 1e-8, book_rows: int = BOOK_ROWS) -> DataFrame:
    """kind ('user' or 'item'), id, n_pairs, mean_rating and fair_rating of every reader and book.

    fair_rating is the mean of all ratings plus the reader's or book's level, at
    most ``error`` from the exact solution.  ``pairs`` has one rating for each
    reader and book; without any, the result is empty.
    """
    root = new_run_dir(pairs.sparkSession, "fair_levels")
    pairs = write_parquet(pairs.select(USER, ITEM, "rating"), f"{root}/pairs")
    mean = F.lit(pairs.agg(F.avg("rating")).first()[0] or 0.0)
    sizes = [F.count(F.lit(1)).alias("n_pairs"), F.avg("rating").alias("mean_rating")]
    above = F.col("rating") - mean
    # Every pass joins and groups by the ids, so numbers stand for them until the end.
    readers, _ = with_positions(pairs.groupBy(USER).agg(*sizes, F.sum(above).alias("above")), [F.col(USER)], "u")
    items, _ = with_positions(pairs.groupBy(ITEM).agg(*sizes), [F.col(ITEM)], "i")
    weight = 1 / (F.col("n_pairs") + ridge)
    rows = pairs.join(readers.select(USER, "u", weight.alias("weight"), (F.col("above") * weight).alias("level")), USER).join(items.select(ITEM, "i"), ITEM)
    rows = write_parquet(rows.select(F.col("u").alias(USER), F.col("i").alias(ITEM), "rating", "weight", "level"), f"{root}/rows")
    books = rows.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_pairs"), F.sum(above - F.col("level")).alias("target"), F.sum("weight").alias("weight"))
    books = write_parquet(books, f"{root}/books")
    if books.isEmpty():
        levels = books.select(ITEM, F.lit(0.0).alias("x"))
    else:
        m = RatingMatrix(rows.select(USER, ITEM, F.sqrt("weight").alias("rating")), book_rows)
        levels = write_parquet(_book_levels(m, books, ridge, error), f"{root}/levels")
        m.unpersist()
    taken = rows.join(levels, ITEM).groupBy(F.col(USER).alias("u")).agg(F.sum("x").alias("taken"))
    users = readers.join(taken, "u").select(F.lit("user").alias("kind"), F.col(USER).alias("id"), "n_pairs", "mean_rating", (mean + (F.col("above") - F.col("taken")) * weight).alias("fair_rating"))
    items = items.join(levels.select(F.col(ITEM).alias("i"), "x"), "i").select(F.lit("item").alias("kind"), F.col(ITEM).alias("id"), "n_pairs", "mean_rating", (mean + F.col("x")).alias("fair_rating"))
    return users.unionByName(items)
