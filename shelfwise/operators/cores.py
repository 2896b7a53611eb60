"""The densest part of a rating table: readers and books with enough ratings among themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ratings import ITEM, USER
from shelfwise.sources.workspace import new_run_dir, write_parquet


def rating_core(pairs: DataFrame, least: int = 5) -> DataFrame:
    """The largest part of ``pairs`` in which every reader and every book has ``least`` pairs or more.

    Adds n_user_pairs and n_item_pairs, counted within the result; other columns
    stay.  ``pairs`` has one row for each reader and book.

    Each round drops the pairs of all readers and books that have too few left,
    until a round drops none.  Only their ids are joined back, so a best-seller's
    pairs are never gathered, and each round reads what the one before it wrote.
    """
    root = new_run_dir(pairs.sparkSession, "rating_core")
    left, n = write_parquet(pairs, f"{root}/round=0"), None
    for turn in range(1, 1 << 31):
        before, n = n, left.count()
        if n == before:
            break
        kept = left
        for key in (USER, ITEM):
            few = left.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least).select(key)
            kept = kept.join(few, key, "left_anti")
        left = write_parquet(kept.select(pairs.columns), f"{root}/round={turn}")
    for key, name in ((USER, "n_user_pairs"), (ITEM, "n_item_pairs")):
        left = left.join(left.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key)
    return left.select(*pairs.columns, "n_user_pairs", "n_item_pairs")
