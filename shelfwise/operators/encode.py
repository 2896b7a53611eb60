"""Dense integer codes for reader and book ids, kept as a decoding table.

The dictionary is a distributed DataFrame ``(kind, id, idx)``: it is built
from range-partitioned positions and joined back by id, so no label list is
gathered on the driver however many ids there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.positions import with_positions

USER, ITEM = "reviewerID", "asin"


def _kinds(user: str, item: str):
    return (("user", user), ("item", item))


def frequency_index(ratings: DataFrame, user: str = USER, item: str = ITEM) -> DataFrame:
    """``(kind, id, n_rows, idx)``: idx orders ids by row count desc, then id asc."""
    parts = []
    for kind, col in _kinds(user, item):
        counts = ratings.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
        ranked, _ = with_positions(counts, [F.col("n_rows").desc(), F.col("id").asc()], pos_col="idx")
        parts.append(ranked.select(F.lit(kind).alias("kind"), "id", "n_rows", F.col("idx").cast("int")))
    return parts[0].unionByName(parts[1])


def label_index(ratings: DataFrame, user: str = USER, item: str = ITEM) -> DataFrame:
    """``(kind, id, idx)``: idx is the dense rank of the id in binary sort order, from 0."""
    parts = []
    for kind, col in _kinds(user, item):
        ids = ratings.select(F.col(col).alias("id")).distinct()
        ranked, _ = with_positions(ids, [F.col("id").asc()], pos_col="idx")
        parts.append(ranked.select(F.lit(kind).alias("kind"), "id", F.col("idx").cast("int")))
    return parts[0].unionByName(parts[1])


def encode(df: DataFrame, dictionary: DataFrame, user: str = USER, item: str = ITEM,
           user_idx: str = "user_idx", item_idx: str = "item_idx") -> DataFrame:
    """Add integer codes for the user and item columns from ``dictionary``."""
    users = dictionary.where(F.col("kind") == "user").select(F.col("id").alias(user), F.col("idx").alias(user_idx))
    items = dictionary.where(F.col("kind") == "item").select(F.col("id").alias(item), F.col("idx").alias(item_idx))
    return df.join(users, user).join(items, item)


def decode(df: DataFrame, dictionary: DataFrame, kind: str, idx_col: str, id_col: str) -> DataFrame:
    """Replace integer column ``idx_col`` by the original id as ``id_col``."""
    d = dictionary.where(F.col("kind") == kind).select(F.col("idx").alias(idx_col), F.col("id").alias(id_col))
    return df.join(d, idx_col).drop(idx_col)
