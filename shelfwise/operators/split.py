"""Reproducible train/test splits and cross-validation folds of reader-book pairs.

The hash rules depend only on the pair's ids, so every rating row of a pair
lands on the same side and the result does not change with partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.hashing import pair_bucket, pair_hash32, pair_md5
from shelfwise.operators.positions import with_positions

USER, ITEM = "reviewerID", "asin"
TRAIN_BUCKETS = 80  # buckets 0..79 of 100 are train, 80..99 test


def train_test_split(pairs: DataFrame, user: str = USER, item: str = ITEM,
                     train_buckets: int = TRAIN_BUCKETS) -> DataFrame:
    """Add ``bucket`` (MD5 prefix mod 100) and ``split`` ('train' if bucket < 80)."""
    bucket = pair_bucket(user, item)
    return pairs.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_buckets, F.lit("train")).otherwise(F.lit("test"))
    )


def train_pairs(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def test_pairs(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def exact_size_split(pairs: DataFrame, test_fraction: float = 0.2,
                     user: str = USER, item: str = ITEM) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` pairs are 'test': the first ones in
    the order of their full MD5 hex, then user, then item.

    Positions come from a range-partitioned sort, not a single-task window.
    """
    ordered, n = with_positions(
        pairs.select(user, item).withColumn("_md5", pair_md5(user, item)),
        [F.col("_md5"), F.col(user), F.col(item)],
    )
    n_test = math.ceil(round(test_fraction * n, 9))
    return ordered.select(
        user, item, F.when(F.col("pos") < n_test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def kfold_assign(train: DataFrame, folds: int = 3, user: str = USER, item: str = ITEM) -> DataFrame:
    """``fold`` = 32-bit MD5 prefix of the pair mod ``folds``."""
    return train.select(user, item, F.pmod(pair_hash32(user, item), F.lit(folds)).cast("int").alias("fold"))


def hold_out_fold(split: DataFrame, fold: int = 0, folds: int = 3) -> DataFrame:
    """The train pairs of ``split`` alone, with one of their ``folds`` as the new test side."""
    held = F.pmod(pair_hash32(USER, ITEM), F.lit(folds)) == fold
    return train_pairs(split).withColumn("split", F.when(held, "test").otherwise("train"))


def random_split(pairs: DataFrame, test_fraction: float = 0.2, seed: int = 0,
                 user: str = USER, item: str = ITEM) -> DataFrame:
    """Seeded random split, drawn in one pass so that each pair appears once;
    which pairs go where may depend on partitioning."""
    return pairs.select(user, item, F.when(F.rand(seed) < test_fraction, "test").otherwise("train").alias("split"))
