"""Mean predictors and cold-start bookkeeping for a train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.split import test_pairs, train_pairs

USER, ITEM = "reviewerID", "asin"


def global_mean(split: DataFrame) -> DataFrame:
    """One row: mean train pair rating and the number of train pairs."""
    return train_pairs(split).agg(
        F.avg("rating").alias("global_mean"), F.count(F.lit(1)).alias("n_train_pairs")
    )


def user_means(split: DataFrame) -> DataFrame:
    """Per reader with a train pair: mean of their train pair ratings and pair count."""
    return train_pairs(split).groupBy(USER).agg(
        F.avg("rating").alias("user_mean"), F.count(F.lit(1)).alias("n_items")
    )


def with_cold_start_flags(split: DataFrame) -> DataFrame:
    """Test pairs with ``user_known`` / ``item_known``: whether the reader / book
    has any train pair.  Two left joins against distinct train keys."""
    train = train_pairs(split)
    users = train.select(USER).distinct().withColumn("user_known", F.lit(True))
    items = train.select(ITEM).distinct().withColumn("item_known", F.lit(True))
    return (
        test_pairs(split)
        .join(users, USER, "left")
        .join(items, ITEM, "left")
        .withColumn("user_known", F.coalesce("user_known", F.lit(False)))
        .withColumn("item_known", F.coalesce("item_known", F.lit(False)))
    )


def warm_test_pairs(split: DataFrame) -> DataFrame:
    """Test pairs whose reader and book both have train pairs (semi joins)."""
    train = train_pairs(split)
    return (
        test_pairs(split)
        .join(train.select(USER).distinct(), USER, "left_semi")
        .join(train.select(ITEM).distinct(), ITEM, "left_semi")
        .select(USER, ITEM, "rating")
    )


def unknown_test_pairs(split: DataFrame) -> DataFrame:
    """Test pairs that no model can score, with ``missing`` = user, item or both."""
    flagged = with_cold_start_flags(split).where(~(F.col("user_known") & F.col("item_known")))
    missing = (
        F.when(~F.col("user_known") & ~F.col("item_known"), F.lit("both"))
        .when(~F.col("user_known"), F.lit("user"))
        .otherwise(F.lit("item"))
    )
    return flagged.select(USER, ITEM, "rating", missing.alias("missing"))


def cold_start_counts(split: DataFrame) -> DataFrame:
    """One row: test pairs split by whether reader and book were seen in training."""
    f = with_cold_start_flags(split)
    u, i = F.col("user_known"), F.col("item_known")
    return f.agg(
        F.count(F.lit(1)).alias("n_test_pairs"),
        F.count_if(u & i).alias("n_warm"),
        F.count_if(~u & i).alias("n_user_unknown"),
        F.count_if(u & ~i).alias("n_item_unknown"),
        F.count_if(~u & ~i).alias("n_both_unknown"),
    )


def known_item_test_rows(split: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows of test pairs whose book has a train pair (repeats kept)."""
    test = test_pairs(split).select(USER, ITEM)
    train_items = train_pairs(split).select(ITEM).distinct()
    return (
        ratings.join(test, [USER, ITEM], "left_semi")
        .join(train_items, ITEM, "left_semi")
        .select(USER, ITEM, "rating")
    )


def user_mean_baseline(split: DataFrame) -> DataFrame:
    """RMSE / MAE of predicting each test pair by its reader's train mean,
    falling back to the global train mean for readers without train pairs."""
    means = user_means(split).select(USER, "user_mean")
    g = global_mean(split).select("global_mean")
    scored = test_pairs(split).join(means, USER, "left").crossJoin(F.broadcast(g))
    pred = F.coalesce(F.col("user_mean"), F.col("global_mean"))
    err = F.col("rating") - pred
    return scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("user_mean").isNull()).alias("n_fallback"),
    )
