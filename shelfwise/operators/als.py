"""Explicit-feedback matrix factorisation with Spark ML's ALS.

Ids are encoded to dense integers through a distributed dictionary (see
``operators.encode``), the model is fitted on train pair ratings with
non-negative factors, and every output (factors, scores, lists) is decoded
back to the original reader and book ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.encode import decode, encode
from shelfwise.operators.top_scores import top_scores
from shelfwise.sources.workspace import shared_dir

USER, ITEM = "reviewerID", "asin"
U_IDX, I_IDX = "user_idx", "item_idx"


@dataclass(frozen=True)
class AlsParams:
    """Defaults: rank 1, 10 iterations, regularisation 0.5, non-negative, seed 0.

    With ``choices`` the model is fitted to which books readers rated, not to the
    ratings, which only say how certain each choice is.
    """

    rank: int = 1
    max_iter: int = 10
    reg_param: float = 0.5
    seed: int = 0
    nonnegative: bool = True
    choices: bool = False


def estimator(p: AlsParams = AlsParams()) -> ALS:
    """ALS on integer columns ``user_idx``/``item_idx``; test pairs whose reader
    or book has no factors are dropped when scoring."""
    return ALS(
        rank=p.rank, maxIter=p.max_iter, regParam=p.reg_param, seed=p.seed,
        nonnegative=p.nonnegative, implicitPrefs=p.choices, alpha=1.0, coldStartStrategy="drop",
        userCol=U_IDX, itemCol=I_IDX, ratingCol="rating",
    )


def fit(encoded_train: DataFrame, p: AlsParams = AlsParams()) -> ALSModel:
    """Fit on encoded train pairs ``(user_idx, item_idx, rating)``."""
    return estimator(p).fit(encoded_train.select(U_IDX, I_IDX, "rating"))


def factors(model: ALSModel, dictionary: DataFrame) -> DataFrame:
    """``(kind, id, features)`` for every reader and book with factors."""
    users = decode(model.userFactors.withColumnRenamed("id", "idx"), dictionary, "user", "idx", "id")
    items = decode(model.itemFactors.withColumnRenamed("id", "idx"), dictionary, "item", "idx", "id")
    return users.select(F.lit("user").alias("kind"), "id", "features").unionByName(
        items.select(F.lit("item").alias("kind"), "id", "features")
    )


def score_pairs(model: ALSModel, encoded_pairs: DataFrame) -> DataFrame:
    """``prediction`` = dot product of factors for pairs whose reader and book
    both have factors (cold pairs are dropped)."""
    return model.transform(encoded_pairs)


def rmse(scored: DataFrame) -> DataFrame:
    """One row: RMSE over the scored pairs and their number."""
    err = F.col("rating") - F.col("prediction")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored"))


def recommend(model: ALSModel, dictionary: DataFrame, k: int = 50) -> DataFrame:
    """Top-``k`` books per reader, ``(reviewerID, recommendations)`` with original
    ids, by score desc, then book id asc.

    ``recommendForAllUsers`` would score every reader with every book, shuffle
    ``k`` candidates for each block of books, and break ties at random.
    """
    books = decode(model.itemFactors.withColumnRenamed("id", I_IDX), dictionary, "item", I_IDX, "productID")
    lists = top_scores(model.userFactors, books, k).withColumnRenamed("id", U_IDX)
    return decode(lists, dictionary, "user", U_IDX, USER).select(USER, "recommendations")


def cross_validate(encoded_train_with_folds: DataFrame, grid: list[AlsParams], parallelism: int = 1):
    """3-fold (or k-fold) cross-validation on the ``fold`` column, scored by RMSE
    on the held-out fold's warm pairs.  Returns ``(avg_rmse per grid point,
    best model refitted on all rows)``."""
    # With a checkpoint after each iteration, a fit deletes its earlier shuffle
    # files as it goes; those of all fits together would fill the disks.
    shared_dir(encoded_train_with_folds.sparkSession)
    als = estimator(grid[0]).setCheckpointInterval(1)
    maps = [
        {als.rank: p.rank, als.maxIter: p.max_iter, als.regParam: p.reg_param, als.seed: p.seed,
         als.nonnegative: p.nonnegative}
        for p in grid
    ]
    cv = CrossValidator(
        estimator=als, estimatorParamMaps=maps,
        evaluator=RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction"),
        foldCol="fold", parallelism=parallelism, seed=0,
    )
    model = cv.fit(encoded_train_with_folds.select(U_IDX, I_IDX, "rating", "fold"))
    return list(model.avgMetrics), model.bestModel


def encode_pairs(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    return encode(pairs, dictionary, USER, ITEM, U_IDX, I_IDX)
