"""Jobs of the latent item-similarity baseline: rank-3 SVD of the train
ratings, correlation of books over the latent factors, and what is built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import itemsim as I
from shelfwise.operators import svd as S
from shelfwise.operators.split import train_pairs
from shelfwise.plans import inputs
from shelfwise.sources.workspace import new_run_dir, write_parquet


def item_svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-3 book factors (rows of V S) and singular values of the train matrix."""
    return S.item_factors(train_pairs(inputs.split(spark, data_dir)))


def similar_items_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book, its most correlated books over the latent factors, itself excluded."""
    return I.similar_items(item_svd_factors(spark, data_dir), 10)


def neighbour_union_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test reader, the union of neighbours of the books in their own test rows."""
    split = inputs.split(spark, data_dir)
    similar = I.similar_items(S.item_factors(train_pairs(split)), 10)
    return I.neighbour_union(split, similar)


def set_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the neighbour union against each reader's test books."""
    split = inputs.split(spark, data_dir)
    similar = I.similar_items(S.item_factors(train_pairs(split)), 10)
    return I.set_precision_recall(split, I.neighbour_union(split, similar))


def svd_predict_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test row, 3 + 2 x mean correlation with the reader's train books; 0 when unknown."""
    ratings, split = inputs.rated(spark, data_dir)
    return I.mean_correlation_estimates(split, ratings, S.item_factors(train_pairs(split)))


def svd_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the correlation-based estimates over all test rows, defaults included."""
    pred = svd_predict_with_default(spark, data_dir)
    err = F.col("rating") - F.col("prediction")
    return pred.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col("prediction") == 0.0).alias("n_default"))


def recommend_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unseen books per reader by mean latent correlation with their train books."""
    split = inputs.split(spark, data_dir)
    return I.recommend_by_similarity(split, S.item_factors(train_pairs(split)), 10)


def item_svd_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The item-similarity baseline: factorise, correlate, write the book-to-neighbours
    table, then set precision / recall and rating error in one row."""
    out = out_dir or new_run_dir(spark, "item_svd_job")
    ratings, split = inputs.rated(spark, data_dir)
    factors = S.item_factors(train_pairs(split))
    similar = write_parquet(I.similar_items(factors, 10), f"{out}/neighbours")
    pr = I.set_precision_recall(split, I.neighbour_union(split, similar))
    pred = I.mean_correlation_estimates(split, ratings, factors)
    err = pred.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"))
    head = factors.agg(F.count(F.lit(1)).alias("n_items"), F.first("s1").alias("s1"),
                       F.first("s2").alias("s2"), F.first("s3").alias("s3"))
    return head.crossJoin(pr).crossJoin(err).select("n_items", "s1", "s2", "s3", "precision", "recall", "rmse")
