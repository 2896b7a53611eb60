"""One table comparing the rating error of every model on the same hash split.

The models count different test rows: the factor model scores only warm
pairs (reader and book seen in training), the neighbourhood model and the
reader-mean baseline estimate every test pair (falling back to means), and
the latent item-similarity model estimates every test rating row with 0 where
nothing is known.  The ``scope`` column says which rows each error covers, so
the numbers are read side by side rather than ranked blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import knn as N
from shelfwise.plans import als as PA
from shelfwise.plans import inputs
from shelfwise.plans import ratings as PR
from shelfwise.plans import svd as PS


def _row(df: DataFrame, model: str, scope: str, n_col: str) -> DataFrame:
    return df.select(F.lit(model).alias("model"), F.lit(scope).alias("scope"),
                     F.col("rmse").cast("double").alias("rmse"), F.col(n_col).cast("bigint").alias("n_rows"))


def model_rmse_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(model, scope, rmse, n_rows)``: one row each for the reader-mean
    baseline, the factor model (rank 1, 10 iterations, regularisation 0.5),
    the neighbourhood model (k 40, minimum 40) and the latent
    item-similarity model."""
    mean = _row(PR.user_mean_baseline_rmse(spark, data_dir), "user_mean", "test pairs", "n_pairs")
    als = _row(PA.als_rmse(spark, data_dir), "als", "warm test pairs", "n_scored")
    est = N.predict(inputs.split(spark, data_dir), k=40, min_k=40)
    knn_err = est.agg(F.sqrt(F.avg((F.col("true_r") - F.col("est")) ** 2)).alias("rmse"),
                      F.count(F.lit(1)).alias("n"))
    knn = _row(knn_err, "user_knn_with_means", "test pairs", "n")
    svd = _row(PS.svd_rating_rmse(spark, data_dir), "item_svd_similarity", "test rating rows", "n_rows")
    return mean.unionByName(als).unionByName(knn).unionByName(svd)
