"""Metrics of per-pair rating estimates ``(reviewerID, asin, true_r, est)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER, ITEM = "reviewerID", "asin"
THRESHOLD = 3.5
CUTOFFS = (5, 10, 50)


def error_summary(pred: DataFrame, truth: str = "true_r", est: str = "est") -> DataFrame:
    """RMSE and MAE over rows with an estimate, plus counts."""
    err = F.col(truth) - F.col(est)
    scored = F.col(est).isNotNull()
    return pred.agg(
        F.sqrt(F.avg(F.when(scored, err * err))).alias("rmse"),
        F.avg(F.when(scored, F.abs(err))).alias("mae"),
        F.count_if(scored).alias("n_scored"),
        F.count_if(~scored).alias("n_null_est"),
    )


def top_k_estimates(pred: DataFrame, k: int = 10) -> DataFrame:
    """Per reader, the ``k`` rows with the highest estimates, ranked 1..k.

    Ties are common, so the order is est desc, asin asc, true_r desc,
    actual_k asc.  ``row_number() <= k`` is planned with a partial window
    group limit before the shuffle, so a reader with very many rows ships at
    most ``k`` rows per input partition.
    """
    w = Window.partitionBy(USER).orderBy(
        F.col("est").desc(), F.col(ITEM).asc(), F.col("true_r").desc(), F.col("actual_k").asc()
    )
    return (
        pred.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(USER, F.col("rank").cast("int"), ITEM, "est", "true_r")
    )


def precision_recall_at_k(pred: DataFrame, cutoffs=CUTOFFS, threshold: float = THRESHOLD) -> DataFrame:
    """Precision and recall at each cut-off, averaged over readers (unweighted).

    Per reader the rows are ordered by est desc, asin asc, true_r desc.  Only
    the first ``max(cutoffs)`` rows per reader are ranked (partial window
    limit); the relevant count uses all rows through a plain aggregate.
    """
    kmax = max(cutoffs)
    w = Window.partitionBy(USER).orderBy(F.col("est").desc(), F.col(ITEM).asc(), F.col("true_r").desc())
    rel = F.col("true_r") >= threshold
    rec = F.col("est") >= threshold
    n_rel = pred.groupBy(USER).agg(F.count_if(rel).alias("n_rel"))
    head = pred.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= kmax)
    counts = head.groupBy(USER).agg(
        *[F.count_if((F.col("rn") <= k) & rec).alias(f"rec{k}") for k in cutoffs],
        *[F.count_if((F.col("rn") <= k) & rec & rel).alias(f"hit{k}") for k in cutoffs],
    )
    per_user = n_rel.join(counts, USER)
    rows = []
    for k in cutoffs:
        p = F.coalesce(F.try_divide(F.col(f"hit{k}").cast("double"), F.col(f"rec{k}").cast("double")), F.lit(0.0))
        r = F.coalesce(F.try_divide(F.col(f"hit{k}").cast("double"), F.col("n_rel").cast("double")), F.lit(0.0))
        rows.append(F.struct(F.lit(k).alias("k"), p.alias("precision"), r.alias("recall")))
    exploded = per_user.select(F.explode(F.array(*rows)).alias("m")).select("m.*")
    return exploded.groupBy("k").agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.count(F.lit(1)).alias("n_users")
    ).select(F.col("k").cast("int"), "precision", "recall", "n_users")
