"""Stored recommendation lists: flatten, regroup, pick the current one, validate,
and remove books a reader has already rated.

Lists hold at most a few dozen elements, so per-list work uses array
functions; work across lists (per reader, per book) uses joins and
aggregates so no reader's history is gathered into one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USER = "reviewerID"
ELEMENT = "struct<productID:string,rating:float>"


def _score_order_key(x: Column) -> Column:
    """Sort key putting elements in score order: rating desc, nulls last, then productID asc."""
    return F.struct(x["rating"].isNull().alias("k0"), (-x["rating"]).alias("k1"), x["productID"].alias("k2"), x.alias("e"))


def sort_by_score(recs: Column) -> Column:
    """The elements of ``recs`` ordered by rating desc (nulls last), productID asc."""
    keyed = F.sort_array(F.transform(recs, _score_order_key))
    return F.transform(keyed, lambda k: k["e"])


def drop_repeated_books(recs: Column) -> Column:
    """Keep the first occurrence of each productID, in list order."""
    ids = F.transform(recs, lambda x: x["productID"])
    return F.filter(recs, lambda x, i: (i == 0) | ~F.coalesce(F.array_contains(F.slice(ids, 1, i), x["productID"]), F.lit(False)))


def explode_lists(rec_lists: DataFrame) -> DataFrame:
    """One row per list element with its 1-based stored position; null or
    empty lists give no rows, repeated input rows are flattened again."""
    return rec_lists.select(
        USER, "generated_at", F.posexplode("recommendations").alias("pos", "e")
    ).select(
        USER, "generated_at", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.productID").alias("productID"), F.col("e.rating").alias("rating"),
    )


def group_lists(flat: DataFrame) -> DataFrame:
    """Regroup flat ``(reviewerID, generated_at, productID, rating)`` rows into
    one score-ordered list per reader and generation time."""
    grouped = flat.groupBy(USER, "generated_at").agg(
        F.collect_list(F.struct(F.col("productID"), F.col("rating"))).alias("recs")
    )
    return grouped.select(USER, "generated_at", sort_by_score(F.col("recs")).alias("recommendations"))


def latest_lists(rec_lists: DataFrame, k: int = 50) -> DataFrame:
    """Each reader's newest stored list, in score order, repeated books removed,
    cut at ``k``.  Readers whose newest list is null get no row.

    ``max_by`` is a partial aggregate, so a reader with many stored lists is
    reduced map-side before the shuffle.
    """
    newest = rec_lists.groupBy(USER).agg(
        F.max_by(F.struct("generated_at", "recommendations"), F.struct("generated_at", F.to_json("recommendations"))).alias("n")
    ).select(USER, "n.generated_at", "n.recommendations")
    ordered = drop_repeated_books(sort_by_score(F.col("recommendations")))
    return newest.where(F.col("recommendations").isNotNull()).select(
        USER, "generated_at", F.slice(ordered, 1, k).alias("recommendations")
    )


def check_lists(rec_lists: DataFrame) -> DataFrame:
    """Per distinct stored row: null list, size, null scores, repeated books, score order."""
    r = F.col("recommendations")
    ids = F.transform(r, lambda x: x["productID"])
    n = F.when(r.isNull(), F.lit(0)).otherwise(F.size(r))
    n_null = F.when(r.isNull(), F.lit(0)).otherwise(F.size(F.filter(r, lambda x: x["rating"].isNull())))
    n_rep = F.when(r.isNull(), F.lit(0)).otherwise(
        F.size(F.filter(r, lambda x, i: F.coalesce(F.array_contains(F.slice(ids, 1, i), x["productID"]), F.lit(False))))
    )
    in_order = F.forall(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: (i > n) | (F.element_at(r, i - 1)["rating"] >= F.element_at(r, i)["rating"]),
    )
    sorted_ = F.when(r.isNull(), F.lit(False)).when(n_null > 0, F.lit(False)).when(n <= 1, F.lit(True)).otherwise(in_order)
    return rec_lists.dropDuplicates().select(
        USER, "generated_at", r.isNull().alias("is_null"), n.cast("int").alias("n_items"),
        n_null.cast("int").alias("n_null_scores"), n_rep.cast("int").alias("n_repeated"), sorted_.alias("is_sorted"),
    )


def exclude_seen(lists: DataFrame, train: DataFrame, item: str = "asin") -> DataFrame:
    """Drop from each reader's ranked list the books of their train pairs,
    keeping order and renumbering positions 1..m.

    The lists are flattened and anti-joined on (reader, book) with the train
    pairs; the renumbering window covers one list (at most ``k`` rows).
    """
    flat = lists.select(USER, F.posexplode("recommendations").alias("pos", "e")).select(
        USER, "pos", F.col("e.productID").alias("productID"), F.col("e.rating").alias("rating")
    )
    seen = train.select(F.col(USER), F.col(item).alias("productID"))
    kept = flat.join(seen, [USER, "productID"], "left_anti")
    w = Window.partitionBy(USER).orderBy("pos")
    return kept.select(USER, F.row_number().over(w).cast("int").alias("position"), "productID", "rating")
