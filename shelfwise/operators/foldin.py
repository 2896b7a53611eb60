"""Recommending to readers whom a fitted factor model has not seen.

The book vectors stay as they are.  A new reader's vector is the non-negative
one that best explains their own ratings, with the regularisation of the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ratings import ITEM, USER
from shelfwise.operators.reclists import sort_by_score

#: Readers and books that are scored against each other in one task, give or take what a hash deals to it.
BLOCK_READERS, BLOCK_BOOKS = 2048, 8192
#: Scores that are held at once.
SCORES = 2_000_000


def nonnegative_minimum(gram: np.ndarray, target: np.ndarray, tolerance: float = 1e-12) -> np.ndarray:
    """For each row the x >= 0 with the least x·gram·x - 2 target·x, by coordinate descent.

    The matrices are positive definite, so there is one minimum and every sweep
    comes closer to it.
    """
    x = np.zeros_like(target)
    step = np.ones_like(target)
    while len(x) and np.abs(step).max() > tolerance * max(1.0, np.abs(x).max()):
        before = x.copy()
        for k in range(x.shape[1]):
            rest = target[:, k] - (gram[:, k] * x).sum(axis=1) + gram[:, k, k] * x[:, k]
            x[:, k] = np.maximum(rest / gram[:, k, k], 0)
        step = x - before
    return x


def reader_vectors(pairs: DataFrame, books: DataFrame, reg: float) -> DataFrame:
    """reviewerID, n_pairs and vector of every reader with a rating on one of ``books`` (asin, vector).

    The vector minimises the squared errors of the reader's n ratings plus
    ``reg`` * n times its squared length.  Its equations are sums over the
    ratings, added up before they are shuffled, so no reader's ratings meet in
    one task.
    """
    rank = len(books.select("vector").first()[0])
    products = F.flatten(F.transform("vector", lambda x: F.transform("vector", lambda y: x * y)))
    targets = F.transform("vector", lambda x: x * F.col("rating"))
    rated = pairs.join(books, ITEM).select(USER, array_to_vector(F.concat(products, targets).cast("array<double>")).alias("v"))
    sums = rated.groupBy(USER).agg(F.count(F.lit(1)).alias("n_pairs"), Summarizer.sum(F.col("v")).alias("v"))

    def solve(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                v, n = np.stack(part["v"]), part["n_pairs"].to_numpy()
                gram = v[:, : rank * rank].reshape(-1, rank, rank) + reg * n[:, None, None] * np.eye(rank)
                yield part[[USER, "n_pairs"]].assign(vector=list(nonnegative_minimum(gram, v[:, rank * rank :])))

    return sums.withColumn("v", vector_to_array("v")).mapInPandas(solve, f"{USER} string, n_pairs bigint, vector array<double>")


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest scores of each row above minus infinity; equal ones by column."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def best_books(readers: DataFrame, books: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """reviewerID and recommendations: the ``k`` books with the highest product of vectors for each reader.

    Books of ``seen`` (reviewerID, asin) are left out.  Equal scores go to the
    smaller id.  Blocks of readers meet blocks of books, and each block gives
    ``k`` candidates a reader, so neither side is ever held whole.
    """
    readers, books = readers.select(USER, "vector"), books.select(ITEM, F.col("vector").cast("array<double>").alias("vector"))
    n_i = -(-readers.count() // BLOCK_READERS) or 1
    n_j = -(-books.count() // BLOCK_BOOKS) or 1
    i, j = (F.pmod(F.xxhash64(key), F.lit(n)).cast("int") for key, n in ((USER, n_i), (ITEM, n_j)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None)
    rows = (
        readers.select(i.alias("i"), every(n_j).alias("j"), USER, none.cast("string").alias(ITEM), "vector")
        .unionByName(books.select(every(n_i).alias("i"), j.alias("j"), none.cast("string").alias(USER), ITEM, "vector"))
        .unionByName(seen.join(readers.select(USER), USER).select(i.alias("i"), j.alias("j"), USER, ITEM, none.cast("array<double>").alias("vector")))
    )

    def score(block: pd.DataFrame) -> pd.DataFrame:
        is_reader, is_book = block[ITEM].isna(), block[USER].isna()
        who, what, rated = block[is_reader], block[is_book].sort_values(ITEM), block[~is_reader & ~is_book]
        if who.empty or what.empty:
            return pd.DataFrame(columns=[USER, "productID", "rating"])
        x, f = np.stack(who["vector"]), np.stack(what["vector"]).T
        row, column = pd.Index(who[USER]).get_indexer(rated[USER]), pd.Index(what[ITEM]).get_indexer(rated[ITEM])
        row, column = row[column >= 0], column[column >= 0]
        parts, size = [], max(1, SCORES // f.shape[1])
        for a in range(0, len(x), size):
            scores = (x[a : a + size] @ f).astype(np.float32)
            here = (row >= a) & (row < a + size)
            scores[row[here] - a, column[here]] = -np.inf
            r, c = _best(scores, k)
            parts.append(pd.DataFrame({USER: who[USER].to_numpy()[r + a], "productID": what[ITEM].to_numpy()[c], "rating": scores[r, c]}))
        return pd.concat(parts)

    found = rows.groupBy("i", "j").applyInPandas(score, f"{USER} string, productID string, rating float")
    place = F.row_number().over(Window.partitionBy(USER).orderBy(F.desc("rating"), "productID"))
    top = found.withColumn("n", place).where(F.col("n") <= k)
    return top.groupBy(USER).agg(sort_by_score(F.collect_list(F.struct("productID", "rating"))).alias("recommendations"))
