"""Ties at the end of recommendation lists, and neighbours of readers of a best-seller; rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import als as A


class Factors:
    """A fitted model's factors and lists, with ties at the cut broken against the order of ids."""

    def __init__(self, spark, users, books):
        schema = "id int, features array<float>"
        self.userFactors = spark.createDataFrame(list(enumerate(users)), schema)
        self.itemFactors = spark.createDataFrame(list(enumerate(books)), schema)
        self.scores = np.array(users, np.float32) @ np.array(books, np.float32).T
        self.spark = spark

    def recommendForAllUsers(self, k):
        rows = [(u, [(i, float(s[i])) for i in sorted(range(len(s)), key=lambda i: (-s[i], -i))[:k]]) for u, s in enumerate(self.scores)]
        return self.spark.createDataFrame(rows, "user_idx int, recommendations array<struct<item_idx:int,rating:float>>")


@pytest.mark.parametrize("k", [1, 3, 5, 20])
def test_ties_go_to_the_smallest_ids(spark, k):
    users = [[0.0, 0.0], [1.0, 0.0], [0.0, 2.0], [1.0, 1.5]]
    books = [[1.0, 0.0], [0.0, 0.0], [2.0, 1.0], [2.0, 1.0], [0.0, 3.0], [2.0, 1.0], [0.0, 0.0], [0.0, 4.0], [2.0, 1.0]]
    model = Factors(spark, users, books)
    names = [f"b{i}" for i in (4, 8, 3, 7, 1, 0, 2, 5, 6)]
    ids = [("user", f"u{i}", i) for i in range(len(users))] + [("item", n, i) for i, n in enumerate(names)]
    got = A.recommend(model, spark.createDataFrame(ids, "kind string, id string, idx int"), k)
    lists = {r[0]: [tuple(e) for e in r[1]] for r in got.collect()}
    for u, scores in enumerate(model.scores):
        assert lists[f"u{u}"] == sorted(zip(names, map(float, scores), strict=True), key=lambda x: (-x[1], x[0]))[:k]
