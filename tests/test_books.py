"""Fair ratings and books read together, against brute force on made-up ratings."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import co_reading
from shelfwise.operators.fairness import fair_levels

RNG = random.Random(4)


def made_up_ratings() -> dict[tuple[str, str], float]:
    """A best-seller, a reader of everything, ids that differ in case, and readers apart from all others."""
    books = [f"k{i:02d}" for i in range(30)]
    pairs = {(f"r{r}", b) for r in range(40) for b in RNG.sample(books, RNG.randint(1, 5))}
    pairs |= {(f"r{r}", "hot") for r in range(40)} | {("all", b) for b in books} | {("R1", "K01"), ("R1", "hot"), ("apart", "alone"), ("apart", "too")}
    return {p: RNG.choice([1.0, 2.0, 3.5, 4.0, 5.0]) for p in sorted(pairs)}


def table(spark, rated):
    return spark.createDataFrame([(*p, r) for p, r in rated.items()], "reviewerID string, asin string, rating double")


@pytest.mark.parametrize("book_rows", [100_000, 7])
def test_fair_ratings_solve_the_whole_problem(spark, book_rows):
    rated = made_up_ratings()
    ids = sorted({("user", u) for u, _ in rated} | {("item", b) for _, b in rated})
    a = np.zeros((len(rated), len(ids)))
    for row, (u, b) in enumerate(rated):
        a[row, ids.index(("user", u))] = a[row, ids.index(("item", b))] = 1
    r = np.array(list(rated.values()))
    want = r.mean() + np.linalg.solve(a.T @ a + 0.5 * np.eye(len(ids)), a.T @ (r - r.mean()))
    got = {(x.kind, x.id): x for x in fair_levels(table(spark, rated), book_rows=book_rows).collect()}
    assert sorted(got) == ids
    for i, key in enumerate(ids):
        mine = r[a[:, i] > 0]
        assert got[key].fair_rating == pytest.approx(want[i], abs=2e-8)
        assert (got[key].n_pairs, got[key].mean_rating) == (len(mine), pytest.approx(mine.mean()))


def test_no_ratings_no_levels(spark):
    assert fair_levels(table(spark, made_up_ratings()).limit(0)).count() == 0


@pytest.mark.parametrize("block", [512, 4])
def test_books_read_together(spark, monkeypatch, block):
    monkeypatch.setattr(co_reading.common_readers, "__defaults__", (block,))
    rated = made_up_ratings()
    readers = {b: {u for u, c in rated if c == b} for _, b in rated}
    n = len({u for u, _ in rated})

    def score(a: str, b: str) -> float:
        x, y = readers[a], readers[b]
        groups = [(len(x & y), len(x) * len(y)), (len(x - y), len(x) * (n - len(y))), (len(y - x), (n - len(x)) * len(y)), (n - len(x | y), (n - len(x)) * (n - len(y)))]
        return 2 * sum(o * math.log(o * n / e) for o, e in groups if o)

    want = []
    for a in readers:
        tied = [(-round(score(a, b), 9), b) for b in readers if b != a and len(readers[a] & readers[b]) * n > len(readers[a]) * len(readers[b])]
        want += [(a, b, i, len(readers[a] & readers[b]), pytest.approx(-s, abs=1e-8)) for i, (s, b) in enumerate(sorted(tied)[:5], 1)]
    got = sorted(map(tuple, co_reading.also_read(table(spark, rated), 5).collect()), key=lambda x: (x[0], x[2]))
    assert got == sorted(want, key=lambda x: (x[0], x[2]))


def test_reasons_are_liked_books_with_common_readers(spark):
    rated = made_up_ratings()
    readers = {b: {u for u, c in rated if c == b} for _, b in rated}
    listed = [(u, i, b) for u in ("r1", "r2", "all", "apart", "guest") for i, b in enumerate(["hot", "k03", "new", "alone"], 1)]
    want = []
    for u, i, b in listed:
        found = []
        for v, c in rated:
            both = len(readers[c] & readers.get(b, set()))
            if v == u and c != b and rated[v, c] >= 3.5 and both:
                found.append((-both / len(readers[c]), -both, c))
        share, both, c = min(found, default=(None, None, None))
        want.append((u, i, b, c, both and -both, share and -share))
    rows = spark.createDataFrame(listed, "reviewerID string, position int, productID string")
    assert sorted(map(tuple, co_reading.list_reasons(rows, table(spark, rated)).collect())) == sorted(want)


def test_pairs_of_books_are_counted_without_a_shuffle(spark):
    rows = table(spark, made_up_ratings())
    side = lambda x: rows.selectExpr("reviewerID", f"hash(asin) AS {x}")
    counted = co_reading.common_readers(side("a"), side("b"), F.col("a") != F.col("b"), 4)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan[:plan.index("Generate")]
