"""Rating cores, filled-up lists and the reach of lists against brute force, on made-up ratings."""

import random
from itertools import combinations

import pytest

from shelfwise.operators.cores import rating_core
from shelfwise.operators.publishing import fill_lists, publish
from shelfwise.operators.reach import reach_report

RNG = random.Random(2)


def chain(n: int) -> set[tuple[str, str]]:
    """Pairs that fall away one after the other, from one end: all have two but the first."""
    return {(f"u{i}", f"b{i + d}") for i in range(n) for d in (0, 1)}


@pytest.mark.parametrize("least", [2, 5])
def test_core_is_what_repeated_removal_leaves(spark, least):
    pairs = {(f"r{min(RNG.randint(0, 90), RNG.randint(0, 90))}", f"k{min(RNG.randint(0, 60), RNG.randint(0, 60))}") for _ in range(600)}
    pairs |= chain(9) | {("hot", f"k{i}") for i in range(60)} | {("R1", "k1")}
    left = set(pairs)
    while True:
        count = lambda at: {k: sum(p[at] == k for p in left) for k in {p[at] for p in left}}
        users, books = count(0), count(1)
        kept = {(u, b) for u, b in left if users[u] >= least and books[b] >= least}
        if kept == left:
            break
        left = kept
    rows = spark.createDataFrame([(u, b, float(len(u))) for u, b in sorted(pairs)], "reviewerID string, asin string, rating double")
    got = rating_core(rows, least)
    assert sorted(map(tuple, got.collect())) == sorted((u, b, float(len(u)), users[u], books[b]) for u, b in left)
    assert sorted(map(tuple, rating_core(got.select("reviewerID", "asin", "rating"), least).collect())) == sorted(map(tuple, got.collect()))


def test_core_may_be_empty(spark):
    pairs = spark.createDataFrame(sorted(chain(6)), "reviewerID string, asin string")
    assert rating_core(pairs, 3).count() == 0
    assert rating_core(pairs.limit(0)).count() == 0


@pytest.mark.parametrize("ranks", [1000, 4])
def test_lists_are_filled_with_the_most_popular_unrated_books(spark, monkeypatch, ranks):
    monkeypatch.setattr("shelfwise.operators.publishing.RANKS", ranks)
    books = [f"k{i:02d}" for i in range(40)]
    rated = {(f"r{r}", b) for r in range(25) for b in RNG.sample(books, RNG.randint(1, 12))}
    rated |= {("all", b) for b in books} | {("most", b) for b in books if b not in ("k03", "k30", "k31")}
    rated |= {("half", b) for b in books[:20]}
    lists = {f"r{r}": [RNG.choice([None, "new", *books]) for _ in range(RNG.randint(0, 14))] for r in range(12)}
    lists = {r: list(dict.fromkeys(x)) for r, x in lists.items()} | {"guest": ["k05"], "none": None, "all": ["k01", "x"]}
    popular = sorted({b for _, b in rated}, key=lambda b: (-sum(b == c for _, c in rated), b))
    want = []
    for reader in {r for r, _ in rated} | set(lists):
        own = [(b, "model") for b in lists.get(reader) or [] if b]
        own += [(b, "popular") for b in popular if b not in dict(own)]
        own = [x for x in own if (reader, x[0]) not in rated][:10]
        want += [(reader, i, *x) for i, x in enumerate(own, 1)]
    stored = [(r, x and [(b, 1.0) for b in x]) for r, x in lists.items()]
    stored = spark.createDataFrame(stored, "reviewerID string, recommendations array<struct<productID:string,rating:float>>")
    got = fill_lists(stored, spark.createDataFrame(sorted(rated), "reviewerID string, asin string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_publishing_replaces_what_readers_see(spark):
    publish(spark.range(3), "shown_rows")
    before = spark.table("shown_rows").inputFiles()
    assert publish(spark.range(5), "shown_rows").count() == spark.table("shown_rows").count() == 5
    assert spark.read.parquet(*before).count() == 3


def test_overlap_equals_that_of_all_pairs(spark):
    lists = {f"r{i}": [RNG.choice([None, "k1", *map(str, range(30))]) for _ in range(RNG.randint(0, 9))] for i in range(20)}
    sets = [s for s in ({b for b in x if b} for x in lists.values()) if s]
    rows = spark.createDataFrame([(r, [(b, None) for b in x]) for r, x in lists.items()], "reviewerID string, recommendations array<struct<productID:string,rating:float>>")
    catalogue = spark.createDataFrame([("k1",), ("k1",), ("3",), ("unlisted",)], "asin string")
    got = reach_report(rows, catalogue, spark.createDataFrame([("k1",), ("gone",)], "asin string")).first()
    every = list(combinations(sets, 2))
    n, books = sum(map(len, sets)), set().union(*sets)
    assert tuple(got)[:3] == (len(sets), n, len(books))
    assert got.coverage == len(books & {"k1", "3", "unlisted"}) / 3
    assert got.popular_share == sum("k1" in s for s in sets) / n
    assert got.mean_overlap == pytest.approx(sum(len(a & b) for a, b in every) / len(every))
    assert tuple(reach_report(rows.limit(0), catalogue.limit(0), catalogue).first()) == (0, 0, 0, None, None, None)
