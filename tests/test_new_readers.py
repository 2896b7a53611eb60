"""Readers whom the model has not seen, and the model as it would have run live."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import foldin
from shelfwise.plans import als as PA
from shelfwise.plans import ratings as PR


def least_squares(f: np.ndarray, r: np.ndarray, reg: float) -> np.ndarray:
    """The best non-negative vector, tried for every set of positive entries."""
    best, low = np.zeros(f.shape[1]), (r**2).sum()
    for size in range(1, f.shape[1] + 1):
        for used in map(list, combinations(range(f.shape[1]), size)):
            x = np.zeros(f.shape[1])
            x[used] = np.linalg.solve(f[:, used].T @ f[:, used] + reg * len(r) * np.eye(size), f[:, used].T @ r)
            cost = ((r - f @ x) ** 2).sum() + reg * len(r) * (x**2).sum()
            if (x >= 0).all() and cost < low:
                best, low = x, cost
    return best


def test_vectors_and_lists_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(foldin, "BLOCK_READERS", 7)
    monkeypatch.setattr(foldin, "BLOCK_BOOKS", 11)
    monkeypatch.setattr(foldin, "SCORES", 30)
    rng = np.random.default_rng(1)
    vectors = {f"k{i:02d}": np.maximum(rng.normal(0.3, 1, 4), 0).astype(np.float32) for i in range(40)}
    vectors["k07"] = vectors["k31"] = vectors["k02"]  # equal scores
    vectors["k09"][:] = 0
    rated = {f"r{u}": {str(b): float(rng.integers(1, 6)) for b in rng.choice(sorted(vectors), rng.integers(1, 9), False)} for u in range(30)}
    rated["most"] = {b: 4.0 for b in sorted(vectors)[3:]}
    rated["zero"] = {"k09": 5.0}
    rated["lost"] = {"unknown": 5.0}
    pairs = spark.createDataFrame([(u, b, r) for u, x in rated.items() for b, r in x.items()], "reviewerID string, asin string, rating double")
    books = spark.createDataFrame([(b, v.tolist()) for b, v in vectors.items()], "asin string, vector array<float>")
    readers = foldin.reader_vectors(pairs, books, 0.09)
    got = {r.reviewerID: r for r in readers.collect()}
    assert set(got) == set(rated) - {"lost"}
    lists = {r.reviewerID: r.recommendations for r in foldin.best_books(readers, books, pairs, 6).collect()}
    for reader, row in got.items():
        own = rated[reader]
        want = least_squares(np.array([vectors[b] for b in own], float), np.array(list(own.values())), 0.09)
        assert row.n_pairs == len(own)
        assert np.allclose(row.vector, want, atol=1e-7)
        scores = {b: np.float32(v.astype(float) @ np.array(row.vector)) for b, v in vectors.items() if b not in own}
        best = sorted(scores, key=lambda b: (-scores[b], b))[:6]
        assert [e.productID for e in lists[reader]] == best
        assert [e.rating for e in lists[reader]] == pytest.approx([scores[b] for b in best])


def test_every_new_reader_gets_a_list(spark, sf_dir):
    split = PR.train_test_split(spark, sf_dir).collect()
    known = {r.asin for r in split if r.split == "train"}
    old = {r.reviewerID for r in split if r.split == "train"}
    own = {}
    for r in split:
        if r.reviewerID not in old and r.asin in known:
            own.setdefault(r.reviewerID, set()).add(r.asin)
    got = PA.recommend_to_new_readers(spark, sf_dir)
    assert [f.dataType.simpleString() for f in got.schema] == ["string", "bigint", "array<struct<productID:string,rating:float>>"]
    rows = got.collect()
    assert {r.reviewerID: r.n_pairs for r in rows} == {u: len(b) for u, b in own.items()} and len(rows) == len(own)
    for r in rows:
        ids, scores = zip(*r.recommendations, strict=True)
        assert len(set(ids)) == min(20, len(known - own[r.reviewerID])) and set(ids) <= known - own[r.reviewerID]
        assert list(scores) == sorted(scores, reverse=True) and scores[-1] >= 0


def test_backtest_uses_only_what_had_arrived(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/reviews.parquet").dropDuplicates().where("overall between 1 and 5").select("reviewerID", "asin", "overall", "unixReviewTime", F.unix_micros("ingested_at").alias("at")).collect()
    mean = lambda x: sum(x) / len(x)
    for got in PA.als_yearly_backtest(spark, sf_dir, years=[2014, 2017]).collect():
        begin, end = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc).timestamp() for y in (got.year, got.year + 1))
        train, test = {}, {}
        for r in rows:
            if r.unixReviewTime < begin and r.at < begin * 1e6:
                train.setdefault((r.reviewerID, r.asin), []).append(r.overall)
            elif begin <= r.unixReviewTime < end:
                test.setdefault((r.reviewerID, r.asin), []).append(r.overall)
        test = {k: mean(v) for k, v in test.items() if k not in train}
        readers, books = {}, {b for _, b in train}
        for (u, _), v in train.items():
            readers.setdefault(u, []).append(mean(v))
        errors = [(r - mean(readers[u])) ** 2 for (u, b), r in test.items() if u in readers and b in books]
        assert (got.n_train_pairs, got.n_test_pairs, got.n_scored) == (len(train), len(test), len(errors))
        assert got.baseline_rmse == pytest.approx(mean(errors) ** 0.5)
        assert 0 < got.rmse < 5


def test_backtest_of_a_year_without_reviews(spark, sf_dir):
    assert [tuple(r)[0:4:3] + tuple(r)[4:] for r in PA.als_yearly_backtest(spark, sf_dir, years=[1999]).collect()] == [(1999, 0, None, None)]
