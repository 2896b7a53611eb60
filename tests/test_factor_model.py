"""Factor-model jobs checked by their laws against brute force on one fitted model,
plus the approximate counts and the seeded random split."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import als as A
from shelfwise.plans import als as PA
from shelfwise.plans import ratings as PR

REL = 1e-5


@pytest.fixture(scope="module")
def fitted(spark, sf_dir):
    prep = PA.prepare(spark, sf_dir)
    model = A.fit(prep.train, A.AlsParams(rank=5))
    factors = A.factors(model, prep.dictionary).cache()
    return prep, model, factors


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _keys(df):
    return sorted((r[0], r[1]) for r in df.select("reviewerID", "asin").collect())


def _close(a, b):
    return math.isclose(a, b, rel_tol=REL, abs_tol=1e-6)


def test_factors_cover_exactly_the_train_ids(spark, sf_dir, fitted):
    _, _, factors = fitted
    train = PR.train_test_split(spark, sf_dir).where(F.col("split") == "train")
    for kind, col in (("user", "reviewerID"), ("item", "asin")):
        got = [r[0] for r in factors.where(F.col("kind") == kind).select("id").collect()]
        assert len(got) == len(set(got))
        assert set(got) == {r[0] for r in train.select(col).distinct().collect()}
    assert factors.where(F.exists("features", lambda x: x < 0)).count() == 0
    assert factors.where(F.size("features") != 5).count() == 0


def test_scores_are_dot_products_of_warm_pairs(spark, sf_dir, fitted):
    prep, model, factors = fitted
    scored = A.score_pairs(model, prep.warm).select("reviewerID", "asin", "prediction")
    assert _keys(scored) == _keys(PR.drop_cold_start_pairs(spark, sf_dir))
    u = factors.where("kind = 'user'").select(F.col("id").alias("reviewerID"), F.col("features").alias("fu"))
    i = factors.where("kind = 'item'").select(F.col("id").alias("asin"), F.col("features").alias("fi"))
    rows = scored.join(u, "reviewerID").join(i, "asin").select("prediction", _dot("fu", "fi").alias("dot")).collect()
    assert rows and all(r[0] >= 0 and _close(r[0], r[1]) for r in rows)


def test_top50_lists_match_brute_force(spark, fitted):
    prep, model, factors = fitted
    recs = A.recommend(model, prep.dictionary, 50)
    n_items = factors.where("kind = 'item'").count()
    u = factors.where("kind = 'user'").select(F.col("id").alias("reviewerID"), F.col("features").alias("fu"))
    i = factors.where("kind = 'item'").select(F.col("id").alias("asin"), F.col("features").alias("fi"))
    # every reader-book score: small at this size, and exactly what the lists must agree with
    every = u.crossJoin(i).select("reviewerID", "asin", _dot("fu", "fi").alias("score"))
    best = {}
    for r in every.collect():
        best.setdefault(r[0], []).append((r[2], r[1]))
    lists = {r[0]: [(e["productID"], e["rating"]) for e in r[1]] for r in recs.collect()}
    assert set(lists) == set(best)
    for user, entries in lists.items():
        assert len(entries) == min(50, n_items)
        ids = [p for p, _ in entries]
        assert len(ids) == len(set(ids))
        scores = [s for _, s in entries]
        assert all(a >= b - 1e-6 for a, b in zip(scores, scores[1:]))
        exact = {a: s for s, a in best[user]}
        assert all(_close(s, exact[p]) for p, s in entries)
        last = scores[-1]
        missed = [a for s, a in best[user] if s > last * (1 + REL) + 1e-6 and a not in set(ids)]
        assert not missed


def test_save_and_load_score_alike(spark, sf_dir):
    out = PA.als_save_and_load(spark, sf_dir)
    assert out.columns == ["reviewerID", "asin", "prediction_saved", "prediction_loaded"]
    assert out.where(~F.col("prediction_saved").eqNullSafe(F.col("prediction_loaded"))).count() == 0
    assert _keys(out) == _keys(PR.drop_cold_start_pairs(spark, sf_dir))


def test_evaluate_job_row(spark, sf_dir):
    row = PA.als_evaluate_job(spark, sf_dir).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["rank"], r["max_iter"], r["reg_param"]) == (1, 10, 0.5)
    assert r["n_scored"] == PR.drop_cold_start_pairs(spark, sf_dir).count()
    for m in ("map", "recall_at_5", "recall_at_10", "recall_at_50", "ndcg"):
        assert 0.0 <= r[m] <= 1.0
    assert r["recall_at_5"] <= r["recall_at_10"] <= r["recall_at_50"]


def test_approximate_counts_within_two_percent(spark, sf_dir):
    got = PR.approx_distinct_counts(spark, sf_dir).first()
    ratings = PR.review_ratings(spark, sf_dir)
    exact = {
        "approx_users": ratings.select("reviewerID").distinct().count(),
        "approx_items": ratings.select("asin").distinct().count(),
        "approx_pairs": ratings.select("reviewerID", "asin").distinct().count(),
    }
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.02 * n, (k, got[k], n)


def test_random_split_assigns_every_pair_once(spark, sf_dir):
    out = PR.random_split_80_20(spark, sf_dir)
    n = PR.user_item_ratings(spark, sf_dir).count()
    assert out.count() == n
    assert out.select("reviewerID", "asin").distinct().count() == n
    n_test = out.where(F.col("split") == "test").count()
    assert abs(n_test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert {r[0] for r in out.select("split").distinct().collect()} <= {"train", "test"}


def test_fits_of_a_cross_validation_delete_their_shuffle_files(spark, monkeypatch):
    tuned = []

    class Watched(A.CrossValidator):
        def _fit(self, dataset):
            tuned.append(self.getEstimator())
            return super()._fit(dataset)

    monkeypatch.setattr(A, "CrossValidator", Watched)
    rows = [(u, i, float((u + i) % 5 + 1), (u * 7 + i) % 3) for u in range(9) for i in range(8)]
    data = spark.createDataFrame(rows, "user_idx int, item_idx int, rating double, fold int")
    scores, _ = A.cross_validate(data, [A.AlsParams(1, 2, 0.5)])
    assert len(scores) == 1
    assert tuned[0].getCheckpointInterval() == 1  # the files go at each checkpoint
    assert spark.sparkContext.getCheckpointDir()
