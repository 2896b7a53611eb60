"""Blended estimates, and the model of choices, on made-up ratings."""

import numpy as np
import pytest

from shelfwise.operators import als as A
from shelfwise.operators.split import hold_out_fold, kfold_assign, train_pairs
from shelfwise.plans import als as PA
from shelfwise.plans import inputs

RNG = np.random.default_rng(6)


def test_choices_weigh_every_cell(spark):
    """Each reader's vector is the best one for the books' vectors, over all books and not only the rated ones."""
    ratings = {(u, i): float(RNG.integers(1, 6)) for u in range(25) for i in RNG.choice(15, RNG.integers(1, 7), False).tolist()}
    rows = spark.createDataFrame([(*p, r) for p, r in ratings.items()], "user_idx int, item_idx int, rating double")
    model = A.fit(rows, A.AlsParams(3, 10, 0.5, choices=True))
    books = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    y = np.array(list(books.values()))
    for reader in model.userFactors.collect():
        r = np.array([ratings.get((reader.id, i), 0.0) for i in books])
        x, c = np.array(reader.features), 1 + r
        slope = (y.T * c) @ (y @ x - (r > 0)) + 0.5 * (r > 0).sum() * x
        assert (x >= 0).all() and (slope > -1e-3).all() and np.abs(slope[x > 0]).max(initial=0) < 1e-3


def test_held_out_fold_is_that_of_the_cross_validation(spark, sf_dir):
    split = inputs.split(spark, sf_dir)
    folds = {(r.reviewerID, r.asin): r.fold for r in kfold_assign(train_pairs(split)).collect()}
    assert {(r.reviewerID, r.asin): r.split == "test" for r in hold_out_fold(split).collect()} == {p: f == 0 for p, f in folds.items()}


def test_best_rank_is_refitted_and_tested(spark, sf_dir):
    rows = {r["rank"]: r for r in PA.choice_model_job(spark, sf_dir, ranks=(5, 1)).collect()}
    assert set(rows) == {1, 5}
    best = min(rows.values(), key=lambda r: (-r.recall_at_50, r["rank"]))
    assert [r["rank"] for r in rows.values() if r.is_best] == [best["rank"]]
    assert all((r.test_recall_at_50 is not None) == r.is_best and 0 < r.recall_at_50 <= 1 for r in rows.values())
