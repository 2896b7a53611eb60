"""Rows that are easily lost, doubled or changed; all of them are made up for the tests."""

import os
import random

from pyspark.sql import functions as F
from shelfwise.operators import ratings as R
from shelfwise.operators.split import random_split
from shelfwise.plans import als as PA
from shelfwise.plans import inputs
from shelfwise.plans import lists as PL
from shelfwise.sources.csv_files import read_csv, write_csv
from shelfwise.streaming import review_stream as RS


def test_reviews_a_microsecond_apart_both_count(spark):
    rows = [("r", "b", 4.0, 1, t) for t in ("2015-01-01 00:00:00.000001", "2015-01-01 00:00:00.000002", "2015-01-01 00:00:00.000002")]
    reviews = spark.createDataFrame(rows, "reviewerID string, asin string, overall double, unixReviewTime bigint, t string").withColumn("t", F.col("t").cast("timestamp"))
    assert R.review_ratings(reviews).count() == 2


def test_jobs_scan_the_reviews_once(spark, odd_dir):
    ratings, split = inputs.rated(spark, odd_dir)
    for df in (ratings, split, PL.popularity_ranking_metrics(spark, odd_dir), PL.ranking_eval_set(spark, odd_dir)):
        assert not any("/reviews.parquet" in f for f in df.inputFiles())


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    schema = "id string, x string, n int"
    rows = [(" a ", 'q"u,o"te', 1), ("", None, None), ("line\nbreak", "\ttab ", 2), (None, "", 3), ("back\\slash", "'", 4)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "t"))
    assert sorted(map(repr, map(tuple, read_csv(spark, str(tmp_path / "t"), schema).collect()))) == sorted(map(repr, rows))


def test_random_split_has_each_pair_once(spark):
    pairs = spark.range(5000).select(F.col("id").cast("string").alias("reviewerID"), F.lit("b").alias("asin"))
    got = random_split(pairs, 0.2, seed=3)
    assert got.count() == got.select("reviewerID").distinct().count() == 5000
    assert 800 < got.where("split = 'test'").count() < 1200


def test_unfinished_attempt_of_a_batch_is_not_read(spark, tmp_path):
    lines = [(i, "f", f'{{"reviewerID": "r{i}", "asin": "b", "overall": 4.0, "unixReviewTime": {i}}}', None) for i in range(20)]
    batch = spark.createDataFrame(lines, "offset bigint, file_name string, line string, arrived_at timestamp")
    out = str(tmp_path / "out")
    RS.process_batch(batch, 0, out, keep_latest=True)
    for table in ("reviews", "seen", "latest/rows", "latest/index"):
        (attempt,) = os.listdir(f"{out}/{table}/batch_id=0")
        os.remove(f"{out}/{table}/batch_id=0/{attempt}/_SUCCESS")
    RS.process_batch(batch, 0, out, keep_latest=True)
    assert RS.ingested_reviews(spark, out).count() == RS.latest_reviews(spark, out).count() == 20


def test_small_grid_and_sweep(spark, odd_dir):
    grid = PA.als_cross_validate(spark, odd_dir, ranks=(1, 2), max_iters=(2,), reg_params=(0.5,)).collect()
    assert len(grid) == 2 and sum(r.is_best for r in grid) == 1
    assert min(grid, key=lambda r: r.avg_rmse).is_best
    sweep = PA.als_rank_sweep(spark, odd_dir, ranks=(1, 3)).collect()
    assert sorted(r["rank"] for r in sweep) == [1, 3]
    assert all(0 <= r.recall_at_5 <= r.recall_at_10 <= r.recall_at_50 <= 1 for r in sweep)


def test_factor_model_on_the_text_export(spark, odd_dir):
    row = PA.csv_als_evaluate_job(spark, odd_dir).first()
    assert row.n_train_pairs + row.n_test_pairs <= row.n_rows
    assert 0 < row.n_scored <= row.n_test_pairs and 0 < row.rmse < 5
