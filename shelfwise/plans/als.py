"""Jobs of the factor model: fit, score, recommend, evaluate, tune, sweep, save/load."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import als as A
from shelfwise.operators import ranking as K
from shelfwise.operators import ratings as R
from shelfwise.operators.baselines import warm_test_pairs
from shelfwise.operators.encode import frequency_index
from shelfwise.operators.foldin import best_books, reader_vectors
from shelfwise.operators.reclists import exclude_seen
from shelfwise.operators.split import hold_out_fold, kfold_assign, test_pairs, train_pairs
from shelfwise.plans import inputs
from shelfwise.plans.ingest import export_ratings, ingest_lines, rating_csv
from shelfwise.sources.review_lines import read_line_files
from shelfwise.sources.workspace import new_run_dir, write_parquet

USER, ITEM = "reviewerID", "asin"

#: Parameter grid of the tuning job: rank x iterations x regularisation (36 points).
GRID_RANKS = (1, 20, 40)
GRID_MAX_ITERS = (1, 5, 10)
GRID_REG_PARAMS = (0.05, 0.5, 0.8, 0.9)
#: The years that the backtest looks back on.
BACKTEST_YEARS = range(2014, 2019)
#: Ranks of the rank sweep, each run with 10 iterations and regularisation 0.5.
SWEEP_RANKS = (1, 5, 10, 20, 40, 100)


@dataclass
class Prepared:
    """Rating rows, split, id dictionary and encoded train / warm test pairs of one data folder."""

    ratings: DataFrame
    split: DataFrame
    dictionary: DataFrame
    train: DataFrame
    warm: DataFrame


def prepare_ratings(ratings: DataFrame) -> Prepared:
    """Encode the ids of rating rows ``(reviewerID, asin, rating)`` by frequency and split their pairs.

    ``ratings`` should be a written table, as it is read several times.  The
    encoded pairs are written too, since every iteration of a fit reads them.
    """
    split = inputs.split_of(ratings)
    dictionary = frequency_index(ratings).select("kind", "id", "idx")
    root = new_run_dir(ratings.sparkSession, "als_pairs")
    train = write_parquet(A.encode_pairs(train_pairs(split).select(USER, ITEM, "rating"), dictionary), f"{root}/train")
    warm = write_parquet(A.encode_pairs(warm_test_pairs(split), dictionary), f"{root}/warm")
    return Prepared(ratings, split, dictionary, train, warm)


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """The reviews of a data folder, ready for the factor model."""
    return prepare_ratings(inputs.stored_ratings(spark, data_dir))


def save_model(model: ALSModel, path: str) -> None:
    """Save the model to ``path``, replacing an earlier model there."""
    model.write().overwrite().save(path)


def _scored(model: ALSModel, prep: Prepared) -> DataFrame:
    return A.score_pairs(model, prep.warm).select(USER, ITEM, "rating", F.col("prediction").cast("float"))


def _ranking_row(model: ALSModel, prep: Prepared, recs: DataFrame) -> DataFrame:
    ranked = exclude_seen(recs, train_pairs(prep.split))
    return K.summarize(K.per_user_metrics(recs, ranked, prep.split, prep.ratings))


def evaluate(prep: Prepared, params: A.AlsParams, out_dir: str) -> DataFrame:
    """Fit, save, score, recommend 50, write the lists; one metric row."""
    model = A.fit(prep.train, params)
    save_model(model, f"{out_dir}/model")
    err = A.rmse(_scored(model, prep))
    recs = write_parquet(A.recommend(model, prep.dictionary, 50), f"{out_dir}/recommendations")
    rank_row = _ranking_row(model, prep, recs)
    row = err.crossJoin(rank_row).select(
        F.lit(params.rank).alias("rank"), F.lit(params.max_iter).alias("max_iter"),
        F.lit(float(params.reg_param)).alias("reg_param"), "rmse", "n_scored",
        "map", "recall_at_5", "recall_at_10", "recall_at_50", "ndcg", "n_users",
    )
    return write_parquet(row, f"{out_dir}/metrics")


def als_fit_factors(spark: SparkSession, data_dir: str, params: A.AlsParams = A.AlsParams()) -> DataFrame:
    """Reader and book factor vectors; the model is saved under a run folder."""
    prep = prepare(spark, data_dir)
    model = A.fit(prep.train, params)
    save_model(model, f"{new_run_dir(spark, 'als_fit_factors')}/model")
    return A.factors(model, prep.dictionary)


def als_score_test_pairs(spark: SparkSession, data_dir: str, params: A.AlsParams = A.AlsParams()) -> DataFrame:
    """Predictions of the factor model for every warm test pair."""
    prep = prepare(spark, data_dir)
    return _scored(A.fit(prep.train, params), prep)


def als_rmse(spark: SparkSession, data_dir: str, params: A.AlsParams = A.AlsParams()) -> DataFrame:
    """RMSE of the factor model on the warm test pairs."""
    prep = prepare(spark, data_dir)
    return A.rmse(_scored(A.fit(prep.train, params), prep))


def als_recommend_top50(spark: SparkSession, data_dir: str, params: A.AlsParams = A.AlsParams()) -> DataFrame:
    """Top-50 books per reader by the factor model, written as a nested table."""
    prep = prepare(spark, data_dir)
    recs = A.recommend(A.fit(prep.train, params), prep.dictionary, 50)
    return write_parquet(recs, f"{new_run_dir(spark, 'als_recommend_top50')}/recommendations")


def als_evaluate_job(spark: SparkSession, data_dir: str, rank: int = 1, max_iter: int = 10,
                     reg_param: float = 0.5) -> DataFrame:
    """The main job: encode, split, fit, save, score, recommend 50, report errors and ranking metrics."""
    prep = prepare(spark, data_dir)
    return evaluate(prep, A.AlsParams(rank, max_iter, reg_param), new_run_dir(spark, "als_evaluate_job"))


def csv_als_evaluate_job(spark: SparkSession, data_dir: str, rank: int = 1, max_iter: int = 10,
                         reg_param: float = 0.5) -> DataFrame:
    """The main job on ratings from the text export, with the sizes of its input and split."""
    root = new_run_dir(spark, "csv_als_evaluate_job")
    rows = export_ratings(spark, data_dir).select(F.col("reviewerID"), F.col("productID").alias(ITEM), "rating")
    prep = prepare_ratings(write_parquet(rows, f"{root}/ratings"))
    sizes = prep.ratings.agg(F.count(F.lit(1)).alias("n_rows")).crossJoin(prep.split.agg(
        F.count_if(F.col("split") == "train").alias("n_train_pairs"), F.count_if(F.col("split") == "test").alias("n_test_pairs")))
    row = evaluate(prep, A.AlsParams(rank, max_iter, reg_param), root).crossJoin(sizes)
    return row.select(
        "rank", "max_iter", "reg_param", "n_rows", "n_train_pairs", "n_test_pairs", "n_scored", "rmse",
        "map", "recall_at_5", "recall_at_10", "recall_at_50", "ndcg", "n_users",
    )


def review_file_model(spark: SparkSession, path: str, params: A.AlsParams = A.AlsParams()) -> DataFrame:
    """From JSON review files (gzip or plain) to predictions for the warm test pairs.

    Rejected lines are set aside with a reason, accepted ones become the rating
    CSV, and the model is fitted on what that CSV holds, then saved.
    """
    root = new_run_dir(spark, "review_file_model")
    reviews, _ = ingest_lines(read_line_files(spark, path), root)
    rows = rating_csv(reviews, f"{root}/ratings_csv").select("reviewerID", F.col("productID").alias(ITEM), "rating")
    prep = prepare_ratings(write_parquet(rows, f"{root}/ratings"))
    model = A.fit(prep.train, params)
    save_model(model, f"{root}/model")
    return _scored(model, prep).withColumnRenamed(ITEM, "productID")


def als_rank_sweep(spark: SparkSession, data_dir: str, ranks=SWEEP_RANKS) -> DataFrame:
    """The main evaluation for each rank (10 iterations, regularisation 0.5), one row each."""
    prep = prepare(spark, data_dir)
    root = new_run_dir(spark, "als_rank_sweep")
    rows = [evaluate(prep, A.AlsParams(r, 10, 0.5), f"{root}/rank={r}") for r in ranks]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def als_cross_validate(spark: SparkSession, data_dir: str, parallelism: int = 4, ranks=GRID_RANKS,
                       max_iters=GRID_MAX_ITERS, reg_params=GRID_REG_PARAMS) -> DataFrame:
    """3-fold cross-validation over the grid (36 points by default); the best point is
    refitted on all train pairs and saved.  One row per grid point."""
    prep = prepare(spark, data_dir)
    folds = kfold_assign(train_pairs(prep.split))
    data = A.encode_pairs(train_pairs(prep.split).select(USER, ITEM, "rating").join(folds, [USER, ITEM]), prep.dictionary)
    grid = [A.AlsParams(r, m, g) for r in ranks for m in max_iters for g in reg_params]
    scores, best = A.cross_validate(data, grid, parallelism)
    best_i = min(range(len(grid)), key=lambda i: (scores[i], grid[i].rank, grid[i].max_iter, grid[i].reg_param))
    save_model(best, f"{new_run_dir(spark, 'als_cross_validate')}/best_model")
    rows = [(p.rank, p.max_iter, float(p.reg_param), float(s), i == best_i) for i, (p, s) in enumerate(zip(grid, scores))]
    return spark.createDataFrame(rows, "rank int, max_iter int, reg_param double, avg_rmse double, is_best boolean")


def choice_model_job(spark: SparkSession, data_dir: str, ranks: Iterable[int] = SWEEP_RANKS) -> DataFrame:
    """A model of which books readers choose, with the rank that finds most of the held-out ones.

    Each rank is fitted on two of three folds and judged by recall in the first 50
    on the third.  The best one (equal recalls: the smallest) is refitted on all
    train pairs, saved with its lists, and judged on the test rows.
    """
    prep = prepare(spark, data_dir)
    root = new_run_dir(spark, "choice_model_job")
    held = write_parquet(hold_out_fold(prep.train.withColumn("split", F.lit("train"))), f"{root}/folds")
    held = replace(prep, split=held, train=train_pairs(held))

    def judged(data: Prepared, rank: int, out: str) -> tuple[ALSModel, Row]:
        model = A.fit(data.train, A.AlsParams(rank, 10, 0.5, choices=True))
        lists = write_parquet(A.recommend(model, data.dictionary, 50), f"{out}/recommendations")
        return model, _ranking_row(model, data, lists).first()

    found = {rank: judged(held, rank, f"{root}/rank={rank}")[1] for rank in ranks}
    best = min(found, key=lambda rank: (-found[rank]["recall_at_50"], rank))
    model, tested = judged(prep, best, f"{root}/best")
    save_model(model, f"{root}/best/model")
    rows = [(rank, row["n_users"], row["recall_at_50"], rank == best, tested["recall_at_50"] if rank == best else None) for rank, row in found.items()]
    return spark.createDataFrame(rows, "rank int, n_users bigint, recall_at_50 double, is_best boolean, test_recall_at_50 double")


def als_quick_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory run: rank 25, 5 iterations, regularisation 0.09; test RMSE and 20 books per reader."""
    prep = prepare(spark, data_dir)
    model = A.fit(prep.train, A.AlsParams(25, 5, 0.09))
    err = A.rmse(_scored(model, prep)).select("rmse")
    recs = A.recommend(model, prep.dictionary, 20)
    return recs.crossJoin(F.broadcast(err)).select(USER, "rmse", "recommendations")


def recommend_to_new_readers(spark: SparkSession, data_dir: str, params: A.AlsParams = A.AlsParams(25, 5, 0.09), k: int = 20) -> DataFrame:
    """``k`` books for every reader without train pairs, from their ratings of books that the model knows."""
    prep = prepare(spark, data_dir)
    model = A.fit(prep.train, params)
    root = new_run_dir(spark, "recommend_to_new_readers")
    books = A.factors(model, prep.dictionary).where("kind = 'item'").select(F.col("id").alias(ITEM), F.col("features").alias("vector"))
    books = write_parquet(books, f"{root}/books")
    pairs = test_pairs(prep.split).join(prep.train.select(USER).distinct(), USER, "left_anti").select(USER, ITEM, "rating")
    readers = write_parquet(reader_vectors(pairs, books, params.reg_param), f"{root}/readers")
    lists = best_books(readers, books, pairs, k)
    empty = F.array().cast("array<struct<productID:string,rating:float>>")
    return readers.select(USER, "n_pairs").join(lists, USER, "left").withColumn("recommendations", F.coalesce("recommendations", empty))


def als_yearly_backtest(spark: SparkSession, data_dir: str, years: Iterable[int] = BACKTEST_YEARS, params: A.AlsParams = A.AlsParams()) -> DataFrame:
    """The factor model as it would have run live: for each year, fitted on the
    reviews that had been written and had arrived when it began, and tested on
    those written in it.

    baseline_rmse is the error of predicting the reader's mean train rating for
    the same pairs.  Both errors are null if no test pair can be scored.
    """
    root = new_run_dir(spark, "als_yearly_backtest")
    ratings = write_parquet(R.review_ratings(inputs.reviews(spark, data_dir), "ingested_at"), f"{root}/ratings")
    # Ids are encoded once; all that a year needs then runs on the integers.
    coded = A.encode_pairs(ratings, frequency_index(ratings).select("kind", "id", "idx"))
    coded = write_parquet(coded.select(A.U_IDX, A.I_IDX, "rating", "unixReviewTime", "ingested_at"), f"{root}/encoded")
    pairs = lambda rows: R.pair_ratings(rows, A.U_IDX, A.I_IDX)
    out = []
    for year in years:
        begin, end = (int(datetime(y, 1, 1, tzinfo=timezone.utc).timestamp()) for y in (year, year + 1))
        known = (F.col("unixReviewTime") < begin) & (F.unix_micros("ingested_at") < begin * 1_000_000)
        train = write_parquet(pairs(coded.where(known)), f"{root}/year={year}/train")
        during = pairs(coded.where(F.col("unixReviewTime").between(begin, end - 1)))
        test = write_parquet(during.join(train, [A.U_IDX, A.I_IDX], "left_anti"), f"{root}/year={year}/test")
        means = train.groupBy(A.U_IDX).agg(F.avg("rating").alias("mean"))
        warm = test.join(means, A.U_IDX).join(train.select(A.I_IDX).distinct(), A.I_IDX, "left_semi")
        warm = write_parquet(warm, f"{root}/year={year}/warm")
        n_scored, rmse = warm.count(), None
        if n_scored:
            rmse = A.rmse(A.score_pairs(A.fit(train, params), warm)).first()["rmse"]
        error = F.col("rating") - F.col("mean")
        out.append((year, train.count(), test.count(), n_scored, rmse, warm.agg(F.sqrt(F.avg(error * error))).first()[0]))
    return spark.createDataFrame(out, "year int, n_train_pairs bigint, n_test_pairs bigint, n_scored bigint, rmse double, baseline_rmse double")


def als_save_and_load(spark: SparkSession, data_dir: str, params: A.AlsParams = A.AlsParams()) -> DataFrame:
    """Save a fitted model, reload it in a fresh step, and score the warm test
    pairs with both; the two predictions must agree on every row."""
    prep = prepare(spark, data_dir)
    model = A.fit(prep.train, params)
    path = f"{new_run_dir(spark, 'als_save_and_load')}/model"
    save_model(model, path)
    before = model.transform(prep.warm).select(USER, ITEM, F.col("prediction").alias("prediction_saved"))
    loaded = ALSModel.load(path)
    after = loaded.transform(prep.warm).select(USER, ITEM, F.col("prediction").alias("prediction_loaded"))
    return before.join(after, [USER, ITEM])
