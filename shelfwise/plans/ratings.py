"""Jobs over the rating data: cleaning, pair ratings, splits, encodings, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import baselines as B
from shelfwise.operators import encode as E
from shelfwise.operators import ratings as R
from shelfwise.operators import split as S
from shelfwise.operators.cores import rating_core
from shelfwise.plans import inputs
from shelfwise.plans.inputs import REVIEW_RATINGS_CTE, SPLIT_CTES
from shelfwise.sources.workspace import new_run_dir, write_parquet


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows of the distinct reviews rated 1..5 stars."""
    return inputs.review_ratings(spark, data_dir)


REVIEW_RATINGS_SQL = f"WITH {REVIEW_RATINGS_CTE} SELECT * FROM review_ratings"


def dedupe_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated deliveries (rows equal in every column) and write the
    deduplicated reviews table; returns the written table."""
    out = out_dir or new_run_dir(spark, "dedupe_reviews")
    return write_parquet(R.dedupe_reviews(inputs.reviews(spark, data_dir)), out)


DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"


def user_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per reader and book: the mean of the pair's rating rows."""
    return inputs.pair_ratings(spark, data_dir)


USER_ITEM_RATINGS_SQL = f"WITH {SPLIT_CTES} SELECT * FROM pair_ratings"


def five_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs that are left when every reader and every book has five or more among them."""
    return rating_core(inputs.pair_ratings(spark, data_dir).select("reviewerID", "asin", "rating"), 5)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of reader-book pairs by the MD5 bucket of the pair."""
    return inputs.split(spark, data_dir)


TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTES} SELECT * FROM pair_split"


def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split with exactly ceil(20%) of the pairs on the test side, by MD5 order."""
    return S.exact_size_split(inputs.pair_ratings(spark, data_dir))


EXACT_SIZE_SPLIT_SQL = f"""WITH {SPLIT_CTES},
ordered AS (
  SELECT reviewerID, asin,
         row_number() OVER (ORDER BY md5(reviewerID || '|' || asin), reviewerID, asin) - 1 AS pos,
         count(*) OVER () AS n
  FROM pair_ratings)
SELECT reviewerID, asin, CASE WHEN pos < ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM ordered"""


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three reproducible cross-validation folds of the train pairs."""
    return S.kfold_assign(S.train_pairs(inputs.split(spark, data_dir)))


KFOLD_ASSIGN_SQL = f"""WITH {SPLIT_CTES}
SELECT reviewerID, asin, ((('0x' || substr(md5(reviewerID || '|' || asin), 1, 8))::UBIGINT) % 3)::INTEGER AS fold
FROM pair_split WHERE split = 'train'"""


def random_split_80_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the pairs (seed 0)."""
    return S.random_split(inputs.pair_ratings(spark, data_dir), 0.2, seed=0)


def frequency_index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader and book codes ordered by rating-row count, most frequent first."""
    return E.frequency_index(inputs.stored_ratings(spark, data_dir))


FREQUENCY_INDEX_IDS_SQL = f"""WITH {REVIEW_RATINGS_CTE},
c AS (SELECT 'user' AS kind, reviewerID AS id, count(*) AS n_rows FROM review_ratings GROUP BY 2
      UNION ALL SELECT 'item', asin, count(*) FROM review_ratings GROUP BY 2)
SELECT kind, id, n_rows, (row_number() OVER (PARTITION BY kind ORDER BY n_rows DESC, id) - 1)::INTEGER AS idx FROM c"""


def label_index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader and book codes in sorted id order."""
    return E.label_index(inputs.stored_ratings(spark, data_dir))


LABEL_INDEX_IDS_SQL = f"""WITH {REVIEW_RATINGS_CTE},
c AS (SELECT DISTINCT 'user' AS kind, reviewerID AS id FROM review_ratings
      UNION ALL SELECT DISTINCT 'item', asin FROM review_ratings)
SELECT kind, id, (dense_rank() OVER (PARTITION BY kind ORDER BY id) - 1)::INTEGER AS idx FROM c"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the rating data and its split."""
    return R.dataset_summary(*inputs.rated(spark, data_dir))


DATASET_SUMMARY_SQL = f"""WITH {SPLIT_CTES}
SELECT (SELECT count(*) FROM review_ratings) AS n_rows,
       count(*) AS n_pairs,
       count(DISTINCT reviewerID) AS n_users,
       count(DISTINCT asin) AS n_items,
       count(*) / (count(DISTINCT reviewerID) * count(DISTINCT asin)) AS density,
       count(*) FILTER (WHERE split = 'train') AS n_train_pairs,
       count(*) FILTER (WHERE split = 'test') AS n_test_pairs,
       (SELECT count(*) FROM review_ratings r JOIN pair_split s USING (reviewerID, asin) WHERE s.split = 'test') AS n_test_rows,
       avg(rating) AS mean_rating
FROM pair_split"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct readers, books and pairs."""
    return R.approx_distinct_counts(inputs.review_ratings(spark, data_dir))


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: rating rows, readers, train pairs and mean pair rating."""
    return R.book_rating_stats(*inputs.rated(spark, data_dir))


BOOK_RATING_STATS_SQL = f"""WITH {SPLIT_CTES}
SELECT asin, (SELECT count(*) FROM review_ratings r WHERE r.asin = s.asin) AS n_rows,
       count(*) AS n_pairs, count(*) FILTER (WHERE split = 'train') AS n_train_pairs, avg(rating) AS mean_rating
FROM pair_split s GROUP BY asin"""


def reader_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader: rating rows, books, train and test pairs, mean rating, first and last review."""
    return R.reader_rating_stats(*inputs.rated(spark, data_dir))


READER_RATING_STATS_SQL = f"""WITH {SPLIT_CTES},
r AS (SELECT reviewerID, count(*) AS n_rows, min(unixReviewTime) AS first_review, max(unixReviewTime) AS last_review
      FROM review_ratings GROUP BY reviewerID)
SELECT reviewerID, r.n_rows, count(*) AS n_pairs, count(*) FILTER (WHERE split = 'train') AS n_train_pairs,
       count(*) FILTER (WHERE split = 'test') AS n_test_pairs, avg(rating) AS mean_rating, r.first_review, r.last_review
FROM pair_split JOIN r USING (reviewerID) GROUP BY reviewerID, r.n_rows, r.first_review, r.last_review"""


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall mean train pair rating, the fallback estimate."""
    return B.global_mean(inputs.split(spark, data_dir))


GLOBAL_MEAN_RATING_SQL = f"""WITH {SPLIT_CTES}
SELECT avg(rating) AS global_mean, count(*) AS n_train_pairs FROM pair_split WHERE split = 'train'"""


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's mean train pair rating."""
    return B.user_means(inputs.split(spark, data_dir))


USER_MEAN_RATINGS_SQL = f"""WITH {SPLIT_CTES}
SELECT reviewerID, avg(rating) AS user_mean, count(*) AS n_items FROM pair_split WHERE split = 'train' GROUP BY reviewerID"""


def user_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the reader-mean predictor on the test pairs."""
    return B.user_mean_baseline(inputs.split(spark, data_dir))


USER_MEAN_BASELINE_RMSE_SQL = f"""WITH {SPLIT_CTES},
um AS (SELECT reviewerID, avg(rating) AS user_mean FROM pair_split WHERE split = 'train' GROUP BY reviewerID),
g AS (SELECT avg(rating) AS gm FROM pair_split WHERE split = 'train'),
p AS (SELECT t.rating, um.user_mean, coalesce(um.user_mean, g.gm) AS pred
      FROM pair_split t LEFT JOIN um USING (reviewerID) CROSS JOIN g WHERE t.split = 'test')
SELECT sqrt(avg((rating - pred) ^ 2)) AS rmse, avg(abs(rating - pred)) AS mae, count(*) AS n_pairs,
       count(*) FILTER (WHERE user_mean IS NULL) AS n_fallback FROM p"""

_WARM_FLAGS = """flags AS (
  SELECT t.reviewerID, t.asin, t.rating,
         t.reviewerID IN (SELECT reviewerID FROM pair_split WHERE split = 'train') AS uk,
         t.asin IN (SELECT asin FROM pair_split WHERE split = 'train') AS ik
  FROM pair_split t WHERE t.split = 'test')"""


def drop_cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs whose reader and book both have train pairs (warm pairs)."""
    return B.warm_test_pairs(inputs.split(spark, data_dir))


DROP_COLD_START_PAIRS_SQL = f"""WITH {SPLIT_CTES}, {_WARM_FLAGS}
SELECT reviewerID, asin, rating FROM flags WHERE uk AND ik"""


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs counted by whether reader and book were seen in training."""
    return B.cold_start_counts(inputs.split(spark, data_dir))


COLD_START_COUNTS_SQL = f"""WITH {SPLIT_CTES}, {_WARM_FLAGS}
SELECT count(*) AS n_test_pairs, count(*) FILTER (WHERE uk AND ik) AS n_warm,
       count(*) FILTER (WHERE NOT uk AND ik) AS n_user_unknown, count(*) FILTER (WHERE uk AND NOT ik) AS n_item_unknown,
       count(*) FILTER (WHERE NOT uk AND NOT ik) AS n_both_unknown FROM flags"""


def known_item_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rating rows whose book has a train pair."""
    ratings, split = inputs.rated(spark, data_dir)
    return B.known_item_test_rows(split, ratings)


KNOWN_ITEM_TEST_ROWS_SQL = f"""WITH {SPLIT_CTES}
SELECT r.reviewerID, r.asin, r.rating FROM review_ratings r
JOIN pair_split s USING (reviewerID, asin)
WHERE s.split = 'test' AND r.asin IN (SELECT asin FROM pair_split WHERE split = 'train')"""


def unknown_pair_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs no model can score, with what is missing."""
    return B.unknown_test_pairs(inputs.split(spark, data_dir))


UNKNOWN_PAIR_TEST_ROWS_SQL = f"""WITH {SPLIT_CTES}, {_WARM_FLAGS}
SELECT reviewerID, asin, rating,
       CASE WHEN NOT uk AND NOT ik THEN 'both' WHEN NOT uk THEN 'user' ELSE 'item' END AS missing
FROM flags WHERE NOT (uk AND ik)"""


def items_per_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader: sorted books of their test rows (repeats kept) and of their train pairs."""
    from shelfwise.operators.ranking import items_per_user

    ratings, split = inputs.rated(spark, data_dir)
    return items_per_user(split, ratings)


ITEMS_PER_USER_LISTS_SQL = f"""WITH {SPLIT_CTES},
gt AS (SELECT r.reviewerID, list_sort(list(r.asin)) AS ground_truth_items FROM review_ratings r
       JOIN pair_split s USING (reviewerID, asin) WHERE s.split = 'test' GROUP BY r.reviewerID),
tr AS (SELECT reviewerID, list_sort(list(asin)) AS train_items FROM pair_split WHERE split = 'train' GROUP BY reviewerID)
SELECT coalesce(gt.reviewerID, tr.reviewerID) AS reviewerID,
       coalesce(gt.ground_truth_items, []::VARCHAR[]) AS ground_truth_items,
       coalesce(tr.train_items, []::VARCHAR[]) AS train_items
FROM gt FULL OUTER JOIN tr ON gt.reviewerID = tr.reviewerID"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per star value, overall and per split side, with shares."""
    return R.rating_histogram(inputs.review_ratings(spark, data_dir))


RATING_HISTOGRAM_SQL = f"""WITH {SPLIT_CTES}
SELECT r.rating, count(*) AS n_rows, count(*) FILTER (WHERE s.split = 'train') AS n_train_rows,
       count(*) FILTER (WHERE s.split = 'test') AS n_test_rows, count(*) / sum(count(*)) OVER () AS share
FROM review_ratings r JOIN pair_split s USING (reviewerID, asin) GROUP BY r.rating"""
