"""Jobs over stored recommendation lists and stored rating estimates,
and the ranking report built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import predictions as P
from shelfwise.operators import ranking as K
from shelfwise.operators import reclists as L
from shelfwise.operators.co_reading import list_reasons
from shelfwise.operators.publishing import fill_lists, publish
from shelfwise.operators.reach import reach_report
from shelfwise.operators.split import train_pairs
from shelfwise.plans import inputs
from shelfwise.plans.inputs import SPLIT_CTES
from shelfwise.sources.csv_files import read_csv, write_csv
from shelfwise.sources.tables import read_table
from shelfwise.sources.workspace import new_run_dir, write_parquet

USER = "reviewerID"


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored estimates (exact repeats count once)."""
    return read_table(spark, data_dir, "rating_predictions").dropDuplicates()


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE / MAE of stored estimates against actual ratings; null estimates counted apart."""
    return P.error_summary(_predictions(spark, data_dir))


PREDICTION_RMSE_SQL = """WITH d AS (SELECT DISTINCT * FROM rating_predictions)
SELECT sqrt(avg((true_r - est) ^ 2)) AS rmse, avg(abs(true_r - est)) AS mae,
       count(est) AS n_scored, count(*) FILTER (WHERE est IS NULL) AS n_null_est FROM d"""


def rank_predictions_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per reader, the ``k`` books with the highest stored estimates."""
    return P.top_k_estimates(_predictions(spark, data_dir).where(F.col("est").isNotNull()), k)


RANK_PREDICTIONS_TOP_K_SQL = """WITH d AS (SELECT DISTINCT * FROM rating_predictions WHERE est IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY est DESC, asin, true_r DESC, actual_k) AS rank FROM d)
SELECT reviewerID, rank::INTEGER AS rank, asin, est, true_r FROM r WHERE rank <= 10"""


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at 5, 10 and 50 of stored estimates, relevance = 3.5 stars or more."""
    return P.precision_recall_at_k(_predictions(spark, data_dir).where(F.col("est").isNotNull()))


def precision_recall_sql(source: str) -> str:
    """Reference SQL of precision/recall at 5, 10, 50 over ``source`` rows
    ``(reviewerID, asin, true_r, est)``."""
    return f"""WITH d AS ({source}),
r AS (SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY est DESC, asin, true_r DESC) AS rn FROM d),
u AS (SELECT reviewerID, k,
        count(*) FILTER (WHERE true_r >= 3.5) AS n_rel,
        count(*) FILTER (WHERE rn <= k AND est >= 3.5) AS n_rec,
        count(*) FILTER (WHERE rn <= k AND est >= 3.5 AND true_r >= 3.5) AS n_hit
      FROM r CROSS JOIN (VALUES (5), (10), (50)) ks(k) GROUP BY reviewerID, k)
SELECT k::INTEGER AS k,
       avg(CASE WHEN n_rec = 0 THEN 0 ELSE n_hit / n_rec END) AS precision,
       avg(CASE WHEN n_rel = 0 THEN 0 ELSE n_hit / n_rel END) AS recall,
       count(*) AS n_users
FROM u GROUP BY k"""


PRECISION_RECALL_AT_K_SQL = precision_recall_sql("SELECT DISTINCT * FROM rating_predictions WHERE est IS NOT NULL")


def latest_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's newest stored list, score-ordered, repeats removed, cut at 50."""
    return L.latest_lists(read_table(spark, data_dir, "rec_lists"))


_LATEST_CTE = """d AS (SELECT DISTINCT * FROM rec_lists),
newest AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY reviewerID ORDER BY generated_at DESC) = 1),
flat AS (SELECT reviewerID, generated_at, unnest(recommendations) AS e FROM newest),
ordered AS (SELECT reviewerID, e.productID AS productID, e.rating AS rating,
                   row_number() OVER (PARTITION BY reviewerID ORDER BY e.rating DESC NULLS LAST, e.productID) AS o FROM flat),
firsts AS (SELECT * FROM ordered QUALIFY row_number() OVER (PARTITION BY reviewerID, productID ORDER BY o) = 1),
top AS (SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY o) AS position FROM firsts QUALIFY position <= 50),
latest AS (
  SELECT n.reviewerID, n.generated_at,
         coalesce((SELECT list({'productID': t.productID, 'rating': t.rating} ORDER BY t.position)
                   FROM top t WHERE t.reviewerID = n.reviewerID), []) AS recommendations
  FROM newest n WHERE n.recommendations IS NOT NULL)"""

LATEST_RECOMMENDATION_LISTS_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"


def check_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct stored list: null, size, null scores, repeated books, score order."""
    return L.check_lists(read_table(spark, data_dir, "rec_lists"))


CHECK_RECOMMENDATION_LISTS_SQL = """WITH d AS (SELECT DISTINCT * FROM rec_lists),
f AS (SELECT reviewerID, generated_at, recommendations AS r, coalesce(len(recommendations), 0) AS n FROM d)
SELECT reviewerID, generated_at, r IS NULL AS is_null, n::INTEGER AS n_items,
  coalesce(len(list_filter(r, lambda x: x.rating IS NULL)), 0)::INTEGER AS n_null_scores,
  coalesce(len(list_filter(list_transform(generate_series(1, n), lambda i: list_contains(list_transform(r[1:i-1], lambda x: x.productID), r[i].productID)), lambda b: b)), 0)::INTEGER AS n_repeated,
  CASE WHEN r IS NULL THEN false
       WHEN len(list_filter(r, lambda x: x.rating IS NULL)) > 0 THEN false
       WHEN n <= 1 THEN true
       ELSE list_bool_and(list_transform(generate_series(2, n), lambda i: r[i-1].rating >= r[i].rating)) END AS is_sorted
FROM f"""


def explode_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten stored lists to one row per element and write them as CSV with a
    header; returns the rows read back from the written CSV."""
    flat = L.explode_lists(read_table(spark, data_dir, "rec_lists"))
    out = out_dir or new_run_dir(spark, "explode_recommendations")
    write_csv(flat, out)
    return read_csv(spark, out, flat.schema)


EXPLODE_RECOMMENDATIONS_SQL = """SELECT reviewerID, generated_at, i::INTEGER AS position,
       recommendations[i].productID AS productID, recommendations[i].rating AS rating
FROM rec_lists, generate_series(1, len(recommendations)) t(i)
WHERE recommendations IS NOT NULL"""


def group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup flattened list rows into score-ordered lists per reader and time."""
    flat = L.explode_lists(read_table(spark, data_dir, "rec_lists").dropDuplicates())
    return L.group_lists(flat)


GROUP_RECOMMENDATIONS_SQL = """WITH d AS (SELECT DISTINCT * FROM rec_lists),
flat AS (SELECT reviewerID, generated_at, unnest(recommendations) AS e FROM d)
SELECT reviewerID, generated_at,
       list({'productID': e.productID, 'rating': e.rating} ORDER BY e.rating DESC NULLS LAST, e.productID) AS recommendations
FROM flat GROUP BY reviewerID, generated_at"""


def _filtered_lists(spark: SparkSession, data_dir: str, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest = L.latest_lists(read_table(spark, data_dir, "rec_lists"))
    return latest, L.exclude_seen(latest, train_pairs(split))


def exclude_seen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's ranked list without the books of their train pairs, renumbered."""
    return _filtered_lists(spark, data_dir, inputs.split(spark, data_dir))[1]


_EXCLUDED_CTE = f"""{SPLIT_CTES},
{_LATEST_CTE},
excluded AS (
  SELECT reviewerID, row_number() OVER (PARTITION BY reviewerID ORDER BY position)::INTEGER AS position, productID, rating
  FROM top t WHERE NOT EXISTS (SELECT 1 FROM pair_split s WHERE s.split = 'train' AND s.reviewerID = t.reviewerID AND s.asin = t.productID))"""

EXCLUDE_SEEN_RECOMMENDATIONS_SQL = f"WITH {_EXCLUDED_CTE} SELECT * FROM excluded"


def ranking_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluated reader: the filtered ranked list with their test and train books."""
    ratings, split = inputs.rated(spark, data_dir)
    latest, filtered = _filtered_lists(spark, data_dir, split)
    evaluated = K.evaluated_readers(latest, split, ratings).select(USER)
    recommended = filtered.groupBy(USER).agg(F.sort_array(F.collect_list(F.struct("position", "productID"))).alias("p"))
    lists = K.items_per_user(split, ratings)
    return (
        evaluated.join(recommended, USER, "left").join(lists, USER)
        .select(USER, F.coalesce(F.transform("p", lambda x: x["productID"]), F.array().cast("array<string>")).alias("recommended"),
                "ground_truth_items", "train_items")
    )


_EVAL_CTE = f"""{_EXCLUDED_CTE},
gt AS (SELECT r.reviewerID, list_sort(list(r.asin)) AS ground_truth_items FROM review_ratings r
       JOIN pair_split s USING (reviewerID, asin) WHERE s.split = 'test' GROUP BY r.reviewerID),
tr AS (SELECT reviewerID, list_sort(list(asin)) AS train_items FROM pair_split WHERE split = 'train' GROUP BY reviewerID),
eval_set AS (
  SELECT l.reviewerID,
         coalesce((SELECT list(x.productID ORDER BY x.position) FROM excluded x WHERE x.reviewerID = l.reviewerID), []) AS recommended,
         gt.ground_truth_items, tr.train_items
  FROM latest l JOIN gt USING (reviewerID) JOIN tr USING (reviewerID))"""

RANKING_EVAL_SET_SQL = f"WITH {_EVAL_CTE} SELECT * FROM eval_set"

#: Brute-force statement of the per-reader metrics on ``eval_set(reviewerID, recommended, ground_truth_items)``.
PER_USER_METRICS_CTE = """per_user AS (
  SELECT reviewerID,
    list_avg(list_transform(generate_series(1, len(ground_truth_items)), lambda k:
       len(list_distinct(list_filter(recommended[1:k], lambda x: list_contains(ground_truth_items, x)))) / k)) AS precision_curve,
    len(list_distinct(list_filter(recommended[1:5], lambda x: list_contains(ground_truth_items, x)))) / len(ground_truth_items) AS recall_at_5,
    len(list_distinct(list_filter(recommended[1:10], lambda x: list_contains(ground_truth_items, x)))) / len(ground_truth_items) AS recall_at_10,
    len(list_distinct(list_filter(recommended[1:50], lambda x: list_contains(ground_truth_items, x)))) / len(ground_truth_items) AS recall_at_50,
    coalesce(list_sum(list_transform(generate_series(1, len(recommended)), lambda r:
       CASE WHEN list_contains(ground_truth_items, recommended[r]) THEN 1 / log2(r + 1) ELSE 0 END)), 0)
      / list_sum(list_transform(generate_series(1, len(ground_truth_items)), lambda r: 1 / log2(r + 1))) AS ndcg
  FROM eval_set)"""

SUMMARY_SELECT = """SELECT coalesce(avg(precision_curve), 0) AS map, coalesce(avg(recall_at_5), 0) AS recall_at_5,
       coalesce(avg(recall_at_10), 0) AS recall_at_10, coalesce(avg(recall_at_50), 0) AS recall_at_50,
       coalesce(avg(ndcg), 0) AS ndcg, count(*) AS n_users FROM per_user"""


def _stored_list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, split = inputs.rated(spark, data_dir)
    latest, filtered = _filtered_lists(spark, data_dir, split)
    return K.per_user_metrics(latest, filtered, split, ratings)


def precision_curve_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader, mean precision over cut-offs 1..n of the ranked list (reported as MAP)."""
    return _stored_list_metrics(spark, data_dir).select(USER, "precision_curve")


PRECISION_CURVE_PER_USER_SQL = f"WITH {_EVAL_CTE}, {PER_USER_METRICS_CTE} SELECT reviewerID, precision_curve FROM per_user"


def recall_at_k_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader, share of test books in the first 5, 10 and 50 ranked books."""
    return _stored_list_metrics(spark, data_dir).select(USER, "recall_at_5", "recall_at_10", "recall_at_50")


RECALL_AT_K_PER_USER_SQL = f"""WITH {_EVAL_CTE}, {PER_USER_METRICS_CTE}
SELECT reviewerID, recall_at_5, recall_at_10, recall_at_50 FROM per_user"""


def ndcg_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader, normalised discounted cumulative gain of the ranked list."""
    return _stored_list_metrics(spark, data_dir).select(USER, "ndcg")


NDCG_PER_USER_SQL = f"WITH {_EVAL_CTE}, {PER_USER_METRICS_CTE} SELECT reviewerID, ndcg FROM per_user"


def ranking_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking report: per-reader metrics averaged over evaluated readers."""
    return K.summarize(_stored_list_metrics(spark, data_dir))


RANKING_METRICS_SUMMARY_SQL = f"WITH {_EVAL_CTE}, {PER_USER_METRICS_CTE} {SUMMARY_SELECT}"


def popularity_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 books with the most train pairs."""
    return K.popularity_top(inputs.split(spark, data_dir), 50)


_POPULAR_CTE = """popular AS (
  SELECT row_number() OVER (ORDER BY n_train_pairs DESC, asin)::INTEGER AS rank, asin, n_train_pairs
  FROM (SELECT asin, count(*) AS n_train_pairs FROM pair_split WHERE split = 'train' GROUP BY asin)
  QUALIFY rank <= 50)"""

POPULARITY_TOP50_SQL = f"WITH {SPLIT_CTES}, {_POPULAR_CTE} SELECT * FROM popular"


def popularity_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking report of the popularity list given to every reader, seen books removed."""
    ratings, split = inputs.rated(spark, data_dir)
    return K.popularity_metrics(split, ratings)


POPULARITY_RANKING_METRICS_SQL = f"""WITH {SPLIT_CTES}, {_POPULAR_CTE},
gt AS (SELECT r.reviewerID, list(r.asin) AS ground_truth_items FROM review_ratings r
       JOIN pair_split s USING (reviewerID, asin) WHERE s.split = 'test' GROUP BY r.reviewerID),
tr AS (SELECT reviewerID, list(asin) AS train_items FROM pair_split WHERE split = 'train' GROUP BY reviewerID),
eval_set AS (
  SELECT gt.reviewerID, gt.ground_truth_items,
         list_filter((SELECT list(asin ORDER BY rank) FROM popular), lambda b: NOT list_contains(tr.train_items, b)) AS recommended
  FROM gt JOIN tr USING (reviewerID)),
{PER_USER_METRICS_CTE}
{SUMMARY_SELECT}"""


def recommendation_reach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalogue the current lists reach, how far they repeat best-sellers, and how alike they are."""
    ratings, split = inputs.rated(spark, data_dir)
    return reach_report(latest_recommendation_lists(spark, data_dir), ratings, K.popularity_top(split, 50))


RECOMMENDATION_REACH_REPORT_SQL = f"""WITH {SPLIT_CTES}, {_POPULAR_CTE}, {_LATEST_CTE},
entries AS (SELECT DISTINCT reviewerID, r.productID AS asin FROM (SELECT reviewerID, unnest(recommendations) AS r FROM latest) WHERE r.productID IS NOT NULL),
catalogue AS (SELECT DISTINCT asin FROM review_ratings),
readers AS (SELECT DISTINCT reviewerID FROM entries)
SELECT (SELECT count(*) FROM readers) AS n_readers, (SELECT count(*) FROM entries) AS n_entries,
  (SELECT count(DISTINCT asin) FROM entries) AS n_books,
  (SELECT avg((asin IN (SELECT asin FROM entries))::INTEGER) FROM catalogue) AS coverage,
  (SELECT avg((asin IN (SELECT asin FROM popular))::INTEGER) FROM entries) AS popular_share,
  (SELECT count(b.asin) / nullif(count(DISTINCT (x.reviewerID, y.reviewerID)), 0) FROM readers x JOIN readers y ON x.reviewerID < y.reviewerID
   LEFT JOIN (SELECT a.reviewerID AS x, b.reviewerID AS y, a.asin FROM entries a JOIN entries b USING (asin)) b
   ON b.x = x.reviewerID AND b.y = y.reviewerID) AS mean_overlap"""


def publish_reader_lists(spark: SparkSession, data_dir: str, name: str = "reader_lists") -> DataFrame:
    """Ten unrated books for every reader, from their current list and then the most popular ones,
    published as the catalog's view ``name``."""
    readers = read_table(spark, data_dir, "rec_lists").select(USER).distinct()
    lists = readers.join(latest_recommendation_lists(spark, data_dir), USER, "left")
    pairs = write_parquet(inputs.pair_ratings(spark, data_dir).select(USER, "asin"), f"{new_run_dir(spark, 'pairs')}/rated")
    return publish(fill_lists(lists, pairs, 10), name)


PUBLISH_READER_LISTS_SQL = f"""WITH {SPLIT_CTES}, {_LATEST_CTE},
books AS (SELECT asin AS productID, row_number() OVER (ORDER BY count(*) DESC, asin) AS n FROM pair_ratings GROUP BY asin),
readers AS (SELECT reviewerID FROM rec_lists UNION SELECT reviewerID FROM pair_ratings),
listed AS (SELECT reviewerID, r.productID AS productID, place FROM
           (SELECT reviewerID, unnest(recommendations) AS r, unnest(range(len(recommendations))) AS place FROM latest) WHERE r.productID IS NOT NULL),
offered AS (SELECT *, 'model' AS source FROM listed UNION ALL SELECT reviewerID, productID, 1000 + n, 'popular' FROM readers, books),
shown AS (SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY reviewerID, productID ORDER BY place) = 1)
SELECT reviewerID, row_number() OVER (PARTITION BY reviewerID ORDER BY place)::INTEGER AS position, productID, source
FROM shown ANTI JOIN (SELECT reviewerID, asin AS productID FROM pair_ratings) USING (reviewerID, productID) QUALIFY position <= 10"""


def explain_reader_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book on a reader's current list, the one they liked whose readers most often read it too."""
    root = new_run_dir(spark, "explain_reader_lists")
    listed = L.explode_lists(latest_recommendation_lists(spark, data_dir)).where("productID is not null")
    listed = write_parquet(listed.select(USER, "position", "productID"), f"{root}/listed")
    return list_reasons(listed, write_parquet(inputs.pair_ratings(spark, data_dir), f"{root}/pairs"))


EXPLAIN_READER_LISTS_SQL = f"""WITH {SPLIT_CTES}, {_LATEST_CTE},
listed AS (SELECT reviewerID, position, r.productID AS productID FROM
           (SELECT reviewerID, unnest(recommendations) AS r, unnest(range(1, len(recommendations) + 1))::INTEGER AS position FROM latest) WHERE r.productID IS NOT NULL),
n AS (SELECT asin, count(*) AS readers FROM pair_ratings GROUP BY asin),
c AS (SELECT a.asin AS reason, b.asin AS productID, count(*) AS n_common FROM pair_ratings a JOIN pair_ratings b USING (reviewerID)
      WHERE a.asin <> b.asin GROUP BY ALL),
best AS (SELECT l.reviewerID, position, reason, n_common, n_common / readers AS share
         FROM listed l JOIN pair_ratings p ON p.reviewerID = l.reviewerID AND p.rating >= 3.5
         JOIN c ON c.reason = p.asin AND c.productID = l.productID JOIN n ON n.asin = p.asin
         QUALIFY row_number() OVER (PARTITION BY l.reviewerID, position ORDER BY share DESC, n_common DESC, reason) = 1)
SELECT reviewerID, position, productID, reason, n_common, share FROM listed LEFT JOIN best USING (reviewerID, position)"""
