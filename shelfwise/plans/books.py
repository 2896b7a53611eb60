"""Jobs for a book's page: its fair rating, and what its readers also read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.co_reading import also_read
from shelfwise.operators.fairness import fair_levels
from shelfwise.plans import inputs
from shelfwise.plans.inputs import PAIR_RATINGS_CTE, REVIEW_RATINGS_CTE
from shelfwise.sources.workspace import new_run_dir, write_parquet


def fair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book rated as if all readers were equally strict, and every reader as if all books were equally good."""
    return fair_levels(inputs.pair_ratings(spark, data_dir))


def also_read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book, the ten that its readers also read most beyond chance, so that best-sellers don't fill every list."""
    pairs = inputs.pair_ratings(spark, data_dir).select("reviewerID", "asin")
    return also_read(write_parquet(pairs, f"{new_run_dir(spark, 'also_read_books')}/pairs"), 10)


ALSO_READ_BOOKS_SQL = f"""WITH {REVIEW_RATINGS_CTE}, {PAIR_RATINGS_CTE},
n AS (SELECT asin, count(*)::DOUBLE AS readers FROM pair_ratings GROUP BY asin),
t AS (SELECT count(DISTINCT reviewerID)::DOUBLE AS n FROM pair_ratings),
c AS (SELECT a.asin, b.asin AS neighbour, count(*) AS n_common FROM pair_ratings a JOIN pair_ratings b USING (reviewerID)
      WHERE a.asin <> b.asin GROUP BY ALL),
g AS (SELECT c.*, unnest([n_common, x.readers - n_common, y.readers - n_common, t.n - x.readers - y.readers + n_common]) AS o,
             unnest([x.readers * y.readers, x.readers * (t.n - y.readers), (t.n - x.readers) * y.readers, (t.n - x.readers) * (t.n - y.readers)]) / t.n AS e
      FROM c JOIN n x USING (asin) JOIN n y ON y.asin = c.neighbour, t WHERE n_common * t.n > x.readers * y.readers),
s AS (SELECT asin, neighbour, n_common, round(2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END), 9) AS score FROM g GROUP BY ALL)
SELECT asin, neighbour, row_number() OVER (PARTITION BY asin ORDER BY score DESC, neighbour)::INTEGER AS rank, n_common, score
FROM s QUALIFY rank <= 10"""
