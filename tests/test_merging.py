"""Ratings merged from several deliveries, against the same rule in plain Python."""

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfwise.operators.merging import dated_ratings, merge_ratings
from shelfwise.plans import ingest as PI
from shelfwise.plans import ratings as PR


def _merged(sources):
    """``{(reader, book): (mean, number, whether each source has one)}`` of rows (reader, book, day, stars)."""
    found = defaultdict(lambda: ({}, set()))
    for name, rows in sources.items():
        for reader, book, day, stars in rows:
            ratings, names = found[reader, book.strip().upper()]
            ratings[day, stars] = stars
            names.add(name)
    return {pair: (sum(r.values()) / len(r), len(r), *(n in names for n in sources)) for pair, (r, names) in found.items()}


def test_a_rating_counts_once_whatever_its_sources(spark):
    day, later = date(2015, 3, 1), date(2016, 3, 1)
    sources = {
        "a": [("r1", "b1", day, 4.0), ("r1", "b1", day, 4.0), ("r1", "b1", later, 1.0), ("R1", "b1", day, 2.0)],
        "b": [("r1", " B1\t", day, 4.0), ("r2", "b1", None, 5.0), ("r2", "b1", None, 5.0)],
        "c": [],
    }
    frames = {n: spark.createDataFrame(rows, "reviewerID string, asin string, d date, stars double") for n, rows in sources.items()}
    got = merge_ratings({n: dated_ratings(df, "asin", "stars", F.col("d")) for n, df in frames.items()})
    assert got.columns == ["reviewerID", "productID", "rating", "n_ratings", "in_a", "in_b", "in_c"]
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == _merged(sources)


def test_merged_deliveries_hold_what_each_job_accepts(spark, odd_dir):
    start = date(1970, 1, 1)

    def rows(df, book, stars, day):
        return [(r.reviewerID, r[book], day(r), r[stars]) for r in df.collect()]

    def utc(r):
        return start + timedelta(days=r.unixReviewTime // 86400)

    want = _merged({
        "reviews": rows(PR.review_ratings(spark, odd_dir), "asin", "rating", utc),
        "lines": rows(PI.ingest_review_lines(spark, odd_dir), "asin", "overall", utc),
        "export": rows(PI.read_rating_export(spark, odd_dir), "productID", "rating", lambda r: r.review_date),
    })
    got = {(r[0], r[1]): tuple(r[2:]) for r in PI.merge_rating_sources(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k][0] - want[k][0]) < 1e-9 and got[k][1:] == want[k][1:] for k in want)
