"""Streamed tables do not depend on how lines are cut into batches, and small batches rewrite few files."""

import json
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.latest import merge_latest
from shelfwise.sources import batch_tables
from shelfwise.sources.batch_tables import KeyedTable
from shelfwise.streaming import review_stream as RS

RNG = random.Random(4)


def line(reader: int, book: int, stars: float, day: int) -> str:
    """A made-up review line."""
    return json.dumps({"reviewerID": f"A{reader:09d}", "asin": f"{book:010d}", "overall": stars, "verified": True, "reviewTime": "03 7, 2014", "unixReviewTime": day * 86400})


LINES = [line(RNG.randint(1, 6), RNG.randint(1, 4), RNG.choice([1.0, 3.7, 4.1, 5.0]), RNG.randint(0, 9)) for _ in range(60)]
LINES += [LINES[0], LINES[5] + " ", "", "not a review", line(1, 1, 50.0, 99), line(9, 9, 2.0, 1)]


@pytest.mark.parametrize("size", [7, 66])
def test_book_scores_follow_each_readers_newest_review(spark, tmp_path, size):
    out = str(tmp_path)
    rows = spark.createDataFrame([(i, "f", x) for i, x in enumerate(LINES)], "offset bigint, file_name string, line string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    current = {}
    for batch_id, begin in enumerate(range(0, len(LINES), size)):
        batch = rows.where(F.col("offset").between(begin, begin + size - 1))
        RS.process_batch(batch, batch_id, out, keep_latest=False, keep_scores=True)
        if batch_id == 1:  # a batch that is run again changes nothing
            RS.process_batch(batch, batch_id, out, keep_latest=False, keep_scores=True)
    for i, text in enumerate(LINES):
        if text.strip() in {x.strip() for x in LINES[:i]} or not text.startswith("{") or '"overall": 50' in text:
            continue
        r = json.loads(text)
        key = r["reviewerID"], r["asin"]
        current[key] = max(current.get(key, (-1,)), (r["unixReviewTime"], i, r["overall"]))
    want = {}
    for (_, book), (day, _, stars) in current.items():
        want.setdefault(book, []).append((day, stars))
    got = {r.asin: tuple(r)[1:] for r in RS.book_scores(spark, out).collect()}
    assert got == {b: (len(x), pytest.approx(sum(s for _, s in x) / len(x), rel=1e-15), max(x)[0]) for b, x in want.items()}
    assert {(r.reviewerID, r.asin): (r.unixReviewTime, r.offset, r.overall) for r in RS.latest_reviews(spark, out).collect()} == current


def test_small_batch_rewrites_few_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, at bigint", n_buckets=16)
    newest = lambda old, new: merge_latest(old, new, ["id"], ["at"])
    assert table.read().count() == 0
    table.update(0, spark.range(500).withColumn("at", F.lit(1).cast("bigint")), newest)
    before = table.folders()
    table.update(1, spark.createDataFrame([(7, 2), (7, 3), (8, 0)], "id bigint, at bigint"), newest)
    table.update(2, spark.createDataFrame([], "id bigint, at bigint"), newest)
    assert len(before) == 16 and 1 <= sum(before[b] != f for b, f in table.folders().items()) <= 2
    assert table.folders(1) == before
    assert {tuple(r) for r in table.read().collect()} == {(i, 3 if i == 7 else 1) for i in range(500)}


def test_merged_rows_are_shuffled_once(spark, tmp_path, monkeypatch):
    written, write = [], batch_tables.write_batch
    monkeypatch.setattr(batch_tables, "write_batch", lambda df, *where: written.append(df) or write(df, *where))
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, at bigint")
    for batch in range(2):
        table.update(batch, spark.range(50).withColumn("at", F.lit(batch).cast("bigint")), lambda old, new: merge_latest(old, new, ["id"], ["at"]))
    merged = written[2]  # the second batch; each is followed by its index
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in table.read().collect()} == {(i, 1) for i in range(50)}
