"""Raw-line ingestion against a brute-force parse with Python's json module,
plus the current-review merge against a direct rule."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.latest import latest_per_key, upsert_in_batches
from shelfwise.plans import ingest as PI
from shelfwise.sources import review_lines as RL
from shelfwise.sources.workspace import new_run_dir

WS = " \t\n\r\x0b\x0c"


def _reject_constant(name):
    raise ValueError(name)


def brute_parse(text):
    """(reason, fields) of one trimmed line by the written rules."""
    if text == "":
        return "empty", None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    for k in ("reviewerID", "asin"):
        if not isinstance(doc.get(k), str) or doc[k] == "":
            return "missing_key", None
    o = doc.get("overall")
    if isinstance(o, bool) or not isinstance(o, (int, float)) or not 1 <= o <= 5:
        return "bad_rating", None
    t = doc.get("unixReviewTime")
    if isinstance(t, bool) or not isinstance(t, int) or not -(2**63) <= t < 2**63:
        return "bad_time", None
    style = doc.get("style")
    fmt = style.get("Format:") if isinstance(style, dict) else None
    vote = doc.get("vote")
    return None, {
        "reviewerID": doc["reviewerID"], "asin": doc["asin"], "overall": float(o),
        "verified": doc["verified"] if isinstance(doc.get("verified"), bool) else None,
        "reviewTime": doc.get("reviewTime"), "reviewerName": doc.get("reviewerName"),
        "reviewText": doc.get("reviewText"), "summary": doc.get("summary"), "unixReviewTime": t,
        "vote": int(vote) if vote is not None else None,
        "format": fmt.strip(WS) if isinstance(fmt, str) else None,
    }


def brute_ingest(rows):
    first = {}
    for off, fn, line in rows:
        t = line.strip(WS)
        if t not in first or off < first[t][0]:
            first[t] = (off, fn, line)
    valid, rejected = {}, {}
    for t, (off, fn, line) in first.items():
        reason, fields = brute_parse(t)
        if reason:
            rejected[off] = (fn, line, reason)
        else:
            valid[off] = dict(file_name=fn, **fields)
    return valid, rejected


def _lines_df(spark, rows):
    return spark.createDataFrame([(o, f, l, None) for o, f, l in rows], RL.REVIEW_LINES_SCHEMA)


def _check(spark, rows):
    reviews, quarantine = RL.ingest(_lines_df(spark, rows))
    want_valid, want_rej = brute_ingest(rows)
    got_valid = {r["offset"]: {k: r[k] for k in RL.REVIEW_COLUMNS[1:]} for r in reviews.collect()}
    got_rej = {r["offset"]: (r["file_name"], r["line"], r["reason"]) for r in quarantine.collect()}
    assert got_rej == want_rej
    assert got_valid == want_valid


# Made-up lines for the test: dirty shapes the landing zone can deliver.
MADE_UP = [
    (1, "f1", '{"overall": 4.0, "reviewerID": "A1", "asin": "B1", "unixReviewTime": 100, "style": {"Format:": " Paperback"}}'),
    (2, "f1", '   {"overall": 4.0, "reviewerID": "A1", "asin": "B1", "unixReviewTime": 100, "style": {"Format:": " Paperback"}}\t'),
    (3, "f1", '{"overall": "4.0", "reviewerID": "A2", "asin": "B1", "unixReviewTime": 100}'),
    (4, "f1", '{"overall": 50.0, "reviewerID": "A3", "asin": "B1", "unixReviewTime": 100}'),
    (5, "f1", '{"overall": 5, "reviewerID": "A4", "unixReviewTime": 100}'),
    (6, "f1", '{"overall": 5, "reviewerID": "A5", "asin": "", "unixReviewTime": 100}'),
    (7, "f1", '{"overall": 5, "reviewerID": "A6", "asin": "B2", "unixReviewTime": 1.5}'),
    (8, "f1", '{"overall": 5, "reviewerID": "A7", "asin": "B2"'),
    (9, "f1", '{"overall": 5, "reviewerID": "A8", "asin": "B2", "unixReviewTime": 7} {"x": 1}'),
    (10, "f1", '{"overall": 5, "reviewerID": "A8", "asin": "B2", "unixReviewTime": 7}]'),
    (11, "f1", '{"overall": 5, "reviewerID": "A8", "asin": "B2", "unixReviewTime": 7},1]'),
    (12, "f1", ""),
    (13, "f1", "    "),
    (14, "f1", "not json at all"),
    (15, "f1", '[{"overall": 5}]'),
    (16, "f1", '{"overall": null, "reviewerID": "A9", "asin": "B3", "unixReviewTime": 7}'),
    (17, "f1", '{"overall": 3, "reviewerID": "A10", "asin": "B3", "unixReviewTime": 7, "helpful": [1, 2], "verified": "yes", "vote": "12"}'),
    (18, "f1", '{"overall": 2, "reviewerID": "A11", "asin": "B3", "unixReviewTime": 9, "reviewText": "caf\\u00e9 \\ud83d\\ude00"}'),
    (19, "f2", '{"overall": 2, "reviewerID": "A12", "asin": "B3", "unixReviewTime": 9, "reviewText": "café 😀"}'),
    (20, "f2", '{"overall": 1, "reviewerID": 12, "asin": "B3", "unixReviewTime": 9}'),
    (21, "f2", '{"overall": true, "reviewerID": "A13", "asin": "B3", "unixReviewTime": 9}'),
    (22, "f2", '{"helpful": 1, "overall": 2, "reviewerID": "A14", "asin": "B3", "helpful": {"x": 1, "x": 2}, "unixReviewTime": 9}'),
    (23, "f2", '{"overall": 2, "reviewerID": "A15", "asin": "B3", "unixReviewTime": 100.0}'),
    (24, "f2", '{"overall": 2, "reviewerID": "A16", "asin": "B3", "unixReviewTime": 1e2}'),
    (25, "f2", '{"overall": 2, "reviewerID": "A17", "asin": "B3", "unixReviewTime": "100"}'),
    (26, "f2", '{"overall": 2, "reviewerID": "A18", "asin": "B3", "unixReviewTime": 9, "style": "Paperback", "summary": "s"}'),
    (27, "f2", '{"overall": 2, "reviewerID": "A19", "asin": "B3", "unixReviewTime": 9, "style": {"Size:": 1, "Format:": " Kindle ", "Size:": 2}}'),
    (28, "f2", "{'overall': 2, 'reviewerID': 'A20', 'asin': 'B3', 'unixReviewTime': 9}"),
    (29, "f2", '{"overall": 2, "reviewerID": "A21", "asin": "B3", "unixReviewTime": 9, "other": NaN}'),
    (30, "f2", '{"overall": 2, "reviewerID": "A22", "asin": "B3", "unixReviewTime": 9}, "end": 0} x'),
    (31, "f2", '{"overall": 2, "reviewerID": "A23", "asin": "B3", "unixReviewTime": 9, "overall": 3, "reviewText": null}'),
    (32, "f2", '{"overall": 2, "reviewerID": "A24", "asin": "B3", "unixReviewTime": 12345678901234567890123}'),
    (33, "f2", "7"),
    (34, "f2", '{"overall": 2, "reviewerID": "A25", "asin": "B3", "unixReviewTime": -9, "vote": null, "verified": null}'),
]


def test_made_up_lines(spark):
    _check(spark, MADE_UP)


def test_unicode_escapes_decode_equal(spark):
    reviews, _ = RL.ingest(_lines_df(spark, MADE_UP))
    texts = {r["offset"]: r["reviewText"] for r in reviews.where("offset in (18, 19)").collect()}
    assert texts[18] == texts[19] == "café 😀"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_matches_brute_force(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "review_lines.parquet")
    rows = [tuple(r) for r in pd.read_parquet(path, columns=["offset", "file_name", "line"]).itertuples(index=False)]
    _check(spark, rows)


def test_offsets_partition_distinct_texts(spark, sf_dir):
    out = new_run_dir(spark, "test_ingest")
    reviews = PI.ingest_review_lines(spark, sf_dir, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    a = {r[0] for r in reviews.select("offset").collect()}
    b = {r[0] for r in quarantine.select("offset").collect()}
    lines = pd.read_parquet(os.path.join(sf_dir, "review_lines.parquet"))
    assert not a & b
    assert len(a | b) == lines["line"].map(lambda s: s.strip(WS)).nunique()


def test_prepare_csv_is_prefix(spark, sf_dir):
    small = PI.prepare_rating_csv(spark, sf_dir, n=100)
    full = PI.prepare_rating_csv(spark, sf_dir)
    reviews = PI.ingest_review_lines(spark, sf_dir).orderBy("offset").collect()
    assert sorted(tuple(r) for r in small.collect()) == sorted(
        (r["asin"], r["overall"], r["reviewerID"], r["reviewTime"], r["verified"]) for r in reviews[:100])
    want = [(r["asin"], r["overall"], r["reviewerID"], r["reviewTime"], r["verified"]) for r in reviews]
    got = sorted(tuple(r) for r in full.collect())
    assert got == sorted(want)
    assert small.columns == ["productID", "rating", "reviewerID", "reviewTime", "verified"]


def test_upsert_does_not_depend_on_batching(spark, sf_dir):
    reviews = spark.read.parquet(os.path.join(sf_dir, "reviews.parquet"))
    keys, order = ["reviewerID", "asin"], ["unixReviewTime", "ingested_at"]
    one = latest_per_key(reviews, keys, order)
    parts = reviews.randomSplit([0.3, 0.3, 0.4], seed=7)
    many = upsert_in_batches(parts + [parts[0]], new_run_dir(spark, "test_upsert"), keys, order)
    pick = lambda df: sorted(tuple(r) for r in df.select(*keys, *order).collect())
    assert pick(one) == pick(many)
    pdf = reviews.select(*keys, "unixReviewTime").toPandas()
    best = pdf.groupby(keys)["unixReviewTime"].max().reset_index()
    got = sorted(tuple(r) for r in one.select(*keys, "unixReviewTime").collect())
    assert got == sorted(best.itertuples(index=False, name=None))


@pytest.mark.parametrize("n", [0, 1, 7, 50, 51, 200, 1000])
def test_nth_smallest_matches_sorting(spark, n):
    from shelfwise.operators.positions import nth_smallest

    # uneven gaps, a negative key and a far outlier, so buckets are mostly empty
    keys = [-5, 0, 1, 2, 3, 10, 11, 500, 501, 502, 10**12] + list(range(40, 80))
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = nth_smallest(df, "k", n, buckets=4, exact_below=3)
    ordered = sorted(keys)
    assert got == (None if n == 0 else ordered[min(n, len(ordered)) - 1])


def test_replayed_stream_batch_changes_nothing(spark, sf_dir):
    import glob

    from shelfwise.streaming import review_stream as RS

    lines = spark.read.schema(RL.REVIEW_LINES_SCHEMA).parquet(os.path.join(sf_dir, "review_lines.parquet"))
    # offsets grow with arrival, so cutting at the median gives two batches in arrival order
    cut = lines.approxQuantile("offset", [0.5], 0.0)[0]
    first, second = lines.where(F.col("offset") <= cut), lines.where(F.col("offset") > cut)
    out = new_run_dir(spark, "replay_test")
    RS.process_batch(first, 0, out, keep_latest=True)
    RS.process_batch(second, 1, out, keep_latest=True)
    before = sorted(tuple(r) for r in RS.ingested_reviews(spark, out).collect())
    RS.process_batch(second, 1, out, keep_latest=True)
    assert sorted(tuple(r) for r in RS.ingested_reviews(spark, out).collect()) == before
    if out.startswith("file:") or out.startswith("/"):
        folder = out.removeprefix("file:")
        assert len(glob.glob(f"{folder}/reviews/batch_id=1/attempt=*")) == 1
    batch = sorted(tuple(r) for r in PI.ingest_review_lines(spark, sf_dir).collect())
    assert before == batch
