"""Comparing a job's rows with those of plain SQL in DuckDB."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("reviews", "review_lines", "rating_export", "rec_lists", "rating_predictions", "embeddings")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(v):
    if isinstance(v, float):
        return ("f", round(v, 5) if math.isfinite(v) else str(v))
    if isinstance(v, dict):
        return ("d", tuple(_sort_key(x) for x in v.values()))
    if isinstance(v, list):
        return ("l", tuple(_sort_key(x) for x in v))
    if v is None:
        return ("0", "")
    return (type(v).__name__, v)


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql, rel=1e-6, abs_=1e-9):
    """Rows of a Spark result equal those of the reference SQL, as a multiset."""
    got_cols = spark_df.columns
    got = [_norm(list(r)) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [_norm(list(r)) for r in cur.fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert close(g, w, rel, abs_), (g, w)
