"""Keeping the current row per key as new rows arrive (edits, late arrivals).

A merge unions the stored table with the arriving batch and keeps, per key,
the row with the greatest order value.  ``max_by`` is an associative partial
aggregate, so the result does not depend on how the input was cut into
batches, a replayed batch changes nothing, and an old edit arriving late
never wins over a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.batch_tables import BUCKET, KeyedTable


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One whole row per key: the one with the greatest ``order`` columns
    (compared left to right); among full ties any one of them."""
    cols = df.columns
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_latest(current: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The table after merging ``batch`` into ``current``.

    Rows of a keyed table are shuffled once, by bucket, which also brings equal keys together.
    """
    both = current.unionByName(batch)
    if BUCKET in both.columns:
        return latest_per_key(both.repartition(BUCKET), [BUCKET, *keys], order)
    return latest_per_key(both, keys, order)


def upsert_in_batches(batches: list[DataFrame], root: str, keys: list[str], order: list[str]) -> DataFrame:
    """Merge each batch in turn into a table under ``root``; a batch rewrites
    only the buckets of keys that it falls into.  Returns the table."""
    table = KeyedTable(batches[0].sparkSession, root, keys, batches[0].schema)
    for i, batch in enumerate(batches):
        table.update(i, batch, lambda old, new: merge_latest(old, new, keys, order))
    return table.read()
