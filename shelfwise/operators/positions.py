"""Global positions in a total order, computed without a single-task window.

``row_number() over (order by ...)`` without ``partitionBy`` moves every row
into one task.  Instead the rows are range-partitioned on the order key and
sorted inside each partition; a row's position is the number of rows in the
partitions before its own plus its place inside the partition.  Only one
count per partition reaches the driver.

The order must be total (include tie-breaking columns) so that a recomputed
partition numbers its rows the same way.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.workspace import shared_dir

_ID = "_shelfwise_row_id"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in the low 33 bits


def with_positions(
    df: DataFrame,
    order_by: list[Column],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Return ``(df + pos_col, row count)``; ``pos_col`` runs 0..n-1 in ``order_by`` order.

    The result is checkpointed into the session's checkpoint folder, so later
    stages read stable positions even if executors are lost.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.withColumn(_ID, F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        part = F.shiftright(F.col(_ID), _LOCAL_BITS)
        counts = sorted(
            (r[0], r[1]) for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1))).collect()
        )
        offsets, running = {}, 0
        for p, c in counts:
            offsets[p] = running
            running += c
        if offsets:
            pairs = [x for p, o in offsets.items() for x in (F.lit(p).cast("bigint"), F.lit(o).cast("bigint"))]
            offset = F.element_at(F.create_map(*pairs), part)
        else:
            offset = F.lit(0).cast("bigint")
        local = F.col(_ID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
        shared_dir(spark)
        result = tagged.withColumn(pos_col, offset + local).drop(_ID).checkpoint(eager=True)
    finally:
        tagged.unpersist()
    return result, running



def nth_smallest(df: DataFrame, key: str, n: int, buckets: int = 4096, exact_below: int = 100_000) -> int | None:
    """The ``n``-th smallest value of the unique, non-null integer column ``key``
    (the largest value when there are fewer rows; None when empty or n <= 0).

    ``df.where(key <= result)`` then holds exactly the first ``n`` rows by
    ``key``, without a top-n merge in one task.  The value range is cut into
    ``buckets`` equal-width buckets and only their counts reach the driver;
    the bucket holding the ``n``-th value is searched the same way until at
    most ``exact_below`` rows remain, which are sorted to pick the value.
    ``df`` should be materialised (a written table), as it is scanned once
    per level.
    """
    if n <= 0:
        return None
    col = F.col(key)
    lo, hi, total = df.agg(F.min(col), F.max(col), F.count(col)).first()
    if not total:
        return None
    if total <= n:
        return hi
    need, count = n, total
    while count > exact_below:
        width = -(-(hi - lo + 1) // buckets)
        bucket = F.expr(f"(`{key}` - {lo}) div {width}")
        counts = sorted(
            (r[0], r[1])
            for r in df.where(col.between(lo, hi)).groupBy(bucket.alias("b")).agg(F.count(F.lit(1))).collect()
        )
        for b, c in counts:
            if c >= need:
                start = lo + b * width
                lo, hi, count = start, min(hi, start + width - 1), c
                break
            need -= c
    return df.where(col.between(lo, hi)).select(col).orderBy(col).offset(need - 1).limit(1).first()[0]
