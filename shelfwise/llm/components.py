"""Connected groups of linked values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b): b, and a itself, linked to the smallest b of each a instead."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def linked_groups(links: DataFrame) -> DataFrame:
    """member and least, the smallest value that can be reached from it, for each value but the smallest.

    ``links`` has two integer columns, a and b, in either order.  Two steps take
    turns: every value links its larger neighbours to the smallest one, then
    its smaller ones.  The number of rounds grows with the logarithm of the
    longest chain, and no step gathers a group in one task.  Links with a null
    or to oneself say nothing.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("member"), F.col("b").alias("least"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        small = _to_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").unionByName(small.select("a", F.col("least").alias("b")))
        links = stored(small.distinct(), "links")


def group_names(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """print and component_id, the smallest doc_id of its group, for each print of ``rows`` (doc_id, print).

    ``groups`` is what ``linked_groups`` says of the prints.
    """
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    rooted = distinct.join(groups.withColumnRenamed("member", "print"), "print", "left").withColumn("root", F.coalesce("least", "print"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(first, "root").select("print", "component_id")
