"""Reproducible hash rules for splitting and folding reader-book pairs.

A pair's side of a split must not depend on partitioning, row order or the
engine, so it is derived from the MD5 of ``reviewerID + '|' + asin`` (UTF-8).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_key(user: str | Column = "reviewerID", item: str | Column = "asin") -> Column:
    """The string ``user|item`` that all pair hashes are taken of."""
    return F.concat(F.col(user) if isinstance(user, str) else user, F.lit("|"),
                    F.col(item) if isinstance(item, str) else item)


def pair_md5(user: str | Column = "reviewerID", item: str | Column = "asin") -> Column:
    """Full 32-digit lower-case hex MD5 of the pair key."""
    return F.md5(pair_key(user, item))


def pair_hash32(user: str | Column = "reviewerID", item: str | Column = "asin") -> Column:
    """First 8 hex digits of the pair MD5 read as an unsigned 32-bit integer (bigint)."""
    return F.conv(F.substring(pair_md5(user, item), 1, 8), 16, 10).cast("bigint")


def pair_bucket(user: str | Column = "reviewerID", item: str | Column = "asin", buckets: int = 100) -> Column:
    """Bucket ``0..buckets-1`` of a pair: its 32-bit MD5 prefix modulo ``buckets``."""
    return F.pmod(pair_hash32(user, item), F.lit(buckets)).cast("int")
