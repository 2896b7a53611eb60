"""Drawing the documents that resemble a target collection.

Runs of words are hashed into buckets by CRC-32.  A document weighs as much as
its buckets are more frequent in the target than in all documents, and random
noise on the weights makes the highest scores a weighted draw without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.encoding import text_slices
from shelfwise.llm.store import stored
from shelfwise.llm.substring_crcs import RunningCrcs
from shelfwise.llm.words import NOT_ALPHANUMERIC, Words
from shelfwise.operators.positions import with_positions


def feature_buckets(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words of each text, the run's text, and the texts' words.

    A run's words are joined by one blank.  Words are letters, digits and all
    signs beyond ASCII, with ASCII letters in lower case.
    """
    words = Words(column, NOT_ALPHANUMERIC)
    data, begin = words.joined(1)
    end = begin + words.end - words.start
    crcs, n_words = RunningCrcs(data), np.diff(words.first)
    text = np.repeat(np.arange(len(column)), n_words)
    left = words.first[1:][text] - np.arange(len(text))  # words from each one to its text's end
    found, of = [], []
    for n in range(1, longest + 1):
        at = np.flatnonzero(left >= n)
        found.append(crcs.between(begin[at], end[at + n - 1]) % np.uint32(buckets))
        of.append(text[at])
    return np.concatenate(found).astype(np.int64), np.concatenate(of), n_words


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """The features of all texts in each bucket; ``buckets`` numbers at most reach the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            total += np.bincount(feature_buckets(part.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").where("text is not null").mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target, as a logarithm in thousandths, rounded down."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def draw_similar(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score, rank and n_words of every row of ``docs``.

    ``percent`` of the documents with ``least_words`` words or more are drawn, in
    proportion to how well they fit the texts of ``target``; their ranks run from
    1, and those of the others are null.  The noise depends on ``seed`` and
    doc_id alone.  Equal scores go to the smaller doc_id.  A null text has no
    features and weight 0.  Repeated ids each give their row; a null id gets no
    noise, so no score, and is not drawn.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bucket, text, n_words = feature_buckets(part.column("text"), longest, buckets)
            n = np.bincount(text, minlength=len(part))
            total = np.bincount(text, gains[bucket], len(part)).astype(np.int64)  # whole numbers below 2 ** 53
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1)), pa.array(n_words)], ["doc_id", "n_features", "weight", "n_words"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features bigint, weight bigint, n_words bigint")
    weighed = stored(weighed.withColumn("score", F.col("weight") + noise), "weights")
    fits = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ranked, n = with_positions(weighed.where(fits), [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight"), F.asc("n_words")])
    drawn = ranked.withColumn("rank", F.when(F.col("pos") < percent * n // 100, F.col("pos") + 1)).drop("pos")
    rows = drawn.unionByName(weighed.where(~fits).withColumn("rank", F.lit(None).cast("bigint")))
    return rows.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
