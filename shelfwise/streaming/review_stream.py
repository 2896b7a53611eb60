"""Continuous ingestion of raw review lines, surviving restarts.

Lines are read with Structured Streaming from a landing folder of Parquet
files (one micro-batch per ``max_files_per_trigger`` files, in arrival order).
Each micro-batch is handled in ``foreachBatch``:

1. copies inside the batch collapse to the smallest offset per trimmed text;
2. texts already seen in earlier batches are dropped by an anti join on the
   SHA-256 of the text against the ``seen`` table (copies can arrive days
   apart, so this state is never expired);
3. the remaining lines are parsed exactly as the batch ingest does; valid
   rows go to ``reviews/batch_id=N``, the others to ``quarantine/batch_id=N``
   and their digests to ``seen/batch_id=N``;
4. optionally the valid rows are merged into ``latest``, the current review per
   (reader, book): greatest review time, then offset;
5. optionally what that changed is added to ``scores``, a row for each book.
   Stars are summed as decimals, so taking a replaced rating back leaves no
   rounding behind, however the lines are cut into batches.

Every output of batch N is written once (see ``sources.batch_tables``).  When a
batch is replayed after a stop (the checkpoint folder records which batches
committed), outputs that already have a finished attempt are left as they are,
and earlier batches are all that it reads.  So a stop and restart neither loses
nor doubles rows.  Late lines are never dropped: nothing here uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.latest import merge_latest
from shelfwise.sources import review_lines as RL
from shelfwise.sources.batch_tables import KeyedTable, read_batches, write_batch

LATEST_KEYS = ["reviewerID", "asin"]
LATEST_ORDER = ["unixReviewTime", "offset"]
#: Sums of stars; every double from 1 to 5 has its shortest digits in it.
STARS = "decimal(38, 17)"
LATEST_COLUMNS = ["reviewerID", "asin", "overall", "unixReviewTime", "offset"]


def latest_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The current review of each reader and book."""
    return KeyedTable(spark, f"{out_dir}/latest", LATEST_KEYS, "reviewerID string, asin string, overall double, unixReviewTime bigint, offset bigint")


def score_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The current reviews of each book: how many, the sum of their stars, and the time of the last."""
    return KeyedTable(spark, f"{out_dir}/scores", ["asin"], f"asin string, n_readers bigint, total {STARS}, last_review bigint")


def _score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What new current reviews change for each book; a replaced review's stars are taken back."""
    old = before.select(*LATEST_KEYS, F.col("overall").alias("was"), F.col("offset").alias("replaced"))
    changed = after.join(old, LATEST_KEYS, "left").where("replaced is null or replaced != offset")
    stars = F.col("overall").cast(STARS) - F.coalesce(F.col("was").cast(STARS), F.lit(0))
    return changed.groupBy("asin").agg(
        F.count_if(F.col("replaced").isNull()).alias("n_readers"), F.sum(stars).cast(STARS).alias("total"), F.max("unixReviewTime").alias("last_review"))


def _add_scores(current: DataFrame, changes: DataFrame) -> DataFrame:
    sums = [F.sum("n_readers").alias("n_readers"), F.sum("total").cast(STARS).alias("total"), F.max("last_review").alias("last_review")]
    return current.unionByName(changes).groupBy("asin").agg(*sums)


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, keep_latest: bool, keep_scores: bool = False) -> None:
    """Handle one micro-batch (see the module notes); safe to run again for the same id."""
    spark = batch.sparkSession
    distinct = RL.distinct_lines(batch)
    seen = read_batches(spark, f"{out_dir}/seen", batch_id)
    fresh = distinct if seen is None else distinct.join(seen.select("digest"), "digest", "left_anti")
    classified = RL.classify(fresh.drop("digest")).persist()
    reviews = write_batch(RL.valid_reviews(classified), f"{out_dir}/reviews", batch_id)
    write_batch(RL.rejected_lines(classified), f"{out_dir}/quarantine", batch_id)
    write_batch(classified.select(RL.text_digest("text").alias("digest"), "offset"), f"{out_dir}/seen", batch_id)
    classified.unpersist()
    if keep_latest or keep_scores:
        latest = latest_table(spark, out_dir)
        latest.update(batch_id, spark.read.parquet(reviews).select(*LATEST_COLUMNS), lambda old, new: merge_latest(old, new, LATEST_KEYS, LATEST_ORDER))
    if keep_scores:
        before, after = latest.folders(batch_id), latest.folders(batch_id + 1)
        hit = [b for b, folder in after.items() if before.get(b) != folder]
        changes = _score_changes(latest.read([before[b] for b in hit if b in before]), latest.read([after[b] for b in hit]))
        score_table(spark, out_dir).update(batch_id, changes, _add_scores)


def start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int = 1, keep_latest: bool = False, keep_scores: bool = False) -> StreamingQuery:
    """Start ingesting the lines in ``landing_dir``; returns the running query.

    Uses ``availableNow`` so the query processes what has landed and stops;
    a scheduler (or a long-running trigger) calls it again as files arrive.
    """
    stream = (
        spark.readStream.schema(RL.REVIEW_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir, keep_latest, keep_scores))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def ingested_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """All review rows ingested so far."""
    return read_batches(spark, f"{out_dir}/reviews").drop("batch_id").select(*RL.REVIEW_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine").drop("batch_id").select(*RL.QUARANTINE_COLUMNS)


def latest_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current review per reader and book after the last processed batch."""
    return latest_table(spark, out_dir).read()


def book_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readers, mean stars and last review time of every book after the last processed batch."""
    mean = F.col("total").cast("double") / F.col("n_readers")
    return score_table(spark, out_dir).read().select("asin", "n_readers", mean.alias("mean_rating"), "last_review")
