"""Tables that grow by numbered batches, each written once however often it is run.

Batch N of a table goes to a fresh ``batch_id=N/attempt=<id>`` folder.  An attempt
that was cut off leaves files without a success marker, and readers take one
finished attempt of each batch and nothing else.  Nothing written is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished_batches(spark: SparkSession, table_dir: str, batch_id: int | str = "*") -> dict[int, str]:
    """The folder of one finished attempt for each batch that has any."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/batch_id={batch_id}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    attempts = sorted((f.getPath().getParent() for f in found), key=lambda p: p.toString(), reverse=True)
    return {int(p.getParent().getName().removeprefix("batch_id=")): p.toString() for p in attempts}


def read_batches(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The finished batches of a table, or those before one; None if there are none."""
    paths = [p for b, p in finished_batches(spark, table_dir).items() if before is None or b < before]
    return spark.read.option("basePath", table_dir).parquet(*paths) if paths else None


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write one batch's rows unless a finished attempt exists; returns the attempt's folder."""
    done = finished_batches(df.sparkSession, table_dir, batch_id)
    if not done:
        path = f"{table_dir}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path
    return done[batch_id]


#: Column of a row's place in a keyed table: a number that follows from its key.
BUCKET = "bucket"


class KeyedTable:
    """One row for each key, in buckets of keys, so that a small batch rewrites few files.

    Each batch writes the buckets that hold any of its keys, and an index that
    names the current folder of every bucket.  ``n_buckets`` stays the same for
    the life of a table; more buckets mean less to rewrite for a small batch.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, n_buckets: int = 64):
        self.spark, self.path, self.schema = spark, path, schema
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")

    def folders(self, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket after the last batch, or after the last one before ``before``."""
        done = finished_batches(self.spark, f"{self.path}/index")
        last = max((b for b in done if before is None or b < before), default=None)
        return {} if last is None else dict(map(tuple, self.spark.read.parquet(done[last]).select("bucket", "folder").collect()))

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """The current rows, or those of some buckets' folders."""
        folders = list(self.folders().values()) if folders is None else folders
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def update(self, batch_id: int, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Store ``merge(current, rows)``, which has a row for each key of either; safe to run again for the same batch.

        ``current`` has all rows of the buckets that ``rows`` falls into.  Both
        come with their ``BUCKET``.  A merge that leaves it in place has its rows
        together by bucket, so they are written where they are.
        """
        if finished_batches(self.spark, f"{self.path}/index", batch_id):
            return
        now = self.folders(batch_id)
        hit = [r[0] for r in rows.select(self.bucket).distinct().collect()]  # at most n_buckets
        if hit:
            current = self.read([now[b] for b in hit if b in now])
            merged = merge(current.withColumn(BUCKET, self.bucket), rows.withColumn(BUCKET, self.bucket))
            if BUCKET not in merged.columns:
                merged = merged.withColumn(BUCKET, self.bucket).hint("rebalance", BUCKET)
            folder = write_batch(merged, f"{self.path}/rows", batch_id, (BUCKET,))
            now |= {b: f"{folder}/bucket={b}" for b in hit}
        index = self.spark.createDataFrame(sorted(now.items()), "bucket int, folder string")
        write_batch(index.coalesce(1), f"{self.path}/index", batch_id)
