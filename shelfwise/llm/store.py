"""Tables that a job writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.sources.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can reach, however
    often they read them and whichever executors are lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
