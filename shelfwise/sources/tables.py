"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables this library reads, one Parquet file or folder each.
REVIEW_TABLES = ("reviews", "review_lines", "rating_export", "rec_lists", "rating_predictions")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; columns are pruned and filters
    pushed into the Parquet scan by Catalyst when the caller selects/filters."""
    return spark.read.parquet(table_path(data_dir, name))
