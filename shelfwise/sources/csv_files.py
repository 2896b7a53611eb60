"""CSV files with a header line, written and read with a declared schema.

Timestamps are written with microseconds and a UTC offset so that reading
back with the same schema returns the same instants; no types are guessed.
Nulls are written as ``\\N``, so empty strings stay apart from them, and text
keeps its surrounding blanks and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files under the new folder ``path`` (an
    existing folder is an error, never replaced)."""
    df.write.mode("errorifexists").options(**_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read header CSV with a declared schema (strict: no inference)."""
    return spark.read.options(**_OPTIONS, emptyValue="", multiLine="true").option("mode", "PERMISSIVE").schema(schema).csv(path)
