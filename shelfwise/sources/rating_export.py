"""The text export of ratings: declared schema, normalised values, rejected rows.

Every column of the export is text.  Book ids are trimmed and upper-cased,
ratings must read as a decimal number from 1 to 5, ``verified`` is true or
false in any letter case (else null), and the review day must be a real
``MM D, YYYY`` date.  Rejected rows keep their original text and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.functions.dates import parse_review_day
from shelfwise.functions.review_json import trim_space

#: Declared schema of the export: all text, nothing inferred.
RATING_EXPORT_SCHEMA = StructType([
    StructField(c, StringType()) for c in ("productID", "rating", "reviewerID", "reviewTime", "verified")
])

#: A decimal number written with digits and an optional fractional part, e.g. "5", "4.0".
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet export with the declared text schema."""
    return spark.read.schema(RATING_EXPORT_SCHEMA).parquet(path)


def normalise(export: DataFrame) -> DataFrame:
    """All rows with normalised columns and ``reason`` (null when accepted)."""
    text = trim_space("rating")
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    low = F.lower(F.col("verified"))
    day = parse_review_day("reviewTime")
    reason = (
        F.when(value.isNull() | ~value.between(1.0, 5.0), F.lit("bad_rating"))
        .when(day.isNull(), F.lit("bad_date"))
    )
    return export.select(
        F.upper(trim_space("productID")).alias("productID"),
        F.col("reviewerID"),
        value.alias("rating"),
        F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False)).alias("verified"),
        day.alias("review_date"),
        reason.alias("reason"),
        F.struct(*[F.col(c) for c in RATING_EXPORT_SCHEMA.names]).alias("raw"),
    )


def accepted(normalised: DataFrame) -> DataFrame:
    return normalised.where(F.col("reason").isNull()).select("productID", "reviewerID", "rating", "verified", "review_date")


def rejected(normalised: DataFrame) -> DataFrame:
    return normalised.where(F.col("reason").isNotNull()).select("raw.*", "reason")
