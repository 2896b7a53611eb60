"""Parsing and validating raw JSON review lines without leaving the JVM.

The fields that a review needs are read as Spark's VARIANT type, which keeps
their JSON type, so a quoted ``"4.0"`` (a string) is told apart from ``4.0`` (a
number).  Other fields are skipped, repeated ones too.

``from_json`` reads the first JSON value of its input and ignores what follows
it.  "Exactly one JSON object" is therefore checked by parsing the trimmed text
``t`` twice, as ``{"line":t,"end":0}`` and as ``[t]``: the first has its end and
the second one element only when ``t`` is a single complete object.  Any text
after it breaks one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reasons a raw line cannot become a review row, in the order they are tested.
REJECT_REASONS = ("empty", "not_json", "missing_key", "bad_rating", "bad_time")

#: Variant type names of JSON numbers besides decimals.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_FIELDS = ("reviewerID", "asin", "overall", "unixReviewTime", "verified", "reviewTime", "reviewerName", "reviewText", "summary", "vote")
_LINE = f"line struct<{', '.join(f'{name}: variant' for name in _FIELDS)}, style: struct<`Format:`: variant>>, end int"
#: What ``from_json`` would accept beyond JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trim_space(col: str | Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks), not only blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == "STRING", F.lit(False))


def _is_number(v: Column) -> Column:
    k = _kind(v)
    return F.coalesce(k.isin(*_NUMBER_TYPES) | k.startswith("DECIMAL("), F.lit(False))


def parse_review_line(trimmed: Column) -> Column:
    """Struct with the parsed review fields and ``reason`` (null when valid).

    ``trimmed`` is the line with surrounding white space removed.  A time must
    be written as an integer: 100.0 and 1e2 are not.
    """
    whole = F.from_json(F.concat(F.lit('{"line":'), trimmed, F.lit(',"end":0}')), _LINE, _STRICT)
    # Read as text, a number keeps its notation.
    listed = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<struct<unixReviewTime: string>>", _STRICT)
    single_object = F.coalesce((whole["end"] == 0) & whole["line"].isNotNull() & (F.size(listed) == 1), F.lit(False))

    def field(name: str) -> Column:
        return whole["line"][name]

    def text(name: str) -> Column:
        return F.try_variant_get(field(name), "$", "string")

    reviewer, asin, overall, utime = field("reviewerID"), field("asin"), field("overall"), field("unixReviewTime")
    overall_value = F.try_variant_get(overall, "$", "double")
    key_ok = _is_string(reviewer) & _is_string(asin) & (F.length(text("reviewerID")) > 0) & (F.length(text("asin")) > 0)
    rating_ok = _is_number(overall) & overall_value.between(1.0, 5.0)
    time_value = F.try_variant_get(utime, "$", "bigint")
    as_written = F.try_element_at(listed, F.lit(1))["unixReviewTime"]
    time_ok = _is_number(utime) & F.coalesce(as_written.rlike("^-?[0-9]+$"), F.lit(False)) & time_value.isNotNull()

    reason = (
        F.when(trimmed == "", F.lit("empty"))
        .when(~single_object, F.lit("not_json"))
        .when(~key_ok, F.lit("missing_key"))
        .when(~rating_ok, F.lit("bad_rating"))
        .when(~time_ok, F.lit("bad_time"))
    )
    verified = field("verified")
    style_format = F.try_variant_get(whole["line"]["style"]["Format:"], "$", "string")
    return F.struct(
        reason.alias("reason"),
        text("reviewerID").alias("reviewerID"),
        text("asin").alias("asin"),
        overall_value.alias("overall"),
        F.when(F.coalesce(_kind(verified) == "BOOLEAN", F.lit(False)),
               F.try_variant_get(verified, "$", "boolean")).alias("verified"),
        text("reviewTime").alias("reviewTime"),
        text("reviewerName").alias("reviewerName"),
        text("reviewText").alias("reviewText"),
        text("summary").alias("summary"),
        time_value.alias("unixReviewTime"),
        text("vote").try_cast("bigint").alias("vote"),
        trim_space(style_format).alias("format"),
    )
