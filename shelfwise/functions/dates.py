"""Review-day strings.

Review days are written ``MM D, YYYY`` (two-digit month, day without a
leading zero, four-digit year), e.g. ``03 7, 2014``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shape of a review-day string: two-digit month, 1-2 digit day, comma, four-digit year.
REVIEW_DAY_PATTERN = r"^[0-9]{2} [0-9]{1,2}, [0-9]{4}$"


def parse_review_day(col: str | Column) -> Column:
    """The calendar date of a ``MM D, YYYY`` string; null when the text is not
    of that shape or names no real day (e.g. ``02 30, 2010``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(REVIEW_DAY_PATTERN), F.try_to_date(c, "MM d, yyyy"))
