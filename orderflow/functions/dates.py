"""Calendar days and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar features used by the tree models, in the order they are added.
CALENDAR_FIELDS = ("dayofweek", "month", "year", "weekofyear", "dayofyear", "quarter")

# A whole day, and perhaps a time of that day.
DAY_TEXT = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"


def to_day(column: Column | str) -> Column:
    """Calendar day of date text, a date or a timestamp.

    Text must name a valid day: anything else fails the job instead of
    turning into null, whatever the session's ANSI setting.  Timestamps
    without a zone keep their day.
    """
    column = F.col(column) if isinstance(column, str) else column
    written = column.cast("string")
    day = F.when(F.rlike(written, F.lit(DAY_TEXT)), F.try_to_date(column))
    bad = F.raise_error(F.concat(F.lit("Not a calendar day: "), written))
    return F.when(column.isNotNull() & day.isNull(), bad.cast("date")).otherwise(day)


def calendar_columns(ds: Column | str) -> dict[str, Column]:
    """Integer calendar fields of a day column.

    ``dayofweek`` counts Monday as 0, ``year`` is the calendar year and
    ``weekofyear`` the ISO-8601 week, so 2024-12-30 is year 2024, week 1.
    """
    ds = F.col(ds) if isinstance(ds, str) else ds
    return {
        "dayofweek": F.weekday(ds).cast("int"),
        "month": F.month(ds).cast("int"),
        "year": F.year(ds).cast("int"),
        "weekofyear": F.weekofyear(ds).cast("int"),
        "dayofyear": F.dayofyear(ds).cast("int"),
        "quarter": F.quarter(ds).cast("int"),
    }
