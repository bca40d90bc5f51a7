"""Date coercion and date ranges."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | dt.date | str

# Default start date for loads.
HISTORY_START = dt.date(2018, 1, 1)


def as_date(value: DateLike | None = None) -> Column:
    """Cast a column, date, timestamp or ISO string to a date column, defaulting to the current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def in_load_range(start: DateLike, end: DateLike | None) -> Column:
    """Check whether ``date`` is between ``start`` (inclusive) and ``end`` (exclusive; today if None)."""
    return (F.col("date") >= as_date(start)) & (F.col("date") < as_date(end))


def in_period(start: Column, end: Column) -> Column:
    """Check whether ``date`` is between ``start`` and ``end``, inclusive. A null bound means unbounded."""
    date = F.col("date")
    return (start.isNull() | (date >= start)) & (end.isNull() | (date <= end))
