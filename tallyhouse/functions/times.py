"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert their input using the session time zone, which
shifts timestamps that fall in a daylight saving gap. These expressions are independent of the time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    month,
    rpad,
    split_part,
    substring_index,
    trunc,
    year,
)

UNKNOWN_MONTH = "unknown"


def time_literal(time: datetime) -> Column:
    """Return a datetime's wall-clock time as a ``timestamp_ntz`` literal."""
    return lit(time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def truncate_to_day(time: str) -> Column:
    return col(time).cast("date")


def truncate_to_month(time: str) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(time), "month")


def month_label(time: str) -> Column:
    """Format a timestamp as ``YYYY-MM``, or ``unknown`` if null, for use as a partition value."""
    return coalesce(
        substring_index(truncate_to_day(time).cast("string"), "-", 2),
        lit(UNKNOWN_MONTH),
    )


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down. The result is negative if ``end`` is earlier."""
    return floor((end - start).cast("decimal(20,6)")).cast("long")


def microsecond_text(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff``, always with six fractional digits."""
    text = time.cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)
