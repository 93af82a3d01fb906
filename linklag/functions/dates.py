"""Date and timestamp expressions used across the jobs.

All of these are built-in Column expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted values of the ``day_arithmetic`` option.
CALENDAR = "calendar"
YYYYMMDD = "yyyymmdd"

_STAMP_DIGITS = r"^[0-9]{14}\z"


def parse_touched(col: Column | str) -> Column:
    """The date of a ``yyyyMMddHHmmss`` stamp from its first eight characters.

    Only the leading eight characters are read, as a MySQL ``%Y%m%d`` parse
    of the full stamp does; NULL, short, non-numeric or impossible dates
    (``20200231``, ``00000000``) give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def date_number(col: Column | str) -> Column:
    """A date as the number ``yyyy * 10000 + mm * 100 + dd``."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def days_between(later: Column | str, earlier: Column | str, day_arithmetic: str = CALENDAR) -> Column:
    """How far ``later`` is ahead of ``earlier``.

    ``calendar`` counts calendar days. ``yyyymmdd`` subtracts the dates as
    ``yyyymmdd`` numbers, the way MySQL evaluates ``date - date``, so 30 June
    to 1 July gives 71.
    """
    later_c = F.col(later) if isinstance(later, str) else later
    earlier_c = F.col(earlier) if isinstance(earlier, str) else earlier
    if day_arithmetic == CALENDAR:
        return F.datediff(later_c, earlier_c).cast("long")
    if day_arithmetic == YYYYMMDD:
        return date_number(later_c) - date_number(earlier_c)
    raise ValueError(f"day_arithmetic must be {CALENDAR!r} or {YYYYMMDD!r}, not {day_arithmetic!r}")


def parse_stamp(col: Column | str) -> Column:
    """A full ``yyyyMMddHHmmss`` stamp as a UTC timestamp, NULL when invalid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(_STAMP_DIGITS),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyyMMddHHmmssX")),
    )


def stamp_problem(col: Column | str) -> Column:
    """Why a stamp is not a valid ``yyyyMMddHHmmss`` value, NULL when it is.

    ``null`` for a missing stamp, ``format`` when it is not exactly fourteen
    ASCII digits, ``value`` when the digits are no real date and time.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(~c.rlike(_STAMP_DIGITS), F.lit("format"))
        .when(parse_stamp(c).isNull(), F.lit("value"))
    )


def parse_listing_date(col: Column | str) -> Column:
    """A ``dd-Mon-yyyy`` token such as ``05-Jul-2020`` as a date, NULL if unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "d-MMM-yyyy")


def utc_timestamp(col: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in ``pattern`` read as a UTC timestamp, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(pattern + "X"))


def iso_date_text(col: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def month_text(col: Column | str) -> Column:
    """A date or timestamp as ``yyyy-MM`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")
