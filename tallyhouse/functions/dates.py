"""Date arithmetic and cleaning of source system dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    format_string,
    lit,
    make_ym_interval,
    raise_error,
    when,
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return lit(value.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def year_diff(start: Column, end: Column) -> Column:
    """Count the year boundaries from ``start`` to ``end``: 31 December to 1 January is 1."""
    return F.year(end) - F.year(start)


def month_diff(start: Column, end: Column) -> Column:
    """Count the month boundaries from ``start`` to ``end``: 31 January to 1 February is 1."""
    return year_diff(start, end) * 12 + F.month(end) - F.month(start)


def has_eight_digits(value: Column) -> Column:
    """Check whether an integer has the length of a ``yyyymmdd`` date."""
    return value.between(10_000_000, 99_999_999)


def parse_int_date(value: Column, strict: bool = False) -> Column:
    """Parse an eight-digit ``yyyymmdd`` integer as a date, returning null for invalid values.

    With ``strict``, an eight-digit value that is not a valid date raises an error instead.

    The date is built by adding months and days to the end of year 0, which is several times cheaper
    than string parsing and never throws. An invalid month or day is detected because the result
    rolls over into a different month.
    """
    year = (value / 10_000).cast("int")
    month = (value / 100).cast("int") % 100
    day = value % 100
    prior_month_end = add_months(lit("0000-12-31").cast("date"), year * 12 + month - 13)
    candidate_date = date_add(prior_month_end, day)
    parsed = when(
        has_eight_digits(value) & (F.month(candidate_date) == month), candidate_date
    )
    if strict:
        error = raise_error(format_string("%d is no real day", value))
        parsed = parsed.when(has_eight_digits(value), error)
    return parsed


def is_recent(day: Column, as_of: datetime, years: int) -> Column:
    """Check if ``day`` starts at or after ``as_of`` minus ``years``, including future dates."""
    return day.cast("timestamp_ntz") >= timestamp_ntz_literal(as_of) - make_ym_interval(
        lit(years)
    )


def null_recent_date(day: Column, as_of: datetime, years: int) -> Column:
    """Null out dates matching :func:`is_recent`, such as implausibly recent birth dates."""
    return when(~is_recent(day, as_of, years), day)
