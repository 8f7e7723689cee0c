"""Arithmetic on integer currency amounts: division truncates toward zero and never raises."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    try_divide,
    when,
)


def int_div(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero; return null when the divisor is 0."""
    return when(divisor != 0, call_function("div", dividend, divisor))


def int_div_or_zero(dividend: Column, divisor: Column) -> Column:
    """Like :func:`int_div`, but return 0 for a zero divisor, the convention for report averages."""
    return when(divisor == 0, 0).otherwise(call_function("div", dividend, divisor))


def int_avg(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Return the mean of the non-null values in a group or window, truncated toward zero."""
    total, count = F.sum(value), F.count(value)
    if over is not None:
        total, count = total.over(over), count.over(over)
    return int_div(total, count)


def stable_round(mean: Column, decimals: int) -> Column:
    """Round a floating-point mean to ``decimals`` places, with ties away from zero.

    The low-order bits of a floating-point sum depend on summation order. They are rounded off
    first, so ties round the same way regardless of partitioning.
    """
    return F.round(F.round(mean, decimals + 8), decimals)


def widen_integer(value: Column) -> Column:
    """Cast an integer to decimal so that multiplication cannot overflow or lose precision."""
    return value.cast("decimal(19,0)")


def percent_label(part: Column, whole: Column, decimals: int = 3) -> Column:
    """Format a ratio as a percentage such as ``50%`` or ``33.333%``, or just ``%`` if undefined."""
    percent = F.round(
        try_divide(widen_integer(part) * 100, widen_integer(whole)), decimals
    ).cast("string")
    trimmed = regexp_replace(percent, r"(\.\d*[1-9])0*$|\.0*$", "$1")
    return concat_ws("", trimmed, lit("%"))


def fill_default(value: Column, default: object) -> Column:
    """Replace nulls with ``default``, leaving other values unchanged."""
    return coalesce(value, lit(default))
