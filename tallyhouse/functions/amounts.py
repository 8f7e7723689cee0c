"""Repairs for order lines, where the amount should equal quantity times price.

Each repair uses the raw source values, never the other repair's output, and 64-bit arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from tallyhouse.functions.arithmetic import int_div


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity times absolute price or, when that is null, the source amount if positive."""
    expected = quantity.cast("bigint") * F.abs(price.cast("bigint"))
    return coalesce(expected, when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if positive, otherwise amount / quantity truncated to an integer."""
    return coalesce(when(price > 0, price), int_div(amount.cast("bigint"), quantity))
