"""Silver table constraints: strings of at most 50 characters and valid calendar dates."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, length, lit

from tallyhouse.functions.dates import has_eight_digits, parse_int_date
from tallyhouse.plans.silver import SALES_DATE_COLUMNS, build_silver_table
from tallyhouse.sources.schemas import CLEANED, MAX_TEXT_LENGTH


class LimitError(ValueError):
    """Raised when rows violate a table's string length or date constraints."""


def count_limit_violations(table: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the table's ``too_long_rows``, ``longest_text`` and ``bad_date_rows``.

    String length is measured after cleaning. A bad date has eight digits but cannot be parsed.
    """
    df = build_silver_table(table, raw, as_of)
    has_bad_date = lit(False)
    if table == "crm_sales_details":
        # Use the raw order lines: cleaning nullifies bad dates and leaves strings unchanged.
        date_columns = map(col, SALES_DATE_COLUMNS)
        df = raw
        has_bad_date = reduce(
            or_,
            (has_eight_digits(c) & parse_int_date(c).isNull() for c in date_columns),
        )
    max_length = greatest(
        *(length(name) for name, dtype in CLEANED[table].items() if dtype == "string")
    )
    return df.agg(
        count_if(max_length > MAX_TEXT_LENGTH).alias("too_long_rows"),
        F.max(max_length).alias("longest_text"),
        count_if(has_bad_date).alias("bad_date_rows"),
    )


def enforce_limits(table: str, raw: DataFrame, as_of: datetime) -> None:
    """Raise :class:`LimitError` with the violation counts if any row violates a constraint."""
    too_long_count, _, bad_date_count = count_limit_violations(
        table, raw, as_of
    ).first()
    if too_long_count or bad_date_count:
        raise LimitError(
            f"{too_long_count} rows have text of more than {MAX_TEXT_LENGTH} characters, "
            f"and {bad_date_count} a date that is no real day"
        )
