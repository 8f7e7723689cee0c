"""Standardize codes, keys and names that the two source systems format differently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    rtrim,
    substr,
    substring,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN = "n/a"


def match_key(text: Column | str) -> Column:
    """Normalize a string key for comparison: upper case, without trailing spaces."""
    return upper(rtrim(text))


def null_safe_key(value: Column | str) -> Column:
    """Encode a value as a null-safe join key, so that nulls match only other nulls."""
    return coalesce(concat(lit("="), value), lit(""))


def _map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return try_element_at(label_map, upper(trim(code)))


def decode_codes(
    code: Column, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Look up a code in ``labels`` (upper-case keys), ignoring its case and padding.

    Unmapped and null codes become ``default``.
    """
    return coalesce(_map_code_to_label(code, labels), lit(default))


def normalize_values(
    value: Column, aliases: Mapping[str, str], blank: str = UNKNOWN
) -> Column:
    """Expand known aliases, replace empty and null values with ``blank``, and trim the rest."""
    trimmed = trim(value)
    return coalesce(
        _map_code_to_label(value, aliases), when(trimmed != "", trimmed), lit(blank)
    )


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    has_prefix = upper(substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(text)


def strip_chars(text: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return translate(text, chars, "")


def prefer_source(primary: Column, fallback: Column, unknown: str = UNKNOWN) -> Column:
    """Return the primary source's value, using ``fallback`` when it is null or ``unknown``."""
    return coalesce(when(primary != unknown, primary), fallback, lit(unknown))


def full_name(first: Column, last: Column) -> Column:
    """Concatenate first and last name with a space, treating nulls as empty strings."""
    return concat(coalesce(first, lit("")), lit(" "), coalesce(last, lit("")))
