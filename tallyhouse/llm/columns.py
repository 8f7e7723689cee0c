"""Column expressions shared by the text operators. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    shiftright,
    size,
    substring,
    transform,
    unhex,
    when,
)

from tallyhouse.operators.shaping import unused_column_name

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def sanitize_text(col_name: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a shuffle or join key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def evaluate_once(df: DataFrame, expr: Column) -> tuple[DataFrame, str]:
    """Add an expensive expression as a temporary column; return the DataFrame and column name.

    Wrapping the expression in a generator stops Spark from inlining it into downstream filters.
    """
    temp_col = unused_column_name(df)
    return df.select("*", explode(F.array(expr)).alias(temp_col)), temp_col


def flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting columns of the same name."""
    fields = df.schema[col_name].dataType.names
    return df.withColumns({field: col(col_name)[field] for field in fields}).drop(
        col_name
    )


def with_fields(df: DataFrame, expr: Column) -> DataFrame:
    """Evaluate an expensive struct expression once and add its fields as columns."""
    return flatten_struct(*evaluate_once(df, expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body reads it in a loop."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Each pass doubles the range that an element covers. This takes O(n log n) steps, whereas
    appending to an accumulator array would take O(n^2).
    """

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_pass)

    return let(values, scan)


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32, so that substrings can be read without scanning from the start."""
    return encode(text, "UTF-32")


def fixed_width_substring(utf32: Column, start: Column, end: Column) -> Column:
    """Extract zero-based code point range ``[start, end)`` from :func:`encode_fixed_width` text."""
    # The decoder strips one byte order mark, so prepend one to preserve any in the text itself.
    with_bom = concat(
        lit(_BYTE_ORDER_MARK), substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return decode(with_bom, "UTF-32")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``; text without spans is returned unchanged.

    Spans have a ``start`` and an exclusive ``end`` in code points, and must be sorted by start.
    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                fixed_width_substring(utf32, prev_end, span["start"]), replacement(span)
            )
            return when(span["start"] >= prev_end, segment)

        suffix = fixed_width_substring(
            utf32, element_at(max_ends, -1), shiftright(length(utf32), 2)
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    utf32 = encode_fixed_width(make_valid_utf8(text))
    rebuilt = let(
        utf32, lambda utf32: let(max_ends, lambda max_ends: rebuild(utf32, max_ends))
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)
