"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "a",
    "twice twice",
    "twice twice",
    "\ufeffmark first",
    "nul\x00byte\x1c and \x0b tabs\t\r\nend\r\n",
    "no\u00a0break \u2028 wide\u3000space \u0085",
    "naïve cafe\u0301 ÉCOLE İstanbul straße",
    "数据 😀😀 𝒳 ½ ٣",
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output or temporary columns, plus a dotted name and a map."""
    conflicting_names = (
        "_result",
        "_text",
        "_more",
        "_salt",
        "_matched",
        "_rank",
        "odd.name",
        *names,
    )
    extra_columns = (lit("mine").alias(name) for name in conflicting_names)
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("tags"))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def stored(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    """Generate random words. Different seeds produce few words in common."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_strings(
    fragments: list[str], count: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Generate random concatenations of the given fragments for fuzzing text rules."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]
