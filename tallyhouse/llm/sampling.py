"""Bounded, deterministic sampling of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, create_map, lit, xxhash64

from tallyhouse.operators.ordering import top_n_per_group


def balanced_sample(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows, with an equal quota per non-null ``label_col`` value.

    ``weight`` estimates how many distinct rows each sampled row represents. Rows are selected by
    hash, so the sample is independent of row order and partitioning, and duplicates do not skew it.
    Only about twice the sample size is shuffled.
    """
    df, row_hash = df.dropna(subset=[label_col]), xxhash64(*df.columns)
    counts = (
        df.groupBy(label_col)
        .agg(approx_count_distinct(row_hash))
        .limit(size + 1)
        .collect()
    )
    if len(counts) > size:
        raise ValueError(
            f"A sample of {size} rows cannot hold every value of {label_col}."
        )
    rows_per_label = size // max(len(counts), 1)
    weights = [
        lit(entry)
        for label, n in counts
        for entry in (label, max(n / rows_per_label, 1.0))
    ]
    weight = create_map(*weights)[col(label_col)] if counts else lit(1.0)
    candidates = df.where(
        F.abs(row_hash / 2.0**63) * weight <= 2 + 16 / rows_per_label
    ).distinct()
    sample = top_n_per_group(
        candidates, [label_col], [row_hash], rows_per_label, "_rank"
    )
    return sample.drop("_rank").withColumn("weight", weight)
