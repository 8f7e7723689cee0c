"""Naive Bayes category prediction for products with no match in the category lookup."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    upper,
    when,
)

# One in this many categorised products is held out of training for model evaluation.
HOLD_OUT_EVERY = 5

# Feature hashing bounds the model size regardless of the size of the product catalogue.
HASHED_FEATURES = 1 << 16
SMOOTHING = 0.02


def _product_terms() -> Column:
    """Return distinct tokens for the product name, product line and log-scale cost bucket."""
    name = upper(coalesce("product_name", lit("")))
    line_token = concat_ws("=", lit("line"), "product_line")
    cost_token = concat_ws(
        "=", lit("cost"), floor(log2(greatest("cost", lit(0)) + 1.0))
    )
    name_tokens = regexp_extract_all(name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(concat(name_tokens, array(line_token, cost_token)))


def infer_categories(products: DataFrame) -> DataFrame:
    """Predict a category for every row of the product dimension from its name, line and cost.

    ``data_split`` distinguishes training rows (``train``), held-out categorised rows (``test``)
    and rows without a category (``unlabelled``).
    """
    category = col("product_categories")
    data_split = (
        when(category.isNull(), "unlabelled")
        .when(col("product_key") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES
    )
    df = hashing_tf.transform(
        products.withColumns({"data_split": data_split, "terms": _product_terms()})
    )
    train_df = df.where(col("data_split") == "train")
    # Safe to collect: the number of labels is bounded by the small category lookup table.
    labels = sorted(row[0] for row in train_df.select(category).distinct().collect())
    predicted_category = lit(None).cast("string")
    if labels:
        labelled_df = train_df.withColumn(
            "label", array_position(lit(labels), category) - 1
        )
        df = NaiveBayes(smoothing=SMOOTHING).fit(labelled_df).transform(df)
        predicted_category = get(lit(labels), col("prediction").cast("int"))
    return df.select(
        "product_key",
        category,
        "data_split",
        predicted_category.alias("predicted_category"),
    )
