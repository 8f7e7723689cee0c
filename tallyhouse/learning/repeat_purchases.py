"""Predict each customer's repeat purchase probability with logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    struct,
    when,
)

from tallyhouse.sources.scratch import materialize

# A small ridge penalty keeps the weights finite when a small training set is perfectly separable.
REGULARIZATION = 1e-3

# Round scores so that task completion order cannot affect their last digits.
_SCORE_DECIMALS = 8


def _snapshot(cutoff: Column, horizon_months: int) -> Column:
    """Aggregate a customer's order dates into pre-cutoff features and a repeat purchase label."""
    order_date = col("sls_order_dt")
    before_cutoff = order_date < cutoff
    last_order = F.max(when(before_cutoff, order_date))
    features = array(
        log1p(datediff(cutoff, last_order)),
        datediff(cutoff, last_order) / 365,
        log1p(datediff(cutoff, F.min(order_date))),
        log1p(count_if(before_cutoff)),
        log1p(
            count_if(
                before_cutoff & (order_date >= add_months(cutoff, -horizon_months))
            )
        ),
    )
    ordered_again = F.max(
        ~before_cutoff & (order_date < add_months(cutoff, horizon_months))
    )
    return struct(
        last_order.alias("last_order_date"),
        ordered_again.alias("ordered_again"),
        features.alias("features"),
    )


def _select_snapshot(snapshots: DataFrame, snapshot_col: str) -> DataFrame:
    return (
        snapshots.select("customer_id", f"{snapshot_col}.*")
        .dropna(subset=["last_order_date"])
        .withColumn("features", array_to_vector(col("features")))
    )


def repeat_purchase_scores(
    sales: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Estimate how likely each customer seen before ``cutoff`` is to reorder within the horizon.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the
    cutoff. Sales on or after the cutoff only populate ``ordered_again``, for evaluation.
    """
    cutoff_date = lit(cutoff)
    snapshots = materialize(
        sales.select(col("sls_cust_id").alias("customer_id"), "sls_order_dt")
        .dropna()
        .distinct()
        .groupBy("customer_id")
        .agg(
            _snapshot(add_months(cutoff_date, -horizon_months), horizon_months).alias(
                "then"
            ),
            _snapshot(cutoff_date, horizon_months).alias("now"),
        )
    )
    training = _select_snapshot(snapshots, "then").withColumn(
        "label", col("ordered_again").cast("double")
    )
    current = _select_snapshot(snapshots, "now")
    n_examples, n_positives = training.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if 0 < n_positives < n_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARIZATION
        )
        scored = regression.fit(training).transform(current)
    else:
        # Without both classes to train on, fall back to the Laplace-smoothed base rate.
        scored = current.withColumn(
            "prediction", lit((n_positives + 1) / (n_examples + 2))
        )
    score = F.round("prediction", _SCORE_DECIMALS).alias("score")
    return scored.select("customer_id", "last_order_date", "ordered_again", score)
