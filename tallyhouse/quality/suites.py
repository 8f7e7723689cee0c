"""Post-load data quality suites that persist violations and report which checks passed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.layers import Layers
from tallyhouse.quality import checks, rules
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import files

SILVER_CHECKS: Mapping[str, Callable[[Layers], DataFrame]] = {
    "check_primary_key": rules.unsound_ids,
    "check_whitespace": rules.padded_names,
    "check_non_negative": rules.bad_costs,
    "check_interval": rules.inverted_intervals,
    "check_int_date": rules.implausible_sales_dates,
    "check_date_order": rules.orders_after_shipment,
    "check_date_range": rules.implausible_birth_dates,
    "check_amounts": rules.inconsistent_amounts,
    "check_key_match": rules.unknown_erp_customers,
}


def run_suite(
    spark: SparkSession,
    suite: Mapping[str, Callable[[], DataFrame]],
    findings_path: str,
) -> DataFrame:
    """Run checks in parallel and return each one's ``violations`` count and ``passed`` flag.

    Each check's violations are written as Parquet to a new folder, ``<findings_path>/<check_name>``.
    """

    def run_check(name: str) -> tuple[str, int]:
        return (
            name,
            files.write_parquet_with_counts(suite[name](), f"{findings_path}/{name}")[
                "rows"
            ],
        )

    results = run_in_parallel(spark, run_check, suite)
    summary_df = files.create_small_dataframe(
        spark, {"check_name": "string", "violations": "bigint"}, results
    )
    return summary_df.withColumn("passed", col("violations") == 0)


def run_silver_suite(
    spark: SparkSession, layers: Layers, findings_path: str
) -> DataFrame:
    """Check keys, names, costs, dates and amounts in the bronze and silver tables."""
    suite = {name: partial(rule, layers) for name, rule in SILVER_CHECKS.items()}
    return run_suite(spark, suite, findings_path)


def run_gold_suite(
    spark: SparkSession, layers: Layers, findings_path: str
) -> DataFrame:
    """Check the star schema for customer join fan-out, gender conflicts and orphaned sales."""
    fact_df = layers.gold("fact_sales")
    orphans_df = checks.find_orphans(
        fact_df, rules.get_referenced_dimensions(layers), trust_keys=layers.is_derived
    )

    def filter_orphans(key: str) -> DataFrame:
        return orphans_df.where(checks.lacks(key)).select(*fact_df.columns)

    suite = {
        "join_fanout": partial(rules.multiplied_customers, layers),
        "gender_conflict": partial(rules.contradicting_genders, layers),
        "missing_customer": partial(filter_orphans, "customer_key"),
        "missing_product": partial(filter_orphans, "product_key"),
        "missing_dimension": partial(orphans_df.select, *fact_df.columns),
    }
    return run_suite(spark, suite, findings_path)
