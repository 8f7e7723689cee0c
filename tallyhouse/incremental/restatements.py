"""An incrementally maintained monthly sales summary that records each delivery's changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when, zeroifnull

from tallyhouse.incremental.merges import (
    COMPACT_AFTER,
    mark_as_initial_load,
    iter_deliveries,
    order_lines_table,
)
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.operators.versions import last_per_group
from tallyhouse.plans.silver import clean_sales
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.schemas import DELIVERY_NO

RESTATEMENTS_SCHEMA = {
    DELIVERY_NO: "int",
    "order_month": "date",
    "lines_removed": "bigint",
    "lines_added": "bigint",
    "sales_change": "bigint",
    "total_lines": "bigint",
    "total_sales": "bigint",
}


class MonthlySales:
    """Order lines and monthly totals, stored under ``target`` and updated from raw deliveries.

    Each delivery appends one row per affected month, with the delta and the new totals. Totals are
    computed incrementally from the previous totals rather than re-aggregated from the order lines.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.lines = order_lines_table(spark, f"{target}/lines")
        self._months = BatchedTable(spark, f"{target}/months", RESTATEMENTS_SCHEMA)

    def catch_up(self, first_load: DataFrame, deliveries: DataFrame) -> None:
        """Write the initial load if it is missing, then apply pending deliveries."""
        self.lines.start(lambda: mark_as_initial_load(clean_sales(first_load)))
        self._months.start(lambda: self._restate(None, added=self.lines.read()))
        for delivery_no, added_df in iter_deliveries(clean_sales(deliveries)):
            self._apply(delivery_no, added_df)
        self.lines.compact(COMPACT_AFTER)

    def summary(self) -> DataFrame:
        """Return the current ``total_lines`` and ``total_sales`` for each ``order_month``."""
        latest_df = last_per_group(self._months.read(), ["order_month"], [DELIVERY_NO])
        return latest_df.select("order_month", "total_lines", "total_sales")

    def restatements(self) -> DataFrame:
        """Return the deltas and updated totals for each delivery and affected month."""
        return self._months.read().where(col(DELIVERY_NO).isNotNull())

    def _apply(self, delivery_no: int, added_df: DataFrame) -> None:
        def build_restatements() -> DataFrame:
            removed_df = self.lines.read("sls_order_dt", "sls_sales", only=added_df)
            return self._restate(delivery_no, added=added_df, removed=removed_df)

        # Update the monthly totals first: they need the lines this delivery is about to replace.
        self._months.apply(delivery_no, build_restatements)
        self.lines.apply(delivery_no, lambda: added_df)

    def _restate(self, delivery_no: int | None, **changes: DataFrame) -> DataFrame:
        deltas = {
            label: order_lines.select(
                trunc("sls_order_dt", "MM").alias("order_month"),
                lit(1).alias("total_lines"),
                col("sls_sales").alias("total_sales"),
            )
            for label, order_lines in changes.items()
        }

        def sum_for(label: str, column: str) -> Column:
            return zeroifnull(F.sum(when(col("part") == label, col(column))))

        lines_added = sum_for("added", "total_lines")
        lines_removed = sum_for("removed", "total_lines")
        sales_change = sum_for("added", "total_sales") - sum_for(
            "removed", "total_sales"
        )
        return (
            union_labelled("part", {**deltas, "before": self.summary()})
            .groupBy("order_month")
            .agg(
                lit(delivery_no).alias(DELIVERY_NO),
                lines_removed.alias("lines_removed"),
                lines_added.alias("lines_added"),
                sales_change.alias("sales_change"),
                (sum_for("before", "total_lines") + lines_added - lines_removed).alias(
                    "total_lines"
                ),
                (sum_for("before", "total_sales") + sales_change).alias("total_sales"),
            )
            .where(col("lines_added") + col("lines_removed") > 0)
        )


def restate_monthly_sales(
    target: str, first_load: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Update the monthly summary at ``target`` and return all its restatements."""
    monthly_sales = MonthlySales(first_load.sparkSession, target)
    monthly_sales.catch_up(first_load, deliveries)
    return monthly_sales.restatements()
