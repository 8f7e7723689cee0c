"""A warehouse updated incrementally from CRM deliveries, from bronze through to the reports.

Each delivery is applied to every table as one batch and committed once all tables have it. Readers
see a snapshot as of the last committed delivery, so they never see a partial one. On restart, an
interrupted delivery is applied only to the tables that are missing it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import match_key, null_safe_key
from tallyhouse.incremental import merges
from tallyhouse.incremental.gold import (
    MERGE_KEY_COLUMN,
    IncrementalDimension,
    IncrementalFact,
    IncrementalReport,
)
from tallyhouse.operators.shaping import add_load_timestamp, union_all
from tallyhouse.plans import gold, silver
from tallyhouse.plans.reports import report_customers, report_products
from tallyhouse.plans.star import StarSchema, stored_star
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.batches import FIRST_LOAD, BatchedTable
from tallyhouse.sources.files import exists, create_small_dataframe
from tallyhouse.sources.schemas import BRONZE, CLEANED, DELIVERY_NO, GOLD

_CUSTOMERS, _PRODUCTS, _SALES, *_ERP = BRONZE
_RUN_SCHEMA = {"as_of": "timestamp_ntz"}


class LiveWarehouse:
    """Bronze, silver and gold under ``root``. Gold is published as views named with ``prefix``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark, self.prefix = spark, prefix
        self.stream_progress = f"{root}/_progress"
        self._record = BatchedTable(spark, f"{root}/deliveries", _RUN_SCHEMA)
        self._bronze = {
            name: BatchedTable(spark, f"{root}/bronze/{name}", BRONZE[name])
            for name in BRONZE
        }
        self._history = merges.ProductHistory(spark, f"{root}/silver/{_PRODUCTS}")
        self._silver = {
            _CUSTOMERS: merges.customers_table(spark, f"{root}/silver/{_CUSTOMERS}"),
            _PRODUCTS: self._history.versions,
            _SALES: merges.order_lines_table(spark, f"{root}/silver/{_SALES}"),
        }
        for name in _ERP:
            schema = {**CLEANED[name], MERGE_KEY_COLUMN: "string"}
            self._silver[name] = BatchedTable(
                spark, f"{root}/silver/{name}", schema, MERGE_KEY_COLUMN
            )

        gold_args = spark, f"{root}/gold"
        customer_spec = gold.build_customer_dimension(self._merged)
        product_spec = gold.build_product_dimension(self._merged)
        self._customers = IncrementalDimension(
            *gold_args, "dim_customers", customer_spec
        )
        self._products = IncrementalDimension(*gold_args, "dim_products", product_spec)
        self._fact = IncrementalFact(*gold_args, [self._customers, self._products])
        self._reports = [
            IncrementalReport(
                *gold_args,
                "report_customers",
                self._customers,
                self._now(report_customers),
            ),
            IncrementalReport(
                *gold_args,
                "report_products",
                self._products,
                self._now(report_products),
            ),
        ]
        gold_models = self._customers, self._products, self._fact, *self._reports
        self._gold = {name: model.table for name, model in zip(GOLD, gold_models)}

    def exists(self) -> bool:
        """Return whether the initial load is complete."""
        return self._record.is_started()

    @cached_property
    def as_of(self) -> datetime:
        """The initial load's run timestamp, used as the reference time for ages and recency."""
        return self._record.after(FIRST_LOAD).read().first().as_of

    def last_delivery(self) -> float:
        """Return the last committed delivery number, or ``FIRST_LOAD`` if there is none."""
        return max(self._record.applied_batches(), default=FIRST_LOAD)

    def table(self, layer: str, name: str, after: float | None = None) -> DataFrame:
        """Read a table snapshot as of a delivery, by default the last committed one.

        Bronze contains every raw row delivered, including superseded rows.
        """
        tables = {"bronze": self._bronze, "silver": self._silver, "gold": self._gold}[
            layer
        ]
        snapshot = tables[name].after(self.last_delivery() if after is None else after)
        if layer == "silver":
            return add_load_timestamp(
                _select_cleaned_columns(name, snapshot.read()), self.as_of
            )
        return _read_gold_rows(name, snapshot) if layer == "gold" else snapshot.read()

    def catch_up(
        self,
        read_initial: Callable[[str], DataFrame],
        deliveries: Mapping[str, DataFrame],
        as_of: datetime,
    ) -> None:
        """Run the initial load if needed, then apply all pending deliveries.

        ``read_initial`` returns each raw table by name, and ``deliveries`` holds the later raw rows
        of the three CRM tables. Raises ``ValueError`` if the warehouse is fed by a stream, because
        the stream assigns its delivery numbers.
        """
        if exists(self.spark, self.stream_progress):
            raise ValueError(
                "This warehouse follows a stream; put deliveries into its landing."
            )
        self.start(read_initial, as_of)
        batch_ids_df = union_all(df.select(DELIVERY_NO) for df in deliveries.values())
        for batch_id, _ in merges.iter_deliveries(batch_ids_df):
            in_batch = col(DELIVERY_NO) == batch_id
            self.deliver(
                batch_id, {name: df.where(in_batch) for name, df in deliveries.items()}
            )
        self.publish()

    def start(self, read_initial: Callable[[str], DataFrame], as_of: datetime) -> None:
        """Run the initial load if needed. An existing warehouse keeps its original ``as_of``."""
        if not self.exists():
            self.as_of = as_of
            self._start(read_initial)

    def deliver(self, batch_id: int, delivery: Mapping[str, DataFrame]) -> None:
        """Apply one delivery of the three CRM tables, skipping it if already applied."""
        self._record.apply(batch_id, partial(self._apply, batch_id, delivery))

    def publish(self) -> None:
        """Compact tables that have accumulated enough batches, then refresh the gold views."""
        tables = *self._bronze.values(), *self._silver.values(), *self._gold.values()
        for table in *tables, self._history.ids:
            table.compact(merges.COMPACT_AFTER)
        self.register()

    def register(self) -> None:
        """Register the gold tables as temporary views as of the last committed delivery."""
        for name, df in zip(
            GOLD, run_in_parallel(self.spark, partial(self.table, "gold"), GOLD)
        ):
            df.createOrReplaceTempView(f"{self.prefix}{name}")

    def _start(self, read_initial: Callable[[str], DataFrame]) -> None:
        def build_silver(name: str) -> DataFrame:
            df = merges.mark_as_initial_load(
                silver.build_silver_table(name, read_initial(name), self.as_of)
            )
            return (
                df.withColumn(MERGE_KEY_COLUMN, match_key(df.columns[0]))
                if name in _ERP
                else df
            )

        def load_table(name: str) -> None:
            self._bronze[name].start(partial(read_initial, name))
            if name == _PRODUCTS:
                self._history.start(read_initial(name))
            else:
                self._silver[name].start(partial(build_silver, name))

        run_in_parallel(self.spark, load_table, BRONZE)
        run_in_parallel(
            self.spark, IncrementalDimension.start, [self._customers, self._products]
        )
        self._fact.start(lambda: gold.build_order_lines(self._merged(_SALES)))
        run_in_parallel(
            self.spark, lambda report: report.start(self._star), self._reports
        )
        self._record.start(self._run_time)

    def _apply(self, batch_id: int, delivery: Mapping[str, DataFrame]) -> DataFrame:
        """Apply a delivery to every table and return its commit log row."""
        # The views show the previous delivery until this one is committed.
        self.register()
        sales_df = silver.clean_sales(delivery[_SALES])
        steps = [
            partial(self._apply_customers, batch_id, delivery[_CUSTOMERS]),
            partial(self._apply_products, batch_id, delivery[_PRODUCTS]),
            partial(self._silver[_SALES].apply, batch_id, lambda: sales_df),
            *(
                partial(self._bronze[name].apply, batch_id, partial(delivery.get, name))
                for name in delivery
            ),
        ]
        run_in_parallel(self.spark, lambda step: step(), steps)
        self._fact.apply(batch_id, gold.build_order_lines(sales_df))
        star = self._star()
        run_in_parallel(
            self.spark,
            lambda report: report.apply(batch_id, self._fact, star),
            self._reports,
        )
        return self._run_time()

    def _apply_customers(self, batch_id: int, customers_df: DataFrame) -> None:
        table = self._silver[_CUSTOMERS]
        table.apply(batch_id, partial(merges.winning_records, table, customers_df))
        changed_df = table.brought_by(batch_id)
        erp_keys_df = changed_df.select(match_key("cst_key").alias(MERGE_KEY_COLUMN))
        erp_dfs = (
            self._merged(name, erp_keys_df)
            for name in ("erp_cust_az12", "erp_loc_a101")
        )
        affected_keys_df = changed_df.select(
            null_safe_key("cst_id").alias(MERGE_KEY_COLUMN)
        )
        self._customers.apply(
            batch_id,
            affected_keys_df,
            lambda: gold.build_customer_attributes(changed_df, *erp_dfs),
        )

    def _apply_products(self, batch_id: int, versions_df: DataFrame) -> None:
        def rebuild_rows() -> DataFrame:
            categories_df = self._merged("erp_px_cat_g1v2")
            return gold.build_product_attributes(
                self._merged(_PRODUCTS, affected_keys_df), categories_df
            )

        affected_keys_df = self._history.touched(batch_id, versions_df)
        self._history.apply(batch_id, versions_df, affected_keys_df)
        self._products.apply(batch_id, affected_keys_df, rebuild_rows)

    def _merged(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a silver table, including uncommitted changes from the in-progress delivery."""
        return _select_cleaned_columns(name, self._silver[name].read(only=keys_df))

    def _star(self) -> StarSchema:
        return stored_star(lambda name: _read_gold_rows(name, self._gold[name]))

    def _now(
        self, build_report: Callable[[StarSchema, datetime], DataFrame]
    ) -> Callable[[StarSchema], DataFrame]:
        return lambda star: build_report(star, self.as_of)

    def _run_time(self) -> DataFrame:
        return create_small_dataframe(
            self.spark, _RUN_SCHEMA, [[self.as_of.isoformat(" ")]]
        )


def _select_cleaned_columns(name: str, stored_df: DataFrame) -> DataFrame:
    if name == _PRODUCTS:
        return silver.standardize_products(stored_df)
    return stored_df.select(*CLEANED[name])


def _read_gold_rows(name: str, table: BatchedTable) -> DataFrame:
    df = table.read()
    return (df.where("present") if "present" in table.schema else df).select(
        *GOLD[name]
    )
