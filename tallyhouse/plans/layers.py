"""Common read interface for bronze, silver and gold, whether stored or derived from raw tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from tallyhouse.incremental.live import LiveWarehouse
from tallyhouse.plans import gold, reports
from tallyhouse.plans.silver import build_silver_table
from tallyhouse.plans.star import Dimension, StarSchema, StoredDimension
from tallyhouse.sources.inputs import DEFAULT_AS_OF, read_input
from tallyhouse.sources.load_log import TOTAL, has_log, read_log
from tallyhouse.sources.schemas import GOLD
from tallyhouse.sources.warehouse import Warehouse

TableReader = Callable[[str], DataFrame]


class Layers:
    """Base class exposing layer tables, the star schema and the run time to checks and analyses."""

    is_derived: bool
    as_of: datetime
    bronze: TableReader
    silver: TableReader
    gold: TableReader
    customers: Dimension
    products: Dimension
    star: StarSchema

    def table(self, qualified_name: str) -> DataFrame:
        """Return a table by its qualified name, such as ``silver.crm_cust_info``."""
        layer, _, table = qualified_name.partition(".")
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}[layer](
            table
        )


class DerivedLayers(Layers):
    """Layers computed on read from the tables that ``bronze`` returns by name.

    Pass ``silver`` to reuse existing cleaned tables.
    """

    is_derived = True

    def __init__(
        self, bronze: TableReader, as_of: datetime, silver: TableReader | None = None
    ) -> None:
        self.as_of = as_of
        self.bronze = bronze
        self.silver = silver or (
            lambda table: build_silver_table(table, bronze(table), as_of)
        )
        self.customers = gold.build_customer_dimension(self.silver)
        self.products = gold.build_product_dimension(self.silver)

    @cached_property
    def star(self) -> StarSchema:
        """The star schema used by analyses."""
        order_lines = gold.build_order_lines(self.silver("crm_sales_details"))
        return StarSchema(order_lines, self.customers, self.products)

    def gold(self, table: str) -> DataFrame:
        """Build a dimension, fact or report table. Surrogate keys are assigned once and reused."""
        builders = {
            "dim_customers": lambda: self.customers.select(*GOLD["dim_customers"]),
            "dim_products": lambda: self.products.select(*GOLD["dim_products"]),
            "fact_sales": lambda: self.star.sales(*GOLD["fact_sales"]),
            "report_customers": lambda: reports.report_customers(self.star, self.as_of),
            "report_products": lambda: reports.report_products(self.star, self.as_of),
        }
        return builders[table]()


class PublishedLayers(Layers):
    """Layers backed by stored gold tables."""

    is_derived = False

    @cached_property
    def customers(self) -> StoredDimension:
        """The customer dimension."""
        return StoredDimension(self.gold("dim_customers"), "customer_key")

    @cached_property
    def products(self) -> StoredDimension:
        """The product dimension."""
        return StoredDimension(self.gold("dim_products"), "product_key")

    @cached_property
    def star(self) -> StarSchema:
        """The star schema used by analyses."""
        return StarSchema(self.gold("fact_sales"), self.customers, self.products)


class LiveLayers(PublishedLayers):
    """A snapshot of an incrementally loaded warehouse, as of the time it was opened."""

    def __init__(self, warehouse: LiveWarehouse) -> None:
        self.as_of = warehouse.as_of
        self.bronze, self.silver, self.gold = (
            partial(warehouse.table, layer, after=warehouse.last_delivery())
            for layer in ("bronze", "silver", "gold")
        )


class StoredLayers(PublishedLayers):
    """Stored warehouse tables. Gold is pinned to one version, even during a concurrent load."""

    def __init__(self, warehouse: Warehouse, gold_version: str | None = None) -> None:
        self.warehouse = warehouse
        self.bronze: TableReader = partial(warehouse.table, "bronze")
        self.silver: TableReader = partial(warehouse.table, "silver")
        version = gold_version or warehouse.current_version("gold", "fact_sales")
        self.gold: TableReader = partial(warehouse.table, "gold", version=version)

    @cached_property
    def as_of(self) -> datetime:
        """The run time of the last load that published gold, falling back to the latest load."""
        is_published = expr(
            f"layer = 'gold' AND table_name = '{TOTAL}' AND status = 'loaded'"
        )
        latest_as_of = max_by("as_of", struct(is_published, "entry_no"))
        return read_log(self.warehouse).agg(latest_as_of).first()[0]


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Open a folder as a warehouse if it contains one, otherwise as a raw data folder."""
    warehouse = Warehouse(spark, folder)
    live_warehouse = LiveWarehouse(spark, folder)
    if live_warehouse.exists():
        return LiveLayers(live_warehouse)
    if has_log(warehouse):
        return StoredLayers(warehouse)
    return DerivedLayers(partial(read_input, spark, folder), DEFAULT_AS_OF)


def open_star(spark: SparkSession, folder: str) -> StarSchema:
    """Return the star schema for a warehouse or data folder."""
    return open_layers(spark, folder).star


def open_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned order lines from a warehouse or data folder."""
    return open_layers(spark, folder).silver("crm_sales_details")
