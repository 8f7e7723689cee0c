"""Incremental gold tables that keep surrogate keys stable and rewrite only affected rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.text import null_safe_key
from tallyhouse.operators.joins import Lookup, join_lookups, semi_join, anti_join
from tallyhouse.operators.ordering import add_row_number_per_group, surrogate_key
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.sieve import prefilter_by_keys
from tallyhouse.plans.gold import CUSTOMER_JOIN_KEY, PRODUCT_JOIN_KEY
from tallyhouse.plans.star import DerivedDimension, StarSchema
from tallyhouse.sources.batches import BatchedTable, build_replacement_batch
from tallyhouse.sources.schemas import GOLD
from tallyhouse.sources.scratch import materialize

MERGE_KEY_COLUMN = "filed_as"

_IDENTITY_COLUMNS = [MERGE_KEY_COLUMN, "position"]

# Duplicate dimension rows fan an order line out to several fact rows; ``is_line`` flags just one.
_FACT_SCHEMA = {
    **GOLD["fact_sales"],
    CUSTOMER_JOIN_KEY: "bigint",
    PRODUCT_JOIN_KEY: "string",
    MERGE_KEY_COLUMN: "string",
    "is_line": "boolean",
}


class IncrementalDimension:
    """A dimension whose rows are identified by natural key and row number within that key.

    Removed rows are soft-deleted (``present`` is false), so they regain their surrogate key if they
    reappear. ``relinked`` flags rows that were added or removed by the batch that wrote them.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, spec: DerivedDimension
    ) -> None:
        tracking_schema = {
            MERGE_KEY_COLUMN: "string",
            "position": "bigint",
            "present": "boolean",
        }
        schema = {**GOLD[name], **tracking_schema, "relinked": "boolean"}
        self.table = BatchedTable(spark, f"{root}/{name}", schema, key=MERGE_KEY_COLUMN)
        self.key = spec.columns[0]
        self.link = spec.link
        self._design = spec

    def start(self) -> None:
        """Write the initial dimension with the same surrogate keys as a full load."""
        self.table.start(
            lambda: self._numbered(self._identified(self._design.build()), after=0)
        )

    def apply(
        self,
        batch_id: int,
        affected_keys_df: DataFrame,
        rebuild_rows: Callable[[], DataFrame],
    ) -> None:
        """Replace the rows for the affected merge keys with the output of ``rebuild_rows``."""

        def build_changes() -> DataFrame:
            stored_df = self.table.read(
                *_IDENTITY_COLUMNS, self.key, "present", only=affected_keys_df
            )
            existing_df = stored_df.withColumnRenamed("present", "was_present")
            merged_df = materialize(
                self._identified(rebuild_rows())
                .join(existing_df, _IDENTITY_COLUMNS, "full")
                .fillna(False, ["present", "was_present"])
                .withColumn("relinked", col("present") != col("was_present"))
            )
            is_new = col(self.key).isNull()
            max_key = self.table.stored().agg(F.max(self.key)).first()[0] or 0
            inserts_df = self._numbered(
                merged_df.where(is_new).drop(self.key), after=max_key
            )
            return merged_df.where(~is_new).unionByName(inserts_df)

        self.table.apply(batch_id, build_changes)

    def lookup(self, lines_df: DataFrame | None = None) -> Lookup:
        """Return surrogate keys and positions for all rows, or those referenced by ``lines_df``."""
        keys_df = (
            None
            if lines_df is None
            else lines_df.select(null_safe_key(self.link).alias(MERGE_KEY_COLUMN))
        )
        active_df = self.table.read(only=keys_df).where("present")
        join_key = self._design.natural_key.alias(self.link)
        return Lookup(
            active_df.select(
                join_key, self.key, col("position").alias(f"{self.key}_at")
            ),
            self.link,
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        flags = {"present": lit(True), "relinked": lit(True)}
        keyed_df = df.withColumns(
            {MERGE_KEY_COLUMN: null_safe_key(self._design.natural_key), **flags}
        )
        return add_row_number_per_group(
            materialize(keyed_df), MERGE_KEY_COLUMN, self._design.key_order, "position"
        )

    def _numbered(self, df: DataFrame, after: int) -> DataFrame:
        return surrogate_key(df, [*self._design.key_order, "position"], self.key, after)


class IncrementalFact:
    """The sales fact table, merged on order number, or on customer and product if that is null."""

    def __init__(
        self, spark: SparkSession, root: str, dimensions: Sequence[IncrementalDimension]
    ):
        self.table = BatchedTable(
            spark, f"{root}/fact_sales", _FACT_SCHEMA, key=MERGE_KEY_COLUMN
        )
        self._dimensions = dimensions

    def start(self, build_lines: Callable[[], DataFrame]) -> None:
        """Write the initial fact table from all order lines."""
        self.table.start(
            lambda: _filed(
                self._keyed(build_lines(), [dim.lookup() for dim in self._dimensions])
            )
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert the batch's orders and rewrite any whose lines gain or lose a dimension match."""

        def build_changes() -> DataFrame:
            incoming_df = _filed(batch_df)
            relinked_dfs = (
                self._relinked(batch_id, dimension) for dimension in self._dimensions
            )
            affected_keys_df = materialize(
                union_all(
                    [incoming_df.select(MERGE_KEY_COLUMN), *relinked_dfs]
                ).distinct()
            )
            existing_df = (
                self.table.read(only=affected_keys_df)
                .where("is_line")
                .select(*incoming_df.columns)
            )
            lines_df = materialize(
                anti_join(existing_df, incoming_df, "order_number").union(incoming_df)
            )
            return self._keyed(
                lines_df, [dimension.lookup(lines_df) for dimension in self._dimensions]
            )

        self.table.apply(batch_id, build_changes)

    def _relinked(self, batch_id: int, dimension: IncrementalDimension) -> DataFrame:
        changed_df = (
            dimension.table.brought_by(batch_id)
            .where("relinked")
            .select(MERGE_KEY_COLUMN)
        )
        # Including superseded rows is safe: it only causes their orders to be rewritten.
        fact_keys_df = self.table.stored().select(
            MERGE_KEY_COLUMN, null_safe_key(dimension.link).alias("link")
        )
        keys_df = changed_df.toDF("link")
        return semi_join(
            prefilter_by_keys(fact_keys_df, keys_df, "link"), keys_df, "link"
        ).select(MERGE_KEY_COLUMN)

    def _keyed(self, lines_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
        position_columns = (f"{dimension.key}_at" for dimension in self._dimensions)
        is_first_match = greatest(lit(1), *position_columns) == 1
        return join_lookups(lines_df, *lookups).withColumn("is_line", is_first_match)


class IncrementalReport:
    """A report grouped by a dimension's surrogate key, with null mapped to merge key 0."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        dimension: IncrementalDimension,
        build: Callable[[StarSchema], DataFrame],
    ) -> None:
        schema = {**GOLD[name], MERGE_KEY_COLUMN: "bigint"}
        self.table = BatchedTable(spark, f"{root}/{name}", schema, key=MERGE_KEY_COLUMN)
        self._dimension, self._build = dimension, build

    def start(self, get_star: Callable[[], StarSchema]) -> None:
        """Write the initial report from the full star schema."""
        self.table.start(lambda: self._filed(self._build(get_star())))

    def apply(self, batch_id: int, fact: IncrementalFact, star: StarSchema) -> None:
        """Recompute the report for keys whose dimension or fact rows changed in the batch."""

        def build_changes() -> DataFrame:
            added_df = fact.table.brought_by(batch_id)
            removed_df = fact.table.after(batch_id - 1).read(only=added_df)
            changed_dfs = (
                added_df,
                removed_df,
                self._dimension.table.brought_by(batch_id),
            )
            keys_df = union_all(
                self._filed(df).select(MERGE_KEY_COLUMN) for df in changed_dfs
            )
            keys_df = materialize(keys_df.distinct())
            # Prefilter false positives are safe: such keys keep all lines and yield the same row.
            lines_df = prefilter_by_keys(
                self._filed(star.lines), keys_df, MERGE_KEY_COLUMN
            )
            report_df = self._build(StarSchema(lines_df, star.customers, star.products))
            return build_replacement_batch(keys_df, self._filed(report_df))

        self.table.apply(batch_id, build_changes)

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MERGE_KEY_COLUMN, zeroifnull(self._dimension.key))


def _filed(lines_df: DataFrame) -> DataFrame:
    fallback_key = concat(lit("?"), xxhash64(CUSTOMER_JOIN_KEY, PRODUCT_JOIN_KEY))
    return lines_df.withColumn(
        MERGE_KEY_COLUMN, coalesce(concat(lit("="), "order_number"), fallback_key)
    )
