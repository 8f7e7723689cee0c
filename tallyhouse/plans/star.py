"""The star schema as analyses see it: sales with whichever dimension columns they ask for.

A star is either stored, or derived on the fly from silver tables. An analysis names the columns it
needs and works on both; joins and key numbering that those columns do not need are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, trunc, year, zeroifnull

from tallyhouse.operators.grouping import (
    ShufflePlan,
    AggregateSpecs,
    build_aggregates,
    join_and_aggregate,
)
from tallyhouse.operators.joins import Lookup, fits_broadcast, join_lookups
from tallyhouse.operators.ordering import surrogate_key
from tallyhouse.operators.shaping import repeat_rows
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import materialize


@dataclass(eq=False)
class StoredDimension:
    """A published dimension, to which the fact points by the unique surrogate ``key``."""

    rows: DataFrame
    key: str
    multiplies: ClassVar[bool] = False

    def select(self, *columns: str) -> DataFrame:
        """The named columns of all dimension rows."""
        return self.rows.select(*columns)

    def supplies(self, columns: Sequence[str]) -> list[str]:
        """Those of the columns that the fact must get from this dimension."""
        return [
            name for name in columns if name in self.rows.columns and name != self.key
        ]

    def lookup(self, columns: Sequence[str]) -> Lookup:
        """What the fact must be joined with to get this dimension's share of the columns."""
        return Lookup.unique(
            self.rows.select(self.key, *self.supplies(columns)), self.key
        )

    @property
    def link(self) -> str:
        """The column by which the fact finds its row."""
        return self.key

    def with_key_count(self, totals: DataFrame) -> DataFrame:
        """Add to totals per ``link`` how many ``keys`` each stands for: one, or none for null."""
        return totals.withColumn("keys", col(self.key).isNotNull().cast("bigint"))

    def size(self) -> DataFrame:
        """One row with the number of rows."""
        return self.rows.agg(count("*"))


@dataclass(eq=False)
class DerivedDimension:
    """A dimension that is built when asked for, and numbered only if its key is asked for.

    ``columns`` starts with that key, and ``build`` gives all the others. Order lines find their
    rows by ``natural_key``, which they carry in the column ``link``. A natural key with several
    rows multiplies its lines, whether or not any column of the dimension is wanted.
    """

    build: Callable[[], DataFrame]
    columns: Sequence[str]
    key_order: Sequence[str]
    natural_key: Column
    link: str
    multiplies: ClassVar[bool] = True
    _numbered: DataFrame | None = field(default=None, init=False)
    _counted: DataFrame | None = field(default=None, init=False)

    def select(self, *columns: str) -> DataFrame:
        """The named columns of all dimension rows."""
        return self._rows_with(columns).select(*columns)

    def supplies(self, columns: Sequence[str]) -> list[str]:
        """Those of the columns that order lines must get from this dimension."""
        return [name for name in columns if name in self.columns]

    def lookup(self, columns: Sequence[str]) -> Lookup:
        """What order lines must be joined with to get this dimension's share of the columns.

        If it has no share, only the few natural keys with several rows are needed.
        """
        wanted = self.supplies(columns)
        if not wanted:
            repeated = repeat_rows(
                self._key_counts().where("keys > 1"), col("keys"), "copy"
            )
            return Lookup(materialize(repeated.select(self.link).dropna()), self.link)
        rows = self._rows_with(wanted)
        table = rows.select(self.natural_key.alias(self.link), *wanted)
        # Numbering has stored the rows already; either way Spark learns their true size.
        return Lookup(
            table if rows is self._numbered else materialize(table), self.link
        )

    def key_counts(self, name: str) -> Lookup:
        """How many rows, and thus surrogate keys, each natural key has."""
        return Lookup.unique(
            self._key_counts().withColumnRenamed("keys", name), self.link
        )

    def with_key_count(self, totals: DataFrame) -> DataFrame:
        """Add to totals per ``link`` how many ``keys`` each stands for; all get the same lines."""
        return join_lookups(totals, self.key_counts("keys"), even_rows=True).fillna(
            0, ["keys"]
        )

    def size(self) -> DataFrame:
        """One row with the number of rows."""
        return self._key_counts().agg(zeroifnull(F.sum("keys")))

    def _key_counts(self) -> DataFrame:
        if self._counted is None:
            groups = self._rows_with([]).groupBy(self.natural_key.alias(self.link))
            self._counted = materialize(groups.agg(count("*").alias("keys")))
        return self._counted

    def _rows_with(self, columns: Sequence[str]) -> DataFrame:
        """Rows that have the columns: the stored, numbered ones if they are needed or at hand."""
        key = self.columns[0]
        if key in columns and self._numbered is None:
            self._numbered = surrogate_key(self.build(), self.key_order, key)
        return self.build() if self._numbered is None else self._numbered


Dimension = StoredDimension | DerivedDimension


@dataclass(frozen=True)
class StarSchema:
    """Order lines and the two dimensions that describe them."""

    lines: DataFrame
    customers: Dimension
    products: Dimension
    spread: ShufflePlan | None = None

    def where(self, condition: Column) -> StarSchema:
        """The star of the lines that meet a condition on their own columns."""
        return replace(self, lines=self.lines.where(condition))

    def derive(self, **columns: Column) -> StarSchema:
        """The star with further columns, computed from the lines' own."""
        return replace(self, lines=self.lines.withColumns(columns))

    def with_periods(self) -> StarSchema:
        """The star with ``order_year`` and ``order_month``, the month's first day."""
        return self.derive(
            order_year=year("order_date"), order_month=trunc("order_date", "MM")
        )

    def dated(self) -> StarSchema:
        """The star of the lines that have an order date, with its year and month."""
        return self.where(col("order_date").isNotNull()).with_periods()

    def sales(self, *columns: str, exact_repeats: bool = True) -> DataFrame:
        """Every fact row, with the named columns of the fact and of either dimension.

        Distinct counts can do without ``exact_repeats``. The same rows then occur, but perhaps less
        often, because a dimension that supplies no column is not joined just to multiply them.
        """
        # The dimension that brings more text is joined last, so that no shuffle carries it.
        lookups = sorted(
            self._lookups(columns, exact_repeats), key=_count_string_columns
        )
        return join_lookups(self._narrow_lines(columns, lookups), *lookups).select(
            *columns
        )

    def totals(self, by: Sequence[str], **amounts: Column | str) -> DataFrame:
        """Sum amounts of the fact per combination of ``by``, columns of the fact or a dimension.

        Unless both dimensions describe the groups, lines are summed per key before the last join,
        which then sees one row for a best seller rather than all its lines.
        """
        lookups = self._lookups(by)
        measured = self.derive(
            **{name: _to_column(amount) for name, amount in amounts.items()}
        )
        rows = measured._narrow_lines([*by, *amounts], lookups)
        sums = [F.sum(name).alias(name) for name in amounts]
        if not lookups or (self.customers.supplies(by) and self.products.supplies(by)):
            return join_lookups(rows, *lookups).groupBy(*by).agg(*sums)
        *others, last = lookups
        rows = join_lookups(rows, *others)
        per_key = rows.groupBy(
            *(name for name in rows.columns if name in (last.on, *by))
        )
        return (
            join_lookups(per_key.agg(*sums), last, even_rows=True)
            .groupBy(*by)
            .agg(*sums)
        )

    def per_customer(self, by: Sequence[str], totals: AggregateSpecs) -> DataFrame:
        """Sums, minima or maxima of the fact's own columns, per ``by`` and customer link.

        Each row holds for as many customer ``keys`` as it says, or for lines without a customer if
        that is 0. Customers are neither numbered nor joined before the lines are aggregated.
        """
        lines = self.lines
        dimensions = [self.products, self.customers]
        if self.products.multiplies:
            counts = run_in_parallel(
                lines.sparkSession, lambda d: d.key_counts("_repeats"), dimensions
            )
            lines = join_lookups(lines, counts[0]).fillna(1, ["_repeats"])
            totals = {
                name: (
                    merge,
                    col("_repeats") * _to_column(value) if merge is F.sum else value,
                )
                for name, (merge, value) in totals.items()
            }
        groups = lines.groupBy(*by, self.customers.link).agg(*build_aggregates(totals))
        return self.customers.with_key_count(groups)

    def sums_and_customers(
        self, by: Sequence[str], **amounts: Column | str
    ) -> DataFrame:
        """Sum amounts per ``by``, columns of the fact itself, and count distinct ``customers``."""
        groups = self.per_customer(
            by, {name: (F.sum, value) for name, value in amounts.items()}
        )
        sums = (
            F.sum(col(name) * greatest("keys", lit(1))).alias(name) for name in amounts
        )
        return groups.groupBy(*by).agg(
            *sums, zeroifnull(F.sum("keys")).alias("customers")
        )

    def activity(
        self,
        key: str,
        totals: AggregateSpecs,
        distinct: Mapping[str, str],
        reads: Sequence[str],
    ) -> DataFrame:
        """Totals and distinct counts of the fact per ``customer_key`` or ``product_key``.

        ``reads`` names the columns that the totals are made from. Only those are shuffled.
        """
        columns = [key, *reads, *distinct.values()]
        lookups = sorted(
            self._lookups(columns), key=lambda lookup: key in lookup.table.columns
        )
        lines = self._narrow_lines(columns, lookups)
        return join_and_aggregate(lines, lookups, key, totals, distinct, self.spread)

    def _lookups(
        self, columns: Sequence[str], exact_repeats: bool = True
    ) -> list[Lookup]:
        """The joins that the columns need, prepared side by side. Mere multipliers come first."""
        dimensions = (self.products, self.customers)
        joined = [each for each in dimensions if each.supplies(columns)]
        if exact_repeats:
            joined[:0] = [
                each for each in dimensions if each.multiplies and each not in joined
            ]
        return run_in_parallel(
            self.lines.sparkSession, lambda each: each.lookup(columns), joined
        )

    def _narrow_lines(
        self, columns: Sequence[str], lookups: Sequence[Lookup]
    ) -> DataFrame:
        needed = {*columns, *(lookup.on for lookup in lookups)}
        return self.lines.select(
            *(name for name in self.lines.columns if name in needed)
        )


def stored_star(
    tables: Callable[[str], DataFrame], fact_rows: int | None = None
) -> StarSchema:
    """The star of the fact and the two dimensions that ``tables`` returns by name.

    Given the number of ``fact_rows``, the hot keys of a large fact are found once for all reports.
    """
    customers = StoredDimension(tables("dim_customers"), "customer_key")
    products = StoredDimension(tables("dim_products"), "product_key")
    fact = tables("fact_sales")
    keys = [customers.key, products.key]
    if fact_rows is None or fits_broadcast(fact):
        return StarSchema(fact, customers, products)
    return StarSchema(fact, customers, products, ShufflePlan.of(fact, keys, fact_rows))


def _count_string_columns(lookup: Lookup) -> int:
    return sum(
        kind == "string" for name, kind in lookup.table.dtypes if name != lookup.on
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
