"""Business-defined bands and segments for customers and products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Bands:
    """Labels for integer ranges.

    ``upper_bounds`` maps each label to its inclusive upper bound, in ascending order. Values beyond
    the last bound are labelled ``above``. Nulls are labelled ``missing`` if set, else ``above``.
    """

    upper_bounds: dict[str, int]
    above: str
    missing: str | None = None

    def label(self, value: Column) -> Column:
        """Return the label of the first band that contains ``value``."""
        label = when(value.isNull(), self.missing or self.above)
        for name, bound in self.upper_bounds.items():
            label = label.when(value <= bound, name)
        return label.otherwise(self.above)


# Business-defined bands for customer age, product unit cost and product total sales.
AGE_BANDS = Bands(
    {"Under 20": 19, "20-29": 29, "30-39": 39, "40-49": 49}, above="50+ Above"
)
COST_BANDS = Bands(
    {"Below 100": 99, "100-500": 500, "500-1000": 1000}, above="Above 1000"
)
PERFORMANCE_BANDS = Bands(
    {"Low-Performer": 9_999, "Mid-Range": 50_000},
    above="High-Performer",
    missing="Low-Performer",
)

# A customer is established after this many months of orders, and then a VIP above this spend.
ESTABLISHED_MONTHS = 12
VIP_SPEND = 5_000


def customer_segment(
    lifespan: Column,
    spend: Column,
    established_months: int = ESTABLISHED_MONTHS,
    vip_spend: int = VIP_SPEND,
) -> Column:
    """Label established customers ``VIP`` or ``Regular`` by spend, and all others ``New``."""
    is_established = (lifespan >= established_months) & spend.isNotNull()
    spend_segment = when(spend > vip_spend, "VIP").otherwise("Regular")
    return when(is_established, spend_segment).otherwise("New")


def sign_label(
    difference: Column, positive: str, negative: str, neutral: str
) -> Column:
    """Label a difference by its sign; zero and null map to ``neutral``."""
    return (
        when(difference > 0, positive).when(difference < 0, negative).otherwise(neutral)
    )
