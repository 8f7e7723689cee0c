"""Tests that basket grouping and pair counting keep task sizes bounded as the input grows."""

import re
from collections import Counter, defaultdict
from itertools import combinations, takewhile

import pytest

from tallyhouse.analytics.baskets import products_bought_together
from tallyhouse.operators import itemsets
from tallyhouse.sources.scratch import materialize
from tests.support import assert_rows, physical_plan, get_operators_above_scan, table

# 200 orders with 1,000 lines and 2,000 pairs.
REGULAR_LINES = [(f"O{n}", f"P{n % 50 * 2 + k}") for n in range(200) for k in range(5)]
BEST_SELLER_LINES = [(f"O{n}", product) for n in range(150) for product in ("X", "Y")]
EDGE_CASE_LINES = [
    (None, "P1"),
    ("O1", None),
    ("N", None),
    ("", ""),
    ("O1", "p2 "),
    ("o1", "P2"),
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(itemsets, "_ROWS_PER_TASK", 50, raising=False)


@pytest.fixture
def stored(monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        itemsets, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


def compute_product_pairs(spark, lines):
    sales_df = table(spark, "sls_ord_num string, sls_prd_key string", lines)
    return products_bought_together(materialize(sales_df))


def brute_force_pairs(lines):
    baskets = defaultdict(set)
    for order, product in lines:
        if order is not None and product is not None:
            baskets[order].add(product.rstrip(" ").upper())
    item_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    return [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            float(f"{n * len(baskets) / (item_counts[a] * item_counts[b]):.10g}"),
        )
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]


def max_shuffle_partitions(dfs, key):
    plans = "".join(map(physical_plan, dfs))
    return max(map(int, re.findall(rf"hashpartitioning\({key}#[^)]* (\d+)\)", plans)))


def test_shuffle_partitions_scale_with_line_and_pair_counts(spark, stored):
    assert_rows(
        compute_product_pairs(spark, REGULAR_LINES), brute_force_pairs(REGULAR_LINES)
    )
    scan_stage = takewhile(
        "Exchange".__ne__, get_operators_above_scan(stored[0], "sls_ord_num")
    )
    assert not any("Aggregate" in operator for operator in scan_stage)
    assert (
        max_shuffle_partitions(stored, "basket"),
        max_shuffle_partitions(stored, "a"),
    ) == (20, 40)


def test_small_catalog_pairs_are_aggregated_before_shuffle(spark, stored):
    lines = [(f"O{n}", f"P{(n + k) % 9}") for n in range(200) for k in range(5)]
    assert_rows(compute_product_pairs(spark, lines), brute_force_pairs(lines))
    assert not re.search(
        r"hashpartitioning\(a#.*REPARTITION", physical_plan(stored[-1])
    )


@pytest.mark.parametrize(
    "lines",
    [
        pytest.param([], id="empty"),
        pytest.param([(None, "P1"), ("O1", None), (None, None)] * 20, id="only nulls"),
        pytest.param(
            [(order, product) for order in "ABC" for product in "XY"] * 50, id="all hot"
        ),
        pytest.param(
            (REGULAR_LINES + BEST_SELLER_LINES + EDGE_CASE_LINES) * 2,
            id="repeats and best sellers",
        ),
        pytest.param(
            REGULAR_LINES
            + BEST_SELLER_LINES
            + [(f"B{n}", f"P{k}") for n in range(3) for k in range(260)],
            id="bulk orders",
        ),
    ],
)
def test_pairs_match_brute_force_on_edge_cases_and_skew(spark, lines):
    assert_rows(compute_product_pairs(spark, lines), brute_force_pairs(lines))
