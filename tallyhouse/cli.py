"""Load, incrementally update, validate and query a sales warehouse."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.catalog import QUERIES, TOPICS
from tallyhouse.incremental import merges
from tallyhouse.incremental.live import LiveWarehouse
from tallyhouse.incremental.restatements import restate_monthly_sales
from tallyhouse.jobs import layers as loads
from tallyhouse.jobs.load import Load, LoadError
from tallyhouse.plans.layers import open_layers
from tallyhouse.quality.queries import gold_quality_suite, silver_quality_suite
from tallyhouse.session import get_session
from tallyhouse.sources.files import write_parquet
from tallyhouse.sources.inputs import read_deliveries, read_feed, read_input
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs as streams
from tallyhouse.streaming.runner import read_landing_stream
from tallyhouse.streaming.warehouse import start_landing_ingestion

# Maps each merge target to its source table and merge job.
MERGES = {
    "customers": ("crm_cust_info", merges.upsert_customers),
    "customer-keys": ("crm_cust_info", merges.extend_customer_keys),
    "products": ("crm_prd_info", merges.merge_product_versions),
    "sales": ("crm_sales_details", merges.merge_sales_deliveries),
    "monthly-sales": ("crm_sales_details", restate_monthly_sales),
}
# Maps each stream to its source table, job factory and static lookup tables.
STREAMS = {
    "fact": (
        "crm_sales_details",
        streams.fact_sales_job,
        ("gold.dim_customers", "gold.dim_products"),
    ),
    "customers": ("crm_cust_info", streams.latest_customers_job, ()),
    "daily-sales": ("crm_sales_details", streams.daily_sales_job, ()),
    "segments": ("crm_sales_details", streams.customer_segments_job, ()),
    "monitor": (
        "crm_sales_details",
        streams.quality_monitor_job,
        ("bronze.crm_cust_info",),
    ),
}

_MAIN_LAYERS = ("bronze", "silver", "gold")

_SHOWN_ROWS = 50


def _show(df: DataFrame) -> None:
    df.show(_SHOWN_ROWS, truncate=False)


def _refresh(options: Namespace) -> int:
    """Rebuild the layers of a warehouse from CSV extracts."""
    warehouse = Warehouse(get_session(), options.warehouse, options.prefix)
    load = Load(warehouse, options.as_of, options.load_id)
    steps = {
        "bronze": lambda: loads.load_bronze(
            load, options.source, strict=options.strict
        ),
        "silver": lambda: loads.load_silver(load, strict=options.strict),
        "gold": lambda: loads.publish_gold(load),
        "deduplicated": lambda: loads.publish_deduplicated_star(load),
        "master": lambda: loads.publish_master_customers(load),
    }
    try:
        for layer in [options.only] if options.only else _MAIN_LAYERS:
            steps[layer]()
    except LoadError as error:
        print(
            f"{error}\nTo go on from there, add --load-id {load.load_id}",
            file=sys.stderr,
        )
        return 1
    _show(load.log().orderBy("entry_no").drop("entry_no", "load_id", "as_of"))
    return 0


def _list_superseded(options: Namespace) -> int:
    """List the folders of old table versions, which the warehouse no longer needs."""
    for path in Warehouse(get_session(), options.warehouse).superseded():
        print(path)
    return 0


def _check(options: Namespace) -> int:
    """Run both quality suites; the exit status is 1 if a check fails."""
    suite_args = get_session(), options.folder, options.findings
    results_df = silver_quality_suite(*suite_args).union(
        gold_quality_suite(*suite_args)
    )
    _show(results_df)
    return 0 if results_df.where("NOT passed").isEmpty() else 1


def _query(options: Namespace) -> int:
    """Show the first rows of a query's result, or write the full result to Parquet."""
    result_df = QUERIES[options.name](get_session(), options.folder)
    if options.output:
        write_parquet(result_df, options.output)
    else:
        _show(result_df)
    return 0


def _list(_: Namespace) -> int:
    """List the queries."""
    for topic, queries in TOPICS.items():
        print(f"{topic}:")
        for name, query in queries.items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _merge(options: Namespace) -> int:
    """Merge a data folder's new deliveries into a target table."""
    source_table, job = MERGES[options.table]
    job(options.target, *read_feed(get_session(), options.folder, source_table))
    return 0


def _run_incremental(options: Namespace) -> int:
    """Load new deliveries or landing files into all layers, keeping surrogate keys stable."""
    if options.every and not options.landing:
        print("--every needs --landing", file=sys.stderr)
        return 2
    spark = get_session()
    as_of = options.as_of or datetime.now()
    read_initial = partial(read_input, spark, options.folder)
    warehouse = LiveWarehouse(spark, options.warehouse)
    if options.landing:
        warehouse.start(read_initial, as_of)
        start_landing_ingestion(
            warehouse, options.landing, options.every
        ).awaitTermination()
    else:
        warehouse.catch_up(read_initial, read_deliveries(spark, options.folder), as_of)
    return 0


def _stream(options: Namespace) -> int:
    """Update a target table by streaming Parquet files from a landing folder."""
    source_table, make_job, lookup_names = STREAMS[options.table]
    if lookup_names and not options.lookups:
        print(
            f"This stream needs --lookups, for {' and '.join(lookup_names)}",
            file=sys.stderr,
        )
        return 2
    spark = get_session()
    lookup_dfs = [
        open_layers(spark, options.lookups).table(name) for name in lookup_names
    ]
    job = make_job(
        read_landing_stream(spark, options.landing, source_table),
        options.target,
        *lookup_dfs,
    )
    job.start(options.every).awaitTermination()
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Namespace], int]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("source", help="folder with source_crm/ and source_erp/")
    refresh.add_argument("warehouse", help="folder of the stored layers")
    refresh.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run time (default: now)"
    )
    refresh.add_argument(
        "--load-id", help="name of the load; repeat it to resume after a stop"
    )
    layers = [*_MAIN_LAYERS, "deduplicated", "master"]
    refresh.add_argument(
        "--only", choices=layers, help="a single layer (default: the first three)"
    )
    refresh.add_argument(
        "--prefix", default="", help="prefix of the layers' catalog names"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="fail on a row that does not fit"
    )

    superseded = add_command("superseded", _list_superseded)
    superseded.add_argument("warehouse", help="folder of the stored layers")

    check = add_command("check", _check)
    check.add_argument("folder", help="warehouse or data folder")
    check.add_argument(
        "--findings", help="new folder in which to keep the offending rows"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("folder", help="warehouse or data folder")
    query.add_argument(
        "--output", help="new folder to which the result is written as Parquet"
    )

    add_command("list", _list)

    merge = add_command("merge", _merge)
    merge.add_argument("table", choices=MERGES)
    merge.add_argument(
        "folder", help="data folder with the first load and the deliveries"
    )
    merge.add_argument("target", help="folder of the stored table")

    follow = add_command("follow", _run_incremental)
    follow.add_argument(
        "folder", help="data folder with the first load and the deliveries"
    )
    follow.add_argument(
        "warehouse", help="folder of the stored layers; not one that refresh fills"
    )
    follow.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run time of the first load"
    )
    follow.add_argument(
        "--landing", help="take deliveries from this folder's three CRM subfolders"
    )
    follow.add_argument("--every", help="keep watching the landing at this interval")

    stream = add_command("stream", _stream)
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "landing", help="folder in which the source table's files arrive"
    )
    stream.add_argument("target", help="folder of the stored table and its progress")
    stream.add_argument(
        "--lookups", help="warehouse or data folder with customers and products"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return options.run(options)
