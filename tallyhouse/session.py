"""Helpers for creating Spark sessions, inspecting query plans and running jobs in parallel."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Use a shuffled hash join when every dimension partition fits, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column operation costs more than the operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load's many short jobs share most of their generated code, so compile it only once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one.

    The library's results do not depend on session settings, so any other session also works.
    If ``master`` is omitted, the one passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def with_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with the same config plus overrides, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job.

    Stored tables are estimated from their file sizes; joins are assumed to be large.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; a negative value means disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions used for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def requires_shuffle(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan contains a shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(r"\bExchange ", plan) is not None


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``func`` on the items concurrently so that their Spark jobs share the cluster.

    The calls inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    items = list(items)
    if len(items) == 1:
        return [func(items[0])]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
