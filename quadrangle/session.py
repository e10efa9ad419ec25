"""Configure a Spark session and run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


def session_builder(app_name: str = "quadrangle") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. None of the settings affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # A load generates more classes than the default codegen cache holds, and streaming reuses
        # them in every micro-batch. With artifact isolation, each session would recompile them.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Capturing the Python call site costs several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each task inherits the caller's job group and scheduler pool. If one fails, the others finish
    before the error is raised, so no writes are left in flight.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
