"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, so falling back from whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing Python call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def start_session(
    name: str = "loanlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also runs without them."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
