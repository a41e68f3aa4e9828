"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spark renders the plan at every stage, and the verbose form takes 10% of a small job's runtime.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A nightly load generates more classes than the default codegen cache can keep for the next one.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session in UTC. If `master` is omitted, spark-submit chooses it."""
    builder = SparkSession.builder.appName("loadwright").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, and return their results in submission order.

    One job's last tasks then overlap with another's first instead of leaving executors idle.
    Each job inherits the caller's job group and tags, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
