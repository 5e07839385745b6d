"""SparkSession setup, concurrent job execution and broadcast lifecycle management."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended Spark configuration for the jobs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw logs consist of many small files; pack up to 256 of them into one task instead of 32.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 6

_broadcasts_to_release: ContextVar[list[Broadcast]] = ContextVar("to_release")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tastemill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so straggler tasks do not leave cores idle."""

    def run(item: Item) -> Result:
        # Spark relies on the thread-local active session, which is not set in a new thread.
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            jvm_session
        )
        return job(item)

    jvm_session = spark._jsparkSession
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), item) for item in items
        ]
        return [future.result() for future in futures]


def broadcast(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast a value until ``releasing_broadcasts`` exits or Spark garbage-collects it."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _broadcasts_to_release.get([]).append(broadcast_var)
    return broadcast_var


@contextmanager
def releasing_broadcasts() -> Iterator[None]:
    """Destroy the block's broadcasts on exit. DataFrames built in it must not be used later."""
    token = _broadcasts_to_release.set([])
    try:
        yield
    finally:
        for broadcast_var in _broadcasts_to_release.get():
            broadcast_var.destroy()
        _broadcasts_to_release.reset(token)
