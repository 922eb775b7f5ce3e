"""SparkSession setup for the CLI and library-specific session configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Lookup tables with more rows than this are shuffled instead of broadcast.
MAX_BROADCAST_ROWS = "spark.clickspark.maxBroadcastRows"
# Approximate minimum rows per slice when splitting large groups.
MIN_SLICE_ROWS = "spark.clickspark.minSliceRows"
# Approximate maximum rows per task, which sets the partition count for window shuffles.
MAX_TASK_ROWS = "spark.clickspark.maxTaskRows"
# Maximum number of independent model fits running concurrently on the cluster.
CONCURRENT_FITS = "spark.clickspark.concurrentFits"
# The staged plan's training dates (comma-separated) and validation date.
TRAIN_DATES = "spark.clickspark.trainDates"
VALID_DATE = "spark.clickspark.validDate"

_DEFAULTS = {
    MAX_BROADCAST_ROWS: 500_000,
    MIN_SLICE_ROWS: 10_000,
    MAX_TASK_ROWS: 400_000,
    CONCURRENT_FITS: 5,
    TRAIN_DATES: "2017-11-07,2017-11-08",
    VALID_DATE: "2017-11-09",
}


def get_setting(spark: SparkSession, key: str) -> Any:
    """Read a library setting from the session config, cast to the type of its default."""
    default = _DEFAULTS[key]
    return type(default)(spark.conf.get(key, str(default)))


def session_builder(master: str | None = None) -> SparkSession.Builder:
    """Return a builder with the library's defaults, leaving resource sizing to the cluster."""
    builder = (
        SparkSession.builder.appName("clickspark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A feature plan generates more classes than the default codegen cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return builder.master(master) if master else builder


def session_with_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Return a new session on the same cluster with config overrides, leaving `spark` unchanged."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        # A later builder may have recorded cluster-level configs, which cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind the DataFrame to `spark` so that it executes with that session's config."""
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to the items in a thread pool, so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(get_setting(spark, CONCURRENT_FITS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
