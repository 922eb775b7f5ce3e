"""Intermediate results materialized on shared storage to survive executor loss."""

from __future__ import annotations

import functools
import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickspark.sources.files import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

MaterializeFn = Callable[..., DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"file:{_local_temp_dir().name}"


def unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    folder = OwnedFolder(spark, shared_folder(spark), f"{label}-")
    folder.remove_at_exit()
    return f"{folder.path}/files"


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage.

    Unlike caching, this survives executor loss. Unlike `checkpoint()`, it gives downstream steps
    column pruning and size statistics. The files are kept until the application exits, so use it
    only for data that a returned DataFrame depends on.
    """
    spark = rows.sparkSession
    return _write_and_read(rows, spark, temporary_path(spark, "result"), **options)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like `materialize` whose files are deleted when the context exits.

    The materialized DataFrames are bound to `spark`, regardless of which session computed them.
    """
    folder = OwnedFolder(spark, shared_folder(spark), "rows-")
    table_ids = itertools.count()

    def materialize_fn(rows: DataFrame, **options) -> DataFrame:
        return _write_and_read(
            rows, spark, f"{folder.path}/{next(table_ids)}", **options
        )

    try:
        yield materialize_fn
    finally:
        folder.remove()


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a single DataFrame for the duration of the context. See `scratch_tables`."""
    with scratch_tables(rows.sparkSession) as materialize_fn:
        yield materialize_fn(rows, partitionBy=partition_by)


def _write_and_read(
    rows: DataFrame, spark: SparkSession, path: str, **options
) -> DataFrame:
    rows.write.save(path, "parquet", **options)
    return spark.read.schema(rows.schema).parquet(path)


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clickspark-", ignore_cleanup_errors=True)
