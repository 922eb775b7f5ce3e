"""Mitigate data skew by range-partitioning oversized groups into slices for separate tasks.

A window or join sends a whole group to one task, and a single IP address can account for a third of
a click log. A small sample identifies the skewed groups and their slice boundaries. Sampling only
affects which task processes a row: the results are the same for any choice of boundaries.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, get, lit, sequence, when

from clickspark.functions.columns import array_literal, indicator
from clickspark.session import (
    MAX_TASK_ROWS,
    MIN_SLICE_ROWS,
    session_with_conf,
    get_setting,
)

SLICE = "_slice"

# Slices are a fraction of a shuffle partition, so that hashing them fills partitions evenly.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 8
# Caps the sample size and the number of boundaries, regardless of the input size.
MAX_SLICES = 50_000
# Task startup overhead is roughly the cost of processing this many rows.
_MIN_TASK_ROWS = 10_000


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for skewed groups, grouped by `keys` and sorted by `order`.

    Each boundary in `cuts` is the hash of a group's keys followed by values of the order columns.
    Within a group, slice indices increase in sort order. Unsplit groups are assigned to slice 0.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple, ...] = ()
    cut_type: str = ""
    n_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Slices:
        """Compute slice boundaries from a sample of `df`.

        The order columns must be numeric or string columns that uniquely identify a row.
        """
        n_rows = df.count()
        unsplit = cls(tuple(keys), tuple(order), n_rows=n_rows)
        n_slices = _slice_count(df.sparkSession, n_rows)
        if n_slices < 2:
            return unsplit
        sort_keys_df = df.select(unsplit._place())
        fraction = min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows)
        sample = [
            tuple(key)
            for (key,) in sort_keys_df.sample(fraction=fraction, seed=0).collect()
        ]
        step = max(1, len(sample) // n_slices)
        boundaries = []
        for _, group in itertools.groupby(
            sorted(sample, key=_nulls_first_key), lambda key: key[0]
        ):
            boundaries.extend(list(group)[step::step])
        return cls(
            unsplit.keys,
            unsplit.order,
            tuple(boundaries),
            sort_keys_df.dtypes[0][1],
            n_rows,
        )

    def is_cut(self) -> Column:
        """Return a predicate for rows whose group is split into multiple slices."""
        hashes = sorted({boundary[0] for boundary in self.cuts})
        in_list = ", ".join(f"{group_hash}L" for group_hash in hashes)
        return expr(f"{self._group()} IN ({in_list})" if hashes else "false")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index as the `SLICE` column."""
        boundaries = [
            dict(zip(self._fields(), boundary, strict=True)) for boundary in self.cuts
        ]
        sort_key = when(self.is_cut(), self._place())
        return with_bucket_index(df, SLICE, sort_key, boundaries, self.cut_type)

    def replicate(self, groups_df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its group. Only the key columns are required."""
        hashes = [boundary[0] for boundary in self.cuts]
        group_hash = when(self.is_cut(), expr(self._group()))
        df = with_bucket_index(groups_df, "_first", group_hash, hashes, "bigint")
        df = with_bucket_index(df, "_last", group_hash + 1, hashes, "bigint")
        return df.select(
            *groups_df.columns, explode(sequence("_first", "_last")).alias(SLICE)
        )

    def _group(self) -> str:
        # Halving the hash leaves room to add one without overflow.
        keys = ", ".join(f"`{key}`" for key in self.keys)
        return f"shiftright(xxhash64({keys or 0}), 1)"

    def _fields(self) -> list[str]:
        return [f"c{index}" for index in range(1 + len(self.order))]

    def _place(self) -> Column:
        exprs = [self._group(), *(f"`{column}`" for column in self.order)]
        return expr(
            f"struct({', '.join(map('{} AS {}'.format, exprs, self._fields()))})"
        )


def with_bucket_index(
    df: DataFrame,
    output_column: str,
    value: Column,
    boundaries: Sequence,
    value_type: str,
) -> DataFrame:
    """Add the number of `boundaries` less than `value`, or 0 if the value is null.

    The boundaries must be sorted in ascending order. This is a binary search with one projection
    per step: a higher-order function would be interpreted, and a nested `CASE` would generate code
    that grows with the number of boundaries.
    """
    if not boundaries:
        return df.withColumn(output_column, lit(0))
    # Cast once up front, or a struct would be cast to the boundaries' nullability at every step.
    df = df.withColumns({"_wanted": value.cast(value_type), output_column: lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = array_literal(boundaries[(1 << bit) - 1 :: 2 << bit], value_type)
        is_above_pivot = get(pivots, output_column) < col("_wanted")
        df = df.withColumn(
            output_column, expr(f"2 * `{output_column}`") + indicator(is_above_pivot)
        )
    return df.drop("_wanted")


def repartition_small_scan(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition a small scan across the available cores before expensive per-row work.

    A few files with one or two row groups each would leave most cores idle. Scans with at least one
    file per core or more partitions than cores are unchanged, so large inputs are never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores or df.rdd.getNumPartitions() > n_cores:
        return df
    n_tasks = min(n_cores, df.count() // _MIN_TASK_ROWS)
    return df.repartition(n_tasks, *id_columns) if n_tasks > 1 else df


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: str | Column
) -> DataFrame:
    """Repartition by `keys`, using the approximate row count `n_rows` to bound the rows per task.

    Spark sizes tasks by compressed bytes and never exceeds its configured partition count. Narrow
    rows take many times that size in a sort or hash table, so large tables are sized by row count.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = _task_count(spark, n_rows)
    if n_tasks <= min(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return df.repartition(*keys)
    return df.repartition(n_cores * math.ceil(n_tasks / n_cores), *keys)


def session_for_row_count(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session with enough shuffle partitions to bound task size when joining `n_rows`."""
    conf_key = "spark.sql.shuffle.partitions"
    n_tasks = _task_count(spark, n_rows)
    if n_tasks <= int(spark.conf.get(conf_key)):
        return spark
    return session_with_conf(spark, {conf_key: str(n_tasks)})


def _task_count(spark: SparkSession, n_rows: int) -> int:
    return math.ceil(n_rows / get_setting(spark, MAX_TASK_ROWS))


def _slice_count(spark: SparkSession, n_rows: int) -> int:
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
        _task_count(spark, n_rows),
    )
    return min(
        SLICES_PER_PARTITION * n_partitions,
        n_rows // get_setting(spark, MIN_SLICE_ROWS),
        MAX_SLICES,
    )


def _nulls_first_key(values: tuple) -> list[tuple]:
    return [(value is not None, value) for value in values]
