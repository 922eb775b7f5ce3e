"""Incremental updates for additive aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickspark.functions.columns import sum_columns


def merge_totals(
    stored: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key, summing each non-key column of `stored` across both inputs.

    A column missing from `deltas` keeps its stored value and is null for new keys.
    """
    value_columns = [column for column in stored.columns if column not in keys]
    combined = stored.unionByName(deltas, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(*sum_columns(*value_columns))
