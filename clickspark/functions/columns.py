"""Small general-purpose column builders."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, when


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true")


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, for use in sums."""
    return when(condition, 1).otherwise(0)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call instead of one call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
