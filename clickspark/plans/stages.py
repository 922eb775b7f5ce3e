"""Helpers for checkpointed, resumable pipeline stages."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickspark.schema import SPLITS
from clickspark.sources.literals import literal_table
from clickspark.sources.tables import StoredTable, Workspace

logger = logging.getLogger(__name__)


def is_current(table: StoredTable, input_tag: str | None) -> bool:
    """Return whether the table has a completed write for `input_tag`. None never matches."""
    return input_tag is not None and table.notes.get("input") == input_tag


def run_stage(
    table: StoredTable, input_tag: str | None, compute: Callable[[], DataFrame]
) -> StoredTable:
    """Write the result of `compute`, unless the table is already up to date for this input.

    Use this table's `write_id` as the next stage's input tag, so that rerunning a stage
    invalidates all downstream stages.
    """
    if is_current(table, input_tag):
        logger.info("Continuing from %s", table.path)
    else:
        table.replace(compute(), input=input_tag)
        logger.info("Stored %s", table.path)
    return table


def report_splits(table: StoredTable, workspace: Workspace) -> None:
    """Log each split's row count and schema, and write them to `split_report`."""

    def build_report() -> DataFrame:
        sizes = split_sizes(table.read())
        schema_string = table.read().schema.simpleString()
        logger.info("Rows: %s. Columns: %s", sizes, schema_string)
        rows = [(split, n_rows, schema_string) for split, n_rows in sizes.items()]
        return literal_table(
            table.spark, rows, "split string, n_rows bigint, columns string"
        )

    run_stage(
        workspace.table("split_report"),
        table.write_id,
        lambda: build_report().coalesce(1),
    )


def split_sizes(splits_df: DataFrame) -> dict[str, int]:
    """Return the row count of each of the three splits."""
    return dict.fromkeys(SPLITS, 0) | dict(splits_df.groupBy("split").count().collect())
