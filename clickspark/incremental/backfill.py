"""Backfill per-visitor running totals, one date at a time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, flatten

from clickspark.functions.columns import all_not_null, sum_columns
from clickspark.functions.times import click_date, timestamp_from_date
from clickspark.schema import VISITOR
from clickspark.sources.scratch import materialized
from clickspark.sources.tables import Workspace

_VISITOR_SCHEMA = "ip bigint, device int, os int"
_AGGREGATE_SCHEMA = "n_clicks bigint, apps array<int>, channels array<int>"
_REQUIRED_COLUMNS = (*VISITOR, "click_time")


def get_earliest_affected_date(clicks: DataFrame) -> dt.date | None:
    """Return the earliest `VisitorHistory` date that the clicks would affect."""
    return (
        clicks.filter(all_not_null(_REQUIRED_COLUMNS))
        .agg(F.min(click_date()))
        .first()[0]
    )


class VisitorHistory:
    """Cumulative counts of clicks, distinct apps and distinct channels per visitor and date.

    The table is partitioned by date. Each row also lists the apps and channels first seen for the
    visitor on that date. A separate table holds each visitor's totals through the last completed
    date, so processing a new date reads neither earlier clicks nor earlier partitions.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.table = workspace.table("visitor_history", "click_date").create_if_missing(
            f"{_VISITOR_SCHEMA}, click_date date, {_AGGREGATE_SCHEMA}, "
            "clicks_to_date bigint, apps_to_date bigint, channels_to_date bigint"
        )
        self._totals = workspace.table("visitor_totals")
        if not self._totals.exists():
            self._totals.clear(
                f"{_VISITOR_SCHEMA}, {_AGGREGATE_SCHEMA}", dates=[], history=""
            )

    def finished_dates(self) -> list[dt.date]:
        """Return the completed dates in ascending order."""
        return [
            dt.date.fromisoformat(date) for date in self.table.notes.get("dates", [])
        ]

    def extend(
        self, clicks: DataFrame, redo_from: dt.date | None = None, **metadata: Any
    ) -> DataFrame:
        """Process dates after the last completed one, or from `redo_from`, and return all rows.

        `clicks` must contain all clicks for those dates; earlier ones are not read. Each date is
        committed separately with `metadata`, so an interrupted run resumes at the first
        uncommitted date.
        """
        completed = [
            date for date in self.finished_dates() if not redo_from or date < redo_from
        ]
        valid_clicks = clicks.filter(all_not_null(_REQUIRED_COLUMNS))
        if completed:
            valid_clicks = valid_clicks.filter(
                col("click_time")
                >= timestamp_from_date(completed[-1] + dt.timedelta(1))
            )
        # The collected sets are bounded by the cardinality of the app and channel codes.
        daily_agg = valid_clicks.groupBy(*VISITOR, click_date()).agg(
            count("*").alias("n_clicks"),
            collect_set("app").alias("apps"),
            collect_set("channel").alias("channels"),
        )
        with materialized(daily_agg, partition_by="click_date") as daily_agg:
            for date in sorted(self.table.partitions_of(daily_agg)):
                rows = _with_running_totals(
                    daily_agg.filter(daily_agg.click_date == date),
                    self._totals_after(completed),
                )
                self.table.replace_except(
                    rows, completed, dates=_format_dates([*completed, date]), **metadata
                )
                completed.append(date)
                increments = self.table.read([date]).select(
                    *self._totals.read().columns
                )
                self._totals.accumulate(
                    increments, _aggregate_by_visitor, **self._position(completed)
                )
        if self.table.notes != self.table.notes | metadata | {
            "dates": _format_dates(completed)
        }:
            self.table.replace_except(
                self.table.read([]),
                completed,
                dates=_format_dates(completed),
                **metadata,
            )
        return self.table.read().drop("apps", "channels")

    def _totals_after(self, completed: Sequence[dt.date]) -> DataFrame:
        """Return the stored totals, rebuilt from history if stale after an interruption or rerun."""
        if self._totals.notes != self._position(completed):
            self._totals.replace(
                _aggregate_by_visitor(self.table.read(completed)),
                **self._position(completed),
            )
        return self._totals.read()

    def _position(self, completed: Sequence[dt.date]) -> dict[str, Any]:
        return {"dates": _format_dates(completed), "history": self.table.write_id}


def _with_running_totals(daily_agg: DataFrame, totals: DataFrame) -> DataFrame:
    prior_totals = _aggregate_by_visitor(
        totals.join(daily_agg, list(VISITOR), "left_semi")
    )
    prior_totals = prior_totals.toDF(*VISITOR, "old_clicks", "old_apps", "old_channels")
    prior_arrays = {
        name: f"coalesce(old_{name}, array())" for name in ("apps", "channels")
    }
    return daily_agg.join(prior_totals, list(VISITOR), "left").selectExpr(
        *VISITOR,
        "click_date",
        "n_clicks",
        *(
            f"array_except({name}, {prior_arrays[name]}) AS {name}"
            for name in prior_arrays
        ),
        "n_clicks + coalesce(old_clicks, 0) AS clicks_to_date",
        *(
            f"bigint(size(array_union({name}, {prior_arrays[name]}))) AS {name}_to_date"
            for name in prior_arrays
        ),
    )


def _aggregate_by_visitor(parts: DataFrame) -> DataFrame:
    """Aggregate to one row per visitor.

    Values are recorded only when first seen, so the concatenated arrays need no deduplication.
    """
    merged_arrays = (
        flatten(collect_list(name)).alias(name) for name in ("apps", "channels")
    )
    return parts.groupBy(*VISITOR).agg(*sum_columns("n_clicks"), *merged_arrays)


def _format_dates(dates: Sequence[dt.date]) -> list[str]:
    return [date.isoformat() for date in dates]
