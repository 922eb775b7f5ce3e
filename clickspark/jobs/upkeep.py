"""Incremental maintenance jobs for stored tables.

Rerunning a job with the same `work_dir` gives the same result as a fresh run. New updates and log
files are merged into the stored tables. A full rebuild happens only if log files were rewritten or
removed, or a new file predates those already processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickspark.incremental import refresh
from clickspark.incremental.backfill import VisitorHistory, get_earliest_affected_date
from clickspark.incremental.updates import CorrectedLog, MergedLog
from clickspark.operators.splits import pool_logs
from clickspark.sources.logs import (
    InputSnapshot,
    input_tag,
    logs_added_since,
    read_input,
    read_logs,
)
from clickspark.sources.tables import Workspace


def upsert_labelled_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert late labels, corrections and missed clicks into a stored copy of the labelled log."""
    merged_log = MergedLog(Workspace(spark, work_dir))
    snapshot = InputSnapshot(spark, data_dir, "labelled_log")
    merged_log.start_from(snapshot.rows(), snapshot.tag, snapshot.added_since)
    merged_log.apply(read_input(spark, data_dir, "labelled_updates"))
    return merged_log.read()


def refresh_quarter_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply updates to the stored click and attribution counts per user and quarter hour."""
    workspace = Workspace(spark, work_dir)
    return refresh.refresh_quarter_counts(
        CorrectedLog.of(workspace, data_dir), workspace
    )


def refresh_attribution_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply updates to the stored attribution rates, and return the old and new values."""
    workspace = Workspace(spark, work_dir)
    return refresh.refresh_rates(CorrectedLog.of(workspace, data_dir), workspace)


def refresh_click_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply updates to the stored click gaps, and return the new or changed rows."""
    workspace = Workspace(spark, work_dir)
    gaps_df = refresh.refresh_gaps(CorrectedLog.of(workspace, data_dir), workspace)
    return gaps_df.filter("is_changed").drop("is_changed")


def daily_visitor_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    redo_from: dt.date | None = None,
) -> DataFrame:
    """Backfill each visitor's cumulative clicks, apps and channels from the first affected date.

    This is the earliest date in the log files added since the last run. If files were rewritten or
    removed, all dates are recomputed. Set `redo_from` to force an earlier start date.
    """
    history = VisitorHistory(Workspace(spark, work_dir))
    tag = input_tag(spark, data_dir)
    candidate_dates = [redo_from]
    last_tag = history.table.notes.get("input")
    if last_tag != tag:
        new_logs = last_tag and logs_added_since(spark, data_dir, last_tag)
        candidate_dates.append(
            get_earliest_affected_date(pool_logs(*new_logs))
            if new_logs
            else dt.date.min
        )
    start_date = min(filter(None, candidate_dates), default=None)
    return history.extend(pool_logs(*read_logs(spark, data_dir)), start_date, input=tag)
