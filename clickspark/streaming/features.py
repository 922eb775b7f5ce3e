"""Streaming jobs that maintain count, distinct count and time gap features for labelled clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    lead,
)

from clickspark.functions.columns import all_not_null, sum_columns
from clickspark.functions.labels import count_attributed
from clickspark.functions.times import (
    click_date,
    epoch_micros,
    hour_start,
    quarter_start,
    to_seconds,
    with_time_parts,
)
from clickspark.operators.behaviour import (
    CLICK_GAPS,
    SPLIT_QUARTER_COUNTS,
    group_counts,
    with_arrival_gaps,
)
from clickspark.operators.slicing import Slices, repartition_by_row_count
from clickspark.schema import LABEL, USER, VISITOR
from clickspark.sources.scratch import materialized
from clickspark.sources.tables import Workspace
from clickspark.streaming.sinks import StreamJob, is_new_batch

_VISITOR_SCHEMA = "ip bigint, device int, os int"


def channel_rates(labelled: DataFrame, workspace: Workspace) -> StreamJob:
    """Maintain click counts, outcome counts and the attribution rate per channel and hour."""
    hourly_rates = (
        labelled.filter(all_not_null(["channel", "click_time"]))
        .groupBy("channel", hour_start())
        .agg(
            count("*").alias("n_clicks"),
            count_attributed(),
            count_if(isnull(LABEL)).alias("n_unsettled"),
        )
        .withColumn("attribution_rate", expr("n_attributed / n_clicks"))
        .select("*", click_date("hour_start"))
    )
    table = workspace.table("channel_rates", "click_date").create_if_missing(
        hourly_rates.schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Upserting full totals is idempotent, and processing a replayed batch restores the state.
        table.merge(batch, ["channel", "hour_start"], batch_id=batch_id)

    return StreamJob(
        hourly_rates,
        workspace,
        write_batch,
        lambda: table.read().drop("click_date"),
        "update",
    )


def quarter_counts(labelled: DataFrame, workspace: Workspace) -> StreamJob:
    """Maintain click counts per user and 15-minute window, with lags for the two previous windows.

    Lagged counts are null if the user had no clicks in that window, and do not cross midnight.
    """
    count_col, *lag_cols = SPLIT_QUARTER_COUNTS.columns
    group_keys = [*USER, "quarter_start", "click_date"]
    table = workspace.table("quarter_counts", "click_date").create_if_missing(
        "ip bigint, app int, device int, os int, quarter_start timestamp_ntz, click_date date, "
        f"{count_col} bigint"
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(*sum_columns(count_col))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, table):
            counts = group_counts(
                batch.select("*", click_date(), quarter_start()), group_keys
            )
            table.accumulate(
                counts.toDF(*group_keys, count_col), sum_counts, batch_id=batch_id
            )

    def read_result() -> DataFrame:
        # Each write contains at most 96 rows per user and date.
        totals = sum_counts(table.read().repartition(*USER, "click_date"))
        window = Window.partitionBy(*USER, "click_date").orderBy("quarter")
        lags = [
            F.max(count_col).over(window.rangeBetween(-offset, -offset)).alias(name)
            for offset, name in enumerate(lag_cols, 1)
        ]
        return with_time_parts(totals, "quarter_start").select(
            *USER, "quarter_start", count_col, *lags
        )

    return StreamJob(labelled, workspace, write_batch, read_result)


def hourly_distincts(labelled: DataFrame, workspace: Workspace) -> StreamJob:
    """Maintain each visitor's exact hourly distinct counts of channels and of apps per channel."""
    group_keys = [*VISITOR, "channel", "hour_start"]
    clicks = labelled.select(*VISITOR, "channel", hour_start(), "app", click_date())
    table = workspace.table("hourly_distincts", "click_date").create_if_missing(
        clicks.schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, table):
            table.accumulate(batch, _deduplicate, batch_id=batch_id)

    def read_result() -> DataFrame:
        # For a given visitor and hour, each write contains at most one row per channel and app.
        n_channels = count("*").over(Window.partitionBy(*VISITOR, "hour_start"))
        stored = table.read()
        return (
            repartition_by_row_count(stored, stored.count(), *VISITOR, "hour_start")
            .groupBy(*group_keys)
            .agg(count_distinct("app").alias("unique_apps_hour"))
            .withColumn("unique_channels_hour", n_channels)
        )

    return StreamJob(
        clicks.filter(all_not_null(group_keys)), workspace, write_batch, read_result
    )


def click_gaps(labelled: DataFrame, workspace: Workspace) -> StreamJob:
    """Maintain each click's time gaps to the visitor's previous and next clicks on the same day.

    Batches must arrive in `row_id` order. Gaps within a batch are computed on write, and gaps
    across batches are filled in on read and during compaction. This avoids per-key streaming
    state, which would send all clicks for a hot visitor key through a single task.
    """
    table = workspace.table("click_gaps").create_if_missing(
        f"row_id bigint, {_VISITOR_SCHEMA}, click_time timestamp_ntz, day int, "
        "prev_click_sec double, next_click_sec double"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(batch_id, table):
            return
        first_id, last_id = batch.agg(F.min("row_id"), F.max("row_id")).first()
        if first_id is None:
            return
        if first_id <= table.notes.get("last_id", first_id - 1):
            raise ValueError(f"Batch {batch_id} goes back to row_id {first_id}")
        clicks = batch.select("row_id", *VISITOR, "click_time")
        with materialized(with_arrival_gaps(clicks)) as gaps:
            table.accumulate(
                gaps, _fill_boundary_gaps, batch_id=batch_id, last_id=last_id
            )

    def read_result() -> DataFrame:
        return _fill_boundary_gaps(table.read()).select("row_id", *CLICK_GAPS.columns)

    return StreamJob(labelled, workspace, write_batch, read_result)


def _deduplicate(rows: DataFrame) -> DataFrame:
    """Deduplicate rows with bounded task sizes. Hot keys are pre-aggregated before the shuffle."""
    slices = Slices.of(rows, rows.columns, [])
    unskewed = repartition_by_row_count(
        rows.filter(~slices.is_cut()), slices.n_rows, *rows.columns
    ).distinct()
    return unskewed.union(rows.filter(slices.is_cut()).distinct())


def _fill_boundary_gaps(gaps: DataFrame) -> DataFrame:
    """Fill in each visitor's click gaps across batches. Only boundary rows are shuffled."""
    prev_col, next_col = CLICK_GAPS.columns
    is_boundary = all_not_null(CLICK_GAPS.keys) & ~all_not_null(CLICK_GAPS.columns)
    click_micros = epoch_micros()
    window = Window.partitionBy(*CLICK_GAPS.keys).orderBy("row_id")
    boundary_gaps = {
        prev_col: to_seconds(click_micros - lag(click_micros).over(window)),
        next_col: to_seconds(F.abs(lead(click_micros).over(window) - click_micros)),
    }
    filled_cols = {name: coalesce(name, gap) for name, gap in boundary_gaps.items()}
    return gaps.filter(~is_boundary).unionByName(
        gaps.filter(is_boundary).withColumns(filled_cols)
    )
