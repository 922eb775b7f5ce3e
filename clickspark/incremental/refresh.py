"""Incrementally refresh stored counts, rates and gaps from corrections to the labelled log.

Each function builds its table from the original log on the first run and whenever that log's files
have been rewritten or removed. It then applies any unprocessed updates and new log rows. The
result always matches a full recompute over the current log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, try_divide

from clickspark.functions.columns import all_not_null, indicator, sum_columns
from clickspark.functions.labels import is_positive
from clickspark.functions.times import click_date, quarter_start, with_time_parts
from clickspark.incremental.totals import merge_totals
from clickspark.incremental.updates import IS_ARRIVAL, CorrectedLog, newest_versions
from clickspark.operators.behaviour import (
    CLICK_GAPS,
    CLICK_COUNT_EXPR,
    with_arrival_gaps,
)
from clickspark.operators.lookups import unpivot_features, join_lookup
from clickspark.operators.rates import fit_rates, with_fallback_rate
from clickspark.operators.slicing import session_for_row_count
from clickspark.schema import CATEGORIES, LABEL, USER, VISITOR
from clickspark.session import bind_to_session
from clickspark.sources.scratch import scratch_tables
from clickspark.sources.tables import Workspace

_USER_QUARTER_KEYS = (*USER, "quarter_start")
_FEATURE_VALUE_KEYS = ("feature", "feature_value")
_COUNT_COLUMNS = ("n_rows", "n_clicks", "n_attributed")
_CLICK_COLUMNS = ("row_id", *VISITOR, "click_time")
_GAP_ROW_COLUMNS = (*_CLICK_COLUMNS, "day", *CLICK_GAPS.columns)


def refresh_quarter_counts(log: CorrectedLog, workspace: Workspace) -> DataFrame:
    """Refresh click and attribution counts per user and quarter hour by applying deltas."""
    table = workspace.table("quarter_counts", partition_by="click_date")
    original_rows = log.original.withColumn("sign", lit(1))
    log.begin(table, lambda: _aggregate_quarter_counts(original_rows))

    def sum_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*_USER_QUARTER_KEYS, "click_date").agg(
            *sum_columns(*_COUNT_COLUMNS)
        )
        return totals.filter(" OR ".join(f"{column} <> 0" for column in _COUNT_COLUMNS))

    def apply_changes(changes: DataFrame, **metadata) -> None:
        table.accumulate(_aggregate_quarter_counts(changes), sum_counts, **metadata)

    log.catch_up(table, apply_changes)
    return sum_counts(table.read()).select(
        *_USER_QUARTER_KEYS, "n_clicks", "n_attributed"
    )


def refresh_rates(log: CorrectedLog, workspace: Workspace) -> DataFrame:
    """Refresh the rate lookup for the full current log, with `old_rate` from the original log."""

    def build_original_rates() -> DataFrame:
        rates = fit_rates(with_time_parts(log.original))
        return rates.selectExpr(
            "*", "n_rows AS old_rows", "n_attributed AS old_attributed"
        )

    table = log.begin(workspace.table("rate_lookup"), build_original_rates)

    def apply_changes(changes: DataFrame, **metadata) -> None:
        unpivoted = unpivot_features(
            with_time_parts(changes), CATEGORIES, "sign", "update_id", LABEL
        )
        deltas = unpivoted.filter("feature_value IS NOT NULL").select(
            *_FEATURE_VALUE_KEYS,
            col("sign").alias("n_rows"),
            (col("sign") * indicator(is_positive())).alias("n_attributed"),
            indicator(expr(IS_ARRIVAL)).alias("old_rows"),
            indicator(expr(IS_ARRIVAL) & is_positive()).alias("old_attributed"),
        )
        # Keep values whose row count drops to zero, with a null rate, to preserve their old rate.
        counts = merge_totals(
            table.read().drop("rate", "fallback_rate"), deltas, _FEATURE_VALUE_KEYS
        )
        rates = counts.withColumn("rate", try_divide("n_attributed", "n_rows"))
        table.replace(with_fallback_rate(rates), input=log.edition, **metadata)

    log.catch_up(table, apply_changes)
    return (
        table.read()
        .filter("n_rows > 0")
        .withColumn("old_rate", try_divide("old_attributed", "old_rows"))
        .select(
            *_FEATURE_VALUE_KEYS,
            "n_rows",
            "n_attributed",
            "rate",
            "fallback_rate",
            "old_rate",
        )
    )


def refresh_gaps(log: CorrectedLog, workspace: Workspace) -> DataFrame:
    """Refresh each row's gaps, with `is_new` and `is_changed` flags relative to the original log.

    An update can change the gaps of the rows adjacent to its old and new positions, so both
    visitor-day groups are recomputed from their stored rows. Only changed rows are written, as
    overrides that supersede earlier versions. New log rows change the original gaps only for their
    own days, after which the overrides are rebuilt.
    """
    gaps = struct(*CLICK_GAPS.columns)

    def build_original_gaps(clicks: DataFrame) -> DataFrame:
        rows = with_arrival_gaps(clicks.select(*_CLICK_COLUMNS))
        return rows.select(
            *_GAP_ROW_COLUMNS, gaps.alias("original"), lit(0).alias("repair")
        )

    base = log.begin(
        workspace.table("original_gaps", "day"),
        lambda: build_original_gaps(log.original),
    )

    def apply_new_rows(new_rows: DataFrame, **metadata) -> None:
        days = base.partitions_of(with_time_parts(new_rows))
        clicks = (
            base.read(days)
            .select(*_CLICK_COLUMNS)
            .union(new_rows.select(*_CLICK_COLUMNS))
        )
        base.replace_partitions(build_original_gaps(clicks), days, **metadata)

    log.take_arrivals(base, apply_new_rows)
    overrides = workspace.table("click_gaps")
    if overrides.notes.get("input") != base.write_id:
        overrides.clear(base.read().schema, input=base.write_id)

    def get_latest_overrides(rows: DataFrame) -> DataFrame:
        return newest_versions(rows, order="repair")

    def apply_overrides(original_rows: DataFrame) -> DataFrame:
        unchanged_rows = original_rows.join(overrides.read(), "row_id", "left_anti")
        return unchanged_rows.unionByName(get_latest_overrides(overrides.read()))

    def apply_changes(changes: DataFrame, **metadata) -> None:
        changes = changes.filter(f"NOT {IS_ARRIVAL}")
        spark = session_for_row_count(workspace.spark, base.read().count())
        with scratch_tables(spark) as materialize:
            groups = materialize(
                with_time_parts(changes).select(*CLICK_GAPS.keys).distinct()
            )
            original_rows = _filter_to_groups(
                bind_to_session(spark, base.read(base.partitions_of(groups))), groups
            )
            stored = materialize(
                _filter_to_groups(apply_overrides(original_rows), groups)
            )
            updated = newest_versions(changes.filter("sign = 1")).select(
                *_CLICK_COLUMNS
            )
            clicks = (
                stored.join(changes, "row_id", "left_anti")
                .select(*_CLICK_COLUMNS)
                .union(updated)
            )
            changed_rows = _get_changed_rows(
                with_arrival_gaps(materialize(clicks)), stored
            )
            overrides.accumulate(
                changed_rows.withColumn("repair", lit(overrides.version)),
                get_latest_overrides,
                **metadata,
            )

    log.catch_up(overrides, apply_changes)
    return apply_overrides(base.read()).select(
        "row_id",
        isnull("original").alias("is_new"),
        ((col("repair") > 0) & ~gaps.eqNullSafe(col("original"))).alias("is_changed"),
        *CLICK_GAPS.columns,
    )


def _filter_to_groups(clicks: DataFrame, groups: DataFrame) -> DataFrame:
    return join_lookup(clicks, groups, groups.columns, ["row_id"], "left_semi")


def _get_changed_rows(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    previous = stored.select(
        "row_id", "original", struct(*_GAP_ROW_COLUMNS).alias("before")
    )
    return (
        recomputed.join(previous, "row_id", "left")
        .filter(~struct(*_GAP_ROW_COLUMNS).eqNullSafe(col("before")))
        .select(*_GAP_ROW_COLUMNS, "original")
    )


def _aggregate_quarter_counts(signed_rows: DataFrame) -> DataFrame:
    sign = col("sign")
    return (
        signed_rows.filter(all_not_null([*USER, "click_time"]))
        .groupBy(*USER, quarter_start(), click_date())
        .agg(
            F.sum(sign).alias("n_rows"),
            F.sum(sign * expr(CLICK_COUNT_EXPR)).alias("n_clicks"),
            F.sum(sign * indicator(is_positive())).alias("n_attributed"),
        )
    )
