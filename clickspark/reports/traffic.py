"""Traffic and attribution reports by visitor, hour, channel and click gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    try_divide,
    when,
)

from clickspark.functions.columns import all_not_null, sum_columns
from clickspark.functions.labels import count_attributed
from clickspark.functions.times import hour_start
from clickspark.operators.behaviour import with_arrival_gaps
from clickspark.schema import LABELLED, VISITOR

# Exclusive upper bounds of the buckets for positive click gaps, in seconds.
GAP_LIMITS = (10, 60, 900)


def visitor_profiles(clicks_df: DataFrame) -> DataFrame:
    """Aggregate clicks, attributions, distinct counts and time range per visitor."""
    return (
        clicks_df.filter(all_not_null(VISITOR))
        .groupBy(*VISITOR)
        .agg(
            count("*").alias("n_clicks"),
            count_attributed(),
            count_distinct("app").alias("n_apps"),
            count_distinct("channel").alias("n_channels"),
            count_distinct(hour_start()).alias("n_active_hours"),
            F.min("click_time").alias("first_click"),
            F.max("click_time").alias("last_click"),
        )
    )


def top_visitors(clicks_df: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` visitors by clicks, with their share of visitor clicks and hourly peak."""
    visitor_clicks_df = clicks_df.filter(all_not_null(VISITOR))
    sort_order = [desc("n_clicks"), *VISITOR]
    top_df = (
        visitor_clicks_df.groupBy(*VISITOR, hour_start())
        .agg(count("*").alias("n_clicks"), count_attributed())
        .groupBy(*VISITOR)
        .agg(
            expr("max(if(hour_start IS NULL, 0, n_clicks))").alias("peak_hour_clicks"),
            *sum_columns("n_clicks", "n_attributed"),
        )
        .orderBy(*sort_order)
        .limit(n)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        *VISITOR,
        "n_clicks",
        (col("n_clicks") / visitor_clicks_df.agg(count("*")).scalar()).alias(
            "click_share"
        ),
        "peak_hour_clicks",
        "n_attributed",
    )


def hourly_traffic(pooled_df: DataFrame) -> DataFrame:
    """Aggregate clicks, exact distinct IPs and visitors, and attributions per log and hour."""
    n_attributed = when(col("source") == LABELLED, F.sum("n_attributed"))
    return (
        pooled_df.filter("click_time IS NOT NULL")
        .groupBy("source", hour_start(), *VISITOR)
        .agg(count("*").alias("n_clicks"), count_attributed())
        .groupBy("source", "hour_start")
        .agg(
            *sum_columns("n_clicks"),
            count_distinct("ip").alias("n_ips"),
            count_if(all_not_null(VISITOR)).alias("n_visitors"),
            n_attributed.alias("n_attributed"),
        )
        .withColumn("attribution_rate", expr("n_attributed / n_clicks"))
    )


def app_channel_rates(log_df: DataFrame) -> DataFrame:
    """Compare an app's attribution rate in each channel with its rate in all other channels."""
    app_window = Window.partitionBy("app")

    def sum_other_channels(column: str) -> Column:
        return F.sum(column).over(app_window) - col(column)

    return (
        log_df.filter(all_not_null(["app", "channel"]))
        .groupBy("app", "channel")
        .agg(
            count("*").alias("n_clicks"),
            count_attributed(),
            count_distinct("ip").alias("n_ips"),
        )
        .withColumn("rate", expr("n_attributed / n_clicks"))
        .withColumn(
            "other_channels_rate",
            try_divide(
                sum_other_channels("n_attributed"), sum_other_channels("n_clicks")
            ),
        )
        .withColumn("relative_rate", try_divide("rate", "other_channels_rate"))
    )


def attribution_by_gap(log_df: DataFrame) -> DataFrame:
    """Compute the attribution rate for each pair of previous-click and next-click gap buckets."""
    return (
        with_arrival_gaps(log_df)
        .groupBy(
            _gap_band(col("prev_click_sec")).alias("prev_band"),
            _gap_band(col("next_click_sec")).alias("next_band"),
        )
        .agg(count("*").alias("n_clicks"), count_attributed())
        .withColumn("attribution_rate", expr("n_attributed / n_clicks"))
    )


def _gap_band(gap: Column) -> Column:
    bucket = when(gap.isNull(), "none").when(gap < 0, "negative").when(gap == 0, "zero")
    for upper_bound in GAP_LIMITS:
        bucket = bucket.when(gap < upper_bound, f"under_{upper_bound}")
    return bucket.otherwise("longer")
