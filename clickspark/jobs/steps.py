"""Individual steps of the staged and pooled plans, runnable in isolation for inspection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from clickspark.functions.columns import all_not_null
from clickspark.functions.times import (
    TIME_PARTS,
    click_date,
    micros_of_day,
    to_seconds,
    with_time_parts,
)
from clickspark.operators import behaviour, splits
from clickspark.operators.rates import value_rates
from clickspark.operators.splits import POOLED_ORDER, SPLIT_ROW_KEY, SplitDates
from clickspark.operators.windows import WindowFeature
from clickspark.plans.pooled import with_pooled_features
from clickspark.schema import CODES, LABEL
from clickspark.sources.csv_records import (
    LABELLED_FIELDS,
    parse_number,
    parse_time,
    extract_fields,
)
from clickspark.sources.logs import read_input, read_logs


def parse_click_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed labelled record's raw and parsed timestamp (null if invalid)."""
    return _read_raw_fields(spark, data_dir).select(
        "line_id",
        col("click_time").alias("delivered"),
        parse_time(col("click_time")).alias("click_time"),
    )


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer fields of well-formed labelled records; invalid values become null."""
    parsed_cols = (
        parse_number(col(field), field).alias(field) for field in (*CODES, LABEL)
    )
    return _read_raw_fields(spark, data_dir).select("line_id", *parsed_cols)


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last scoring click times, as timestamps and seconds since midnight."""
    return splits.time_of_day_bounds(read_input(spark, data_dir, "scoring_log")).select(
        "first_click",
        "last_click",
        to_seconds(col("lower")).alias("lower_sec"),
        to_seconds(col("upper")).alias("upper_sec"),
    )


def filter_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labelled clicks to the scoring log's time-of-day range, across all dates."""
    labelled_df, scoring_df = read_logs(spark, data_dir)
    return labelled_df.filter(splits.within_scoring_hours(scoring_df))


def filter_train_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labelled clicks to the training dates, across all hours."""
    labelled_df = read_input(spark, data_dir, "labelled_log")
    return labelled_df.filter(splits.on_dates(SplitDates.of(spark).train))


def filter_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labelled clicks to the validation date, across all hours."""
    labelled_df = read_input(spark, data_dir, "labelled_log")
    return labelled_df.filter(splits.on_dates([SplitDates.of(spark).valid]))


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled and scoring logs, keyed by source and id."""
    return splits.pool_logs(*read_logs(spark, data_dir))


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click's split assignment under the pooled plan."""
    return splits.split_by_position(*read_logs(spark, data_dir)).select(
        *POOLED_ORDER, "split"
    )


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, time of day, day, hour, minute and quarter hour of each click."""
    second_of_day = to_seconds(micros_of_day()).alias("second_of_day")
    return with_time_parts(union_logs(spark, data_dir)).select(
        *POOLED_ORDER, click_date(), second_of_day, *TIME_PARTS
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user, day and hour across both logs."""
    clicks_df = with_time_parts(union_logs(spark, data_dir))
    return behaviour.group_counts(clicks_df, behaviour.USER_HOUR)


def group_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct apps per visitor and channel across both logs."""
    feature = behaviour.UNIQUE_APPS
    return (
        union_logs(spark, data_dir)
        .filter(all_not_null(feature.keys))
        .groupBy(*feature.keys)
        .agg(count_distinct(feature.of).alias(feature.name))
    )


def group_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribution rates per app, device, os, channel and hour over all labelled clicks."""
    return value_rates(with_time_parts(read_input(spark, data_dir, "labelled_log")))


def mean_of_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quarter-hour count per date split, used to impute missing counts."""
    splits_df = with_time_parts(splits.split_by_date(*read_logs(spark, data_dir)))
    return behaviour.mean_group_counts(splits_df, behaviour.SPLIT_QUARTER_COUNTS.keys)


def attach_shifted_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the three quarter-hour counts to the date splits, with null where no group matches."""
    splits_df = with_time_parts(splits.split_by_date(*read_logs(spark, data_dir)))
    counts = behaviour.SPLIT_QUARTER_COUNTS
    return behaviour.with_split_counts(splits_df, counts).select(
        *SPLIT_ROW_KEY, *counts.columns
    )


def prev_click_sec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed gap in seconds since the visitor's previous row on the same day."""
    return _compute_pooled_feature(
        spark, data_dir, replace(behaviour.CLICK_GAPS, following=None)
    )


def next_click_sec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in seconds to the visitor's next row on the same day."""
    return _compute_pooled_feature(
        spark, data_dir, replace(behaviour.CLICK_GAPS, previous=None)
    )


def user_clicks_this_hour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's clicks in each click's clock hour, across both logs."""
    return _compute_pooled_feature(spark, data_dir, behaviour.HOUR_COUNT)


def unique_apps_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each click, count distinct apps for the same visitor, channel and hour."""
    return _compute_pooled_feature(spark, data_dir, behaviour.UNIQUE_APPS_HOUR)


def unique_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each click, count distinct apps for the same visitor and channel over all time."""
    return _compute_pooled_feature(spark, data_dir, behaviour.UNIQUE_APPS)


def unique_channels_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each click, count distinct channels for the same visitor and hour."""
    return _compute_pooled_feature(spark, data_dir, behaviour.UNIQUE_CHANNELS_HOUR)


def unique_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each click, count distinct channels for the same visitor over all time."""
    return _compute_pooled_feature(spark, data_dir, behaviour.UNIQUE_CHANNELS)


def _read_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_input(spark, data_dir, "labelled_csv")
    return extract_fields(lines_df, LABELLED_FIELDS).filter("outcome IS NULL")


def _compute_pooled_feature(
    spark: SparkSession, data_dir: str, feature: WindowFeature
) -> DataFrame:
    features_df = with_pooled_features(union_logs(spark, data_dir), [feature])
    return features_df.select(*POOLED_ORDER, *feature.columns)
