"""Jobs for the staged plan. Each first runs any upstream stages not yet materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.operators.behaviour import SPLIT_HOUR_COUNT, SPLIT_QUARTER_COUNTS
from clickspark.operators.splits import SPLIT_ROW_KEY
from clickspark.plans.staged import (
    HOUR_COUNTS,
    QUARTER_COUNTS,
    RATE_COLUMNS,
    RATES,
    SPLIT,
    STAGES,
    TIME,
    StagedPlan,
)
from clickspark.sources.logs import input_tag, read_logs
from clickspark.sources.tables import Workspace


def staged_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stages: tuple[str, ...] = STAGES,
) -> DataFrame:
    """Run the selected stages (all by default) and return the stored feature table."""
    plan = StagedPlan(Workspace(spark, work_dir))
    return plan.run(stages, read_logs(spark, data_dir), input_tag(spark, data_dir))


def staged_split(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the training, validation and test splits.

    Training and validation are split by date and filtered to the scoring log's hours. The scoring
    log is the test split.
    """
    return staged_features(spark, data_dir, work_dir, (SPLIT,))


def staged_time_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace the timestamp in each split with day, hour, minute and quarter-hour columns."""
    return staged_features(spark, data_dir, work_dir, (SPLIT, TIME))


def staged_quarter_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the user's clicks in each click's 15-minute bucket and the two preceding buckets."""
    splits = staged_features(spark, data_dir, work_dir, (SPLIT, TIME, QUARTER_COUNTS))
    return splits.select(*SPLIT_ROW_KEY, *SPLIT_QUARTER_COUNTS.columns)


def staged_hour_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the user's clicks in each click's hourly bucket."""
    splits = staged_features(spark, data_dir, work_dir, (SPLIT, TIME, HOUR_COUNTS))
    return splits.select(*SPLIT_ROW_KEY, *SPLIT_HOUR_COUNT.columns)


def staged_attribution_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Look up training-set attribution rates for each click's app, device, os, channel and hour."""
    splits = staged_features(spark, data_dir, work_dir, (SPLIT, TIME, RATES))
    return splits.select(*SPLIT_ROW_KEY, *RATE_COLUMNS)
