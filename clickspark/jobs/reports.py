"""Reports on traffic, data quality and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.functions.times import with_time_parts
from clickspark.operators import sketches
from clickspark.operators.behaviour import CLICK_GAPS, with_arrival_gaps
from clickspark.operators.splits import pool_logs, split_by_date
from clickspark.plans.pooled import FEATURE_COLUMNS, with_pooled_features
from clickspark.reports import features, quality, traffic
from clickspark.sources.logs import read_input, read_logs


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicate clicks and late-arriving rows in each log."""
    return quality.log_quality(_read_pooled_logs(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, class balance and time span of each split in both plans."""
    return quality.split_sizes(*read_logs(spark, data_dir))


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation and test clicks that use a fallback for values unseen in training."""
    return quality.unseen_values(_read_date_splits(spark, data_dir))


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's distribution drift from training to validation and test."""
    return quality.split_drift(_read_date_splits(spark, data_dir))


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per visitor across both logs."""
    return traffic.visitor_profiles(_read_pooled_logs(spark, data_dir))


def heaviest_visitors(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """List the top `n` visitors by click count, who dominate the count features."""
    return traffic.top_visitors(_read_pooled_logs(spark, data_dir), n)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly clicks, audience and attribution, for choosing training periods."""
    return traffic.hourly_traffic(_read_pooled_logs(spark, data_dir))


def app_channel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an app's attribution rate in each channel with the rest to find low-value traffic."""
    return traffic.app_channel_rates(read_input(spark, data_dir, "labelled_log"))


def attribution_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how attribution varies with the time gaps to the previous and next click."""
    return traffic.attribution_by_gap(read_input(spark, data_dir, "labelled_log"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, range and null rate of each pooled feature."""
    return features.feature_profile(
        with_pooled_features(_read_pooled_logs(spark, data_dir)), FEATURE_COLUMNS
    )


def pooled_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each pooled feature."""
    pooled = _read_pooled_logs(spark, data_dir)
    return features.feature_auc(
        with_pooled_features(pooled), FEATURE_COLUMNS, pooled.count()
    )


def pooling_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage: count labelled rows whose features change when the scoring log is pooled."""
    return features.pooling_leakage(_read_pooled_logs(spark, data_dir))


def rate_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribution rate's training and validation AUC to measure overfitting."""
    return features.rate_auc(_read_date_splits(spark, data_dir))


def daily_rate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each attribution rate's daily AUC, fitting on the preceding dates."""
    return features.daily_rate_auc(
        with_time_parts(read_input(spark, data_dir, "labelled_log"))
    )


def approx_channel_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's distinct IP and visitor counts, per date and overall."""
    return sketches.channel_audience(_read_pooled_logs(spark, data_dir))


def approx_heavy_ips(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter IPs by share of clicks, without counting every IP."""
    return sketches.heavy_hitters(_read_pooled_logs(spark, data_dir), "ip", min_share)


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 100 quantile bins for `ip` and the two gap columns."""
    gaps = with_arrival_gaps(read_input(spark, data_dir, "labelled_log"))
    return sketches.bin_edges(gaps, ["ip", *CLICK_GAPS.columns])


def _read_pooled_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_logs(*read_logs(spark, data_dir))


def _read_date_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_time_parts(split_by_date(*read_logs(spark, data_dir)))
