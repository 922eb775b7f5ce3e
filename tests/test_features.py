"""Hand-computed test cases for the most error-prone feature logic."""

from __future__ import annotations

import datetime as dt

import pytest

from clickspark.functions.times import hour_start, quarter_start, with_time_parts
from clickspark.models.encoding import fit_bins, with_bins
from clickspark.operators import behaviour
from clickspark.operators.rates import fit_rates, with_rates
from clickspark.operators.sessions import sessionize
from clickspark.operators.splits import pool_logs
from clickspark.session import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from tests.helpers import clicks_at, labelled_log, collect_rows, scoring_log


def test_time_features_ignore_dst_transitions(spark):
    log_df = labelled_log(
        spark, clicks_at("2017-03-12 01:30:00", "2017-03-12 02:44:59.75")
    )
    result_df = with_time_parts(behaviour.with_arrival_gaps(log_df)).select(
        "prev_click_sec", "hour", "quarter", hour_start(), quarter_start()
    )
    skipped_hour = dt.datetime(2017, 3, 12, 2)
    assert collect_rows(result_df)[1] == (
        4499.75,
        2,
        10,
        skipped_hour,
        skipped_hour.replace(minute=30),
    )


def test_gaps_use_arrival_order_within_day_of_month(spark):
    times = [f"2017-11-07 10:00:{second:02d}" for second in (0, 0, 30, 10)]
    times += ["2017-11-08 00:00:05", "2017-12-08 00:00:05"]
    clicks = [*clicks_at(*times), {"ip": 2}, {"ip": None}, {"ip": None}]
    gaps_df = behaviour.with_arrival_gaps(labelled_log(spark, clicks))
    assert collect_rows(
        gaps_df, "prev_click_sec", "next_click_sec", order=["row_id"]
    ) == [
        (None, 0),
        (0, 30),
        (30, 20),
        (-20, None),
        (None, 2_592_000),
        (2_592_000, None),
        *[(None, None)] * 3,
    ]


def test_empty_quarter_hour_is_imputed_with_truncated_mean_of_group_counts(spark):
    sizes = {"07 10:00": 1, "07 10:15": 9, "07 10:45": 2, "07 23:45": 5, "08 00:00": 1}
    log_df = labelled_log(
        spark, clicks_at(*(f"2017-11-{t}" for t, n in sizes.items() for _ in range(n)))
    )
    splits_df = with_time_parts(log_df).selectExpr(
        "*", "'train' AS split", "row_id AS id"
    )
    count_spec = behaviour.SPLIT_QUARTER_COUNTS

    result_df = behaviour.with_imputed_counts(splits_df, count_spec).select(
        "day", "quarter", *count_spec.columns
    )

    assert collect_rows(result_df.distinct()) == [
        (7, 40, 1, 3, 3),
        (7, 41, 9, 1, 3),
        (7, 43, 2, 3, 9),
        (7, 95, 5, 3, 3),
        (8, 0, 1, 3, 3),
    ]


@pytest.mark.parametrize("min_slice_rows", [1, 1000])
def test_trailing_windows_exclude_lower_bound_and_include_ties(
    spark, configure, min_slice_rows
):
    configure(MIN_SLICE_ROWS, min_slice_rows)
    clicks = clicks_at(
        "2017-11-07 23:50:00",
        "2017-11-08 00:04:59.999999",
        *["2017-11-08 00:05:00"] * 2,
    )
    null_channel_click = {"click_time": "2017-11-08 00:50:00", "channel": None}

    result_df = behaviour.with_trailing_counts(
        pool_logs(labelled_log(spark, clicks), scoring_log(spark, [null_channel_click]))
    )

    counts = collect_rows(result_df, *behaviour.TRAILING_SPANS, order=["source", "id"])
    assert counts == [(1, 1), (2, 2), (3, 4), (3, 4), (0, 3)]


def test_session_ends_only_when_gap_exceeds_timeout(spark):
    clicks = clicks_at(
        "2017-11-08 00:20:00.000001", "2017-11-07 23:50:00", "2017-11-08 00:05:00"
    )
    sessions_df = sessionize(labelled_log(spark, clicks))
    assert collect_rows(sessions_df, "n_clicks", order=["session_start"]) == [
        (2,),
        (1,),
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_unseen_values_fall_back_to_unweighted_mean_rate(
    spark, configure, max_broadcast_rows
):
    configure(MAX_BROADCAST_ROWS, max_broadcast_rows)
    outcomes = [(1, 1), (1, 0), (1, 0), (1, None), (2, 1), (None, 1)]
    train_df = labelled_log(
        spark, [{"app": app, "is_attributed": label} for app, label in outcomes]
    )
    clicks_df = scoring_log(spark, [{"app": app} for app in (1, 1, 1, 2, 3, None)])

    result_df = with_rates(
        clicks_df,
        fit_rates(train_df, ["app"]),
        ["click_id"],
        ["app"],
        with_support=True,
    )

    assert collect_rows(result_df, "app_rate", "app_rows", order=["click_id"]) == [
        *[(0.25, 4)] * 3,
        (1.0, 1),
        *[(0.625, 0)] * 2,
    ]


def test_frequent_values_get_their_own_bins(spark):
    train_df = labelled_log(
        spark, [{"app": app} for app in (9, 9, 9, 5, 5, 4, 4, 7, *[None] * 4)]
    )
    clicks_df = scoring_log(spark, [{"app": app} for app in (9, 4, 5, 7, 8, None)])
    binned_df = with_bins(
        clicks_df, fit_bins(train_df, ["app"], 4), ["app"], 4, ["click_id"]
    )
    assert [b for (b,) in collect_rows(binned_df, "app_bin", order=["click_id"])] == [
        0,
        1,
        2,
        2,
        3,
        3,
    ]
