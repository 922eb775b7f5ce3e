"""Tests for row positions, log pooling, and dataset splits by date and by position."""

from __future__ import annotations

import datetime as dt

import pytest

from clickspark.operators.positions import (
    IdPositionIndex,
    first_rows,
    with_row_number,
    rows_between,
)
from clickspark.operators.splits import (
    SplitDates,
    pool_logs,
    split_by_date,
    split_by_position,
)
from clickspark.schema import SchemaError
from tests.helpers import clicks_at, labelled_log, collect_rows, scoring_log

NOON_CLICKS = clicks_at(*(f"2017-11-{day:02d} 12:00:00" for day in (6, 7, 8, 9)))


def test_date_split_keeps_labelled_rows_strictly_within_scoring_hours(spark):
    labelled = clicks_at(
        "2017-11-06 10:00:00",
        "2017-11-07 04:00:00.5",
        "2017-11-07 04:00:00.6",
        "2017-11-08 14:59:59",
        "2017-11-09 12:00:00",
        "2017-11-09 15:00:00",
        "2017-10-07 12:00:00",
        None,
    )
    scoring = clicks_at("2017-11-10 15:00:00", None, "2017-11-10 04:00:00.5")

    splits_df = split_by_date(
        labelled_log(spark, labelled), scoring_log(spark, scoring)
    )

    assert collect_rows(splits_df, "split", "id") == [
        *[("test", click_id) for click_id in range(3)],
        ("train", 2),
        ("train", 3),
        ("valid", 4),
    ]


@pytest.mark.parametrize(
    "times", [["2017-11-10 22:00:00", "2017-11-11 02:00:00"], [None]]
)
def test_date_split_drops_labelled_rows_when_scoring_hour_range_is_empty(spark, times):
    splits_df = split_by_date(
        labelled_log(spark, NOON_CLICKS), scoring_log(spark, clicks_at(*times))
    )
    assert collect_rows(splits_df, "split") == [("test",)] * len(times)


def test_split_dates_are_configurable(spark):
    scoring_df = scoring_log(
        spark, clicks_at("2017-11-10 04:00:00", "2017-11-10 15:00:00")
    )
    dates = SplitDates((dt.date(2017, 11, 6),), dt.date(2017, 11, 8))
    splits_df = split_by_date(labelled_log(spark, NOON_CLICKS), scoring_df, dates)
    assert collect_rows(splits_df.filter("split != 'test'"), "split", "id") == [
        ("train", 0),
        ("valid", 2),
    ]


@pytest.mark.parametrize(("n", "n_valid"), [(9, 0), (25, 2), (30, 3)])
def test_position_split_assigns_last_tenth_to_validation_and_scoring_rows_to_test(
    spark, n, n_valid
):
    splits_df = split_by_position(
        labelled_log(spark, [{}] * n), scoring_log(spark, [{}] * 5)
    )
    expected = ["train"] * (n - n_valid) + ["valid"] * n_valid + ["test"] * 5
    assert [
        split for (split,) in collect_rows(splits_df, "split", order=["source", "id"])
    ] == expected


def test_pool_logs_rejects_invalid_schema(spark):
    labelled_df = labelled_log(spark, [{}]).drop("os")
    labelled_df = labelled_df.withColumn("ip", labelled_df.ip.cast("string"))
    with pytest.raises(
        SchemaError, match="ip should be bigint but is string; os .* is missing"
    ):
        pool_logs(labelled_df, scoring_log(spark, [{}]))


def test_position_index_handles_skewed_ids(spark):
    extremes = [-(2**63), 2**40, 2**63 - 1]
    df = spark.range(20_000).union(
        spark.sql(f"VALUES {', '.join(f'({e}L)' for e in extremes)}")
    )
    index = IdPositionIndex(df, "id")
    ids = sorted([*range(20_000), *extremes])
    for position in (0, 1, 12_345, 20_001, 20_002):
        assert index.id_at(position) == ids[position]
    with pytest.raises(IndexError):
        index.id_at(len(ids))


def test_rows_are_selected_by_position_not_by_id(spark):
    log_df = labelled_log(spark, [{"row_id": row_id} for row_id in (50, 7, 900, -3, 8)])
    assert collect_rows(first_rows(log_df, 2), "row_id") == [(-3,), (7,)]
    assert first_rows(log_df, 0).isEmpty()
    assert first_rows(log_df, 40_000_000).count() == 5
    assert collect_rows(rows_between(log_df, 1, 2), "row_id") == [(7,), (8,)]
    assert collect_rows(rows_between(log_df, 3, None), "row_id") == [(50,), (900,)]


def test_row_numbering_handles_many_ties(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 100, 1.5D, -0.25D) AS score")
    numbered_rows = collect_rows(
        with_row_number(df, ["score", "id"]), "id", order=["row_position"]
    )
    assert [row_id for (row_id,) in numbered_rows] == [*range(100, 1000), *range(100)]
