"""Tests that feature pipelines resume after an interruption and have efficient physical plans."""

from __future__ import annotations

import itertools

import pytest

from clickspark.functions.times import with_time_parts
from clickspark.jobs import loading, reports, staged
from clickspark.models.encoding import fit_bins
from clickspark.operators import ranking, windows
from clickspark.operators.behaviour import with_cumulative_counts
from clickspark.operators.ranking import roc_auc, score_counts
from clickspark.operators.splits import pool_logs, split_by_date
from clickspark.plans.pooled import with_pooled_features
from clickspark.plans.staged import HOUR_COUNTS, SPLIT, STAGES, TIME, StagedPlan
from clickspark.session import MAX_TASK_ROWS
from clickspark.sources.logs import read_logs
from clickspark.sources.tables import MissingTableError, StoredTable, Workspace
from tests.helpers import (
    assert_same_rows,
    plan_operators,
    collect_rows,
    run_reference_sql,
)
from tests.made_up import append_input_file, make_labelled_clicks, scoring_clicks


def test_stage_rejects_missing_uncommitted_or_stale_input(
    spark, odd_dir, tmp_path, stop_before_commit
):
    plan = StagedPlan(Workspace(spark, tmp_path))
    logs = read_logs(spark, odd_dir)
    with pytest.raises(MissingTableError):
        plan.run([TIME])
    with stop_before_commit(tmp_path / "time"):
        plan.run([SPLIT, TIME], logs)
    with pytest.raises(MissingTableError):
        plan.run([HOUR_COUNTS])

    plan.run([TIME])
    assert "user_clicks_this_hour_count" in plan.run([HOUR_COUNTS]).columns

    plan.run([SPLIT], logs)
    with pytest.raises(MissingTableError):
        plan.run([HOUR_COUNTS])


def test_stages_are_recomputed_when_logs_change(spark, tmp_path):
    append_input_file(tmp_path / "data", "labelled_log", make_labelled_clicks(50))
    for batch in (scoring_clicks(20)[:10], scoring_clicks(20)[10:]):
        data_dir = append_input_file(tmp_path / "data", "scoring_log", batch)
        result_df = staged.staged_time_features(spark, data_dir, tmp_path / "work")
        assert_same_rows(result_df, run_reference_sql(data_dir, "staged_time_features"))


def test_pooled_features_share_one_shuffle(spark, odd_dir):
    plan = plan_operators(with_pooled_features(pool_logs(*read_logs(spark, odd_dir))))
    post_union_operators = plan[: plan.index("Union")]
    assert sum(line.startswith("Exchange") for line in post_union_operators) == 1
    assert not any(
        "Python" in line or "Join" in line or "SinglePartition" in line for line in plan
    )


def test_date_and_position_filters_are_pushed_down_without_shuffle(spark, odd_dir):
    for df, pushed_filter in [
        (split_by_date(*read_logs(spark, odd_dir)), "GreaterThan(click_time"),
        (loading.first_n_rows(spark, odd_dir, 100), "LessThan(row_id"),
    ]:
        plan = plan_operators(df)
        assert any(pushed_filter in line for line in plan)
        assert not any(line.startswith(("Exchange", "Sort")) for line in plan)


def test_auc_scan_prunes_unused_columns(spark, odd_dir):
    *_, scan = plan_operators(score_counts(read_logs(spark, odd_dir)[0], "app", ["os"]))
    assert scan.endswith("ReadSchema: struct<app:int,os:int,is_attributed:int>")


def test_fit_bins_applies_window_group_limit_before_shuffle(spark, odd_dir):
    plan = plan_operators(
        fit_bins(with_time_parts(read_logs(spark, odd_dir)[0]), ["ip", "hour"], 100)
    )
    assert any(
        line.startswith("WindowGroupLimit") and "Partial" in line for line in plan
    )


def count_sorts_per_task(df):
    plan = plan_operators(df)
    return sum(line.startswith("Sort ") for line in plan[: plan.index("Union")])


def test_running_distinct_counts_share_a_sort(spark, odd_dir):
    assert (
        count_sorts_per_task(
            with_cumulative_counts(pool_logs(*read_logs(spark, odd_dir)))
        )
        == 4
    )


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    df = spark.range(30).selectExpr("id", "string(id % 3) AS split")
    original_write = StoredTable._write
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []

    def spy_write(table, df, *args):
        writer_limits.append(int(df.sparkSession.conf.get(conf_key)))
        original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    stored_df = Workspace(spark, tmp_path).table("splits", "split").replace(df)

    assert writer_limits[0] > 3 and spark.conf.get(conf_key) == "0"
    assert stored_df.sparkSession is spark and collect_rows(stored_df) == collect_rows(
        df
    )


@pytest.mark.parametrize("n_scores", [4000, 12_000])
def test_auc_partition_count_scales_with_distinct_scores(spark, configure, n_scores):
    configure(MAX_TASK_ROWS, 500)
    df = spark.range(n_scores).selectExpr(
        "id / 8 AS gap", "int(id % 2) AS is_attributed"
    )

    report_df = roc_auc(df, "gap")

    *_, score_exchange = (
        line for line in plan_operators(report_df) if line.startswith("Exchange")
    )
    assert f", {n_scores // 500})" in score_exchange
    assert report_df.first().auc == pytest.approx(0.5 + 1 / n_scores, abs=1e-12)


def test_pooled_features_use_three_sorts(spark, odd_dir):
    assert (
        count_sorts_per_task(
            with_pooled_features(pool_logs(*read_logs(spark, odd_dir)))
        )
        == 3
    )


def test_feature_auc_uses_small_shuffle_and_scan_partitions(
    spark, odd_dir, monkeypatch, configure
):
    original_materialize = ranking.materialize
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(df)
        return original_materialize(df)

    for module in (ranking, windows):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    configure(MAX_TASK_ROWS, 900)
    report_df = reports.pooled_feature_auc(spark, odd_dir)

    value_exchange = next(
        line
        for line in plan_operators(materialized_dfs[-1])
        if line.startswith("Exchange")
    )
    assert f", {7 * 1800 // 900})" in value_exchange
    partition_sizes = {
        df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        for df in materialized_dfs
    }
    assert partition_sizes == {str(16 << 20)} and report_df.sparkSession is spark
    assert_same_rows(report_df, run_reference_sql(odd_dir, "pooled_feature_auc"))
