"""Tests that incremental tables match a full recompute regardless of batching or interruptions."""

from __future__ import annotations

import datetime as dt

import pytest

from clickspark.incremental.backfill import VisitorHistory
from clickspark.jobs import upkeep
from clickspark.operators.splits import pool_logs
from clickspark.schema import LABELLED_UPDATES
from clickspark.sources.logs import InputSnapshot, read_logs
from clickspark.sources.tables import Workspace
from tests.helpers import (
    assert_same_rows,
    labelled_log,
    side_by_side,
    run_reference_sql,
)
from tests.made_up import (
    append_input_file,
    make_labelled_clicks,
    scoring_clicks,
    make_updates,
)

TABLES = {
    "upsert_labelled_log": "labelled_log",
    "refresh_quarter_counts": "quarter_counts",
    "refresh_attribution_rates": "rate_lookup",
    "refresh_click_gaps": "click_gaps",
}


@pytest.fixture(scope="module")
def checked(spark, tmp_path_factory, stop_before_commit):
    base_dir, log = tmp_path_factory.mktemp("upkeep"), make_labelled_clicks(
        500, null_share=0.04
    )
    updates, log, late_rows = (
        make_updates(log, 150),
        log[:350:2],
        log[1:350:2] + log[350:],
    )

    def check_job(name):
        data_dir = append_input_file(base_dir / name, "labelled_log", log)
        work_dir = base_dir / name / "work"
        table = Workspace(spark, work_dir).table(TABLES[name])

        def run_job(new_updates):
            append_input_file(data_dir, "labelled_updates", new_updates)
            return getattr(upkeep, name)(spark, data_dir, work_dir)

        assert_same_rows(run_job(updates[:60]), run_reference_sql(data_dir, name))
        with stop_before_commit(table.path):
            run_job(updates[60:120])
        assert not table.read().isEmpty()
        assert_same_rows(run_job(updates[120:]), run_reference_sql(data_dir, name))

        version = table.version
        assert_same_rows(run_job(updates), run_reference_sql(data_dir, name))
        assert table.version == version

        append_input_file(data_dir, "labelled_log", late_rows)
        with stop_before_commit(table.path):
            run_job([])
        assert_same_rows(run_job([]), run_reference_sql(data_dir, name))

        (base_dir / name / "labelled_log.parquet/part-000.parquet").unlink()
        assert_same_rows(run_job([]), run_reference_sql(data_dir, name))

    with side_by_side(check_job, TABLES) as wait_for:
        yield wait_for


@pytest.mark.parametrize("name", ["refresh_quarter_counts", "refresh_click_gaps"])
def test_single_update_writes_only_a_few_rows(spark, tmp_path, name):
    log = make_labelled_clicks(400)
    work_dir = tmp_path / "work"
    update = {
        **log[200],
        "click_time": log[0]["click_time"],
        "sent_at": None,
        "update_id": 1,
    }
    append_input_file(tmp_path, "labelled_log", log)

    getattr(upkeep, name)(
        spark, append_input_file(tmp_path, "labelled_updates", [update]), work_dir
    )

    assert (
        1
        < Workspace(spark, work_dir).table(TABLES[name]).read_last_write().count()
        <= 5
    )


def test_snapshot_excludes_files_added_after_creation(spark, tmp_path):
    log = make_labelled_clicks(30)
    first = InputSnapshot(
        spark, append_input_file(tmp_path, "labelled_log", log[:10]), "labelled_log"
    )
    second = InputSnapshot(
        spark, append_input_file(tmp_path, "labelled_log", log[10:15]), "labelled_log"
    )
    append_input_file(tmp_path, "labelled_log", log[15:])
    assert (first.rows().count(), second.added_since(first.tag).count()) == (10, 5)


def test_backfill_rewrites_partitions_when_input_changes(spark, tmp_path):
    log = make_labelled_clicks(300)
    scoring = scoring_clicks(60)
    work_dir = tmp_path / "work"
    table = VisitorHistory(Workspace(spark, work_dir)).table

    def append_and_backfill(input_name, rows):
        previous_folders = table.folders()
        data_dir = append_input_file(tmp_path, input_name, rows)
        result_df = upkeep.daily_visitor_backfill(spark, data_dir, work_dir)
        assert_same_rows(
            result_df, run_reference_sql(data_dir, "daily_visitor_backfill")
        )
        return [
            int(folder[-2:])
            for folder in table.folders()
            if folder not in previous_folders
        ]

    append_input_file(
        tmp_path, "labelled_log", [row for row in log if row["click_time"].day >= 8]
    )
    next_day_rows = [
        {**row, "click_time": row["click_time"] + dt.timedelta(1)}
        for row in scoring[40:]
    ]
    assert append_and_backfill("scoring_log", scoring[:1]) == [8, 9, 10]
    assert append_and_backfill("scoring_log", scoring[1:40]) == [10]
    assert append_and_backfill("scoring_log", next_day_rows) == [11]
    assert append_and_backfill(
        "labelled_log", [{**log[-20], "row_id": -99, "app": 9}]
    ) == [9, 10, 11]
    assert append_and_backfill("labelled_log", []) == []
    (tmp_path / "scoring_log.parquet/part-002.parquet").unlink()
    assert append_and_backfill("labelled_log", []) == [8, 9, 10]


def test_backfill_resumes_without_previously_processed_clicks(
    spark, odd_dir, tmp_path, stop_before_commit
):
    clicks_df = pool_logs(*read_logs(spark, odd_dir))
    history = VisitorHistory(Workspace(spark, tmp_path))
    with stop_before_commit(history.table.path, after=2):
        history.extend(clicks_df)
    assert history.finished_dates() == [dt.date(1969, 12, 7), dt.date(2017, 3, 12)]

    history.extend(clicks_df.filter("click_time < '2017-11-08'"))
    history.extend(
        clicks_df.filter("click_time >= '2017-11-08' AND source = 'labelled'")
    )
    reprocessed_df = history.extend(clicks_df, redo_from=dt.date(2017, 11, 10))

    assert_same_rows(
        reprocessed_df, run_reference_sql(odd_dir, "daily_visitor_backfill")
    )
    assert_same_rows(
        history.extend(clicks_df), run_reference_sql(odd_dir, "daily_visitor_backfill")
    )
