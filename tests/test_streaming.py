"""Tests that streaming jobs process rows exactly once across micro-batches and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickspark.jobs import streams
from clickspark.sources import tables
from clickspark.sources.logs import stream_input
from clickspark.sources.scratch import shared_folder
from clickspark.sources.tables import Workspace
from clickspark.streaming import features
from tests import made_up
from tests.helpers import assert_same_rows, run_reference_sql
from tests.made_up import append_input_file

LABELLED = made_up.make_labelled_clicks(600, null_share=0.04)
SCORING = made_up.scoring_clicks(90)
ROWS = {
    "labelled_log": LABELLED,
    "scoring_log": SCORING,
    "labelled_updates": made_up.make_updates(LABELLED[:100], 150),
    "scoring_csv": made_up.make_csv_lines(SCORING, "click_id"),
    "model_nodes": made_up.model_nodes(),
}

# Job name -> (streaming source table, last table that each micro-batch commits to).
STREAMS = {
    "stream_channel_rates": ("labelled_log", "channel_rates"),
    "stream_click_gaps": ("labelled_log", "click_gaps"),
    "stream_csv_ingest": ("scoring_csv", "scoring_clicks"),
    "stream_hourly_distincts": ("labelled_log", "hourly_distincts"),
    "stream_label_updates": ("labelled_updates", "newest_updates"),
    "stream_model_scoring": ("scoring_log", "hourly_scores"),
    "stream_quarter_counts": ("labelled_log", "quarter_counts"),
    "stream_rate_features": ("scoring_log", "enriched_clicks"),
    "stream_split_router": ("labelled_log", "splits"),
}


def split_into_micro_batches(job_name, rows):
    """Split rows into three micro-batches in the worst-case order that the job supports."""
    if job_name == "stream_csv_ingest":
        first, second, third = (
            [r for r in rows if r["file_id"] % 3 == bucket] for bucket in (0, 2, 1)
        )
        return [second[:20], first + second[20:30], third + second[30:]]
    if job_name != "stream_click_gaps":
        rows = random.Random(0).sample(rows, len(rows))
    third = len(rows) // 3
    return [rows[:third], rows[third:-third], rows[-third:]]


@pytest.mark.parametrize(
    ("build", "definition"),
    [
        (features.quarter_counts, "user_quarter_counts"),
        (features.hourly_distincts, "visitor_hourly_distincts"),
        (features.click_gaps, "arrival_gaps"),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, build, definition):
    data_dir = append_input_file(tmp_path, "labelled_log", LABELLED)
    job = build(
        stream_input(spark, data_dir, "labelled_log"),
        Workspace(spark, tmp_path / "work"),
    )
    query = job.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    job.absorb(spark.read.parquet(f"{data_dir}/labelled_log.parquet"), 0)

    assert_same_rows(job.read(), run_reference_sql(data_dir, definition))


def test_backlog_is_processed_in_bounded_batches(spark, odd_dir, tmp_path):
    counts_df = streams.stream_quarter_counts(
        spark, odd_dir, tmp_path, files_per_batch=1
    )
    assert Workspace(spark, tmp_path).table("quarter_counts").notes == {"batch_id": 1}
    assert_same_rows(counts_df, run_reference_sql(odd_dir, "user_quarter_counts"))


def test_click_gaps_stream_rejects_out_of_order_batch(spark, tmp_path):
    work_dir = tmp_path / "work"
    streams.stream_click_gaps(
        spark, append_input_file(tmp_path, "labelled_log", LABELLED[5:9]), work_dir
    )
    with pytest.raises(StreamingQueryException, match="goes back to row_id"):
        streams.stream_click_gaps(
            spark, append_input_file(tmp_path, "labelled_log", LABELLED[:5]), work_dir
        )


def test_csv_ingest_rejects_out_of_order_lines_within_a_file(spark, tmp_path):
    lines = ROWS["scoring_csv"]
    work_dir = tmp_path / "work"
    streams.stream_csv_ingest(
        spark, append_input_file(tmp_path, "scoring_csv", lines[9:20]), work_dir
    )
    with pytest.raises(StreamingQueryException, match="arrived before its line"):
        streams.stream_csv_ingest(
            spark, append_input_file(tmp_path, "scoring_csv", lines[:9]), work_dir
        )


def test_batches_clean_up_scratch_files(spark, tmp_path):
    initial_paths = set(Path(shared_folder(spark)).iterdir())
    for batch in split_into_micro_batches("stream_csv_ingest", ROWS["scoring_csv"]):
        streams.stream_csv_ingest(
            spark, append_input_file(tmp_path, "scoring_csv", batch), tmp_path / "work"
        )
    assert set(Path(shared_folder(spark)).iterdir()) <= initial_paths


ACCUMULATING_JOBS = [
    "stream_click_gaps",
    "stream_hourly_distincts",
    "stream_label_updates",
    "stream_quarter_counts",
]
