"""Tests for reading the input tables."""

from __future__ import annotations

import pytest

from clickspark.sources import logs
from tests.helpers import collect_rows
from tests.made_up import append_input_file, make_labelled_clicks, scoring_clicks


@pytest.mark.parametrize(("allowed", "limit"), [("1g", 1024), ("1KB", 1 << 30)])
def test_scan_partition_size_uses_lower_of_session_and_reader_limits(
    spark, tmp_path, configure, monkeypatch, allowed, limit
):
    append_input_file(tmp_path, "scoring_log", scoring_clicks(1))
    data_dir = append_input_file(
        tmp_path, "labelled_log", clicks := make_labelled_clicks(200)
    )
    configure("spark.sql.files.maxPartitionBytes", allowed)
    monkeypatch.setattr(logs, "_MAX_SCAN_BYTES", limit)
    (file,) = (tmp_path / "labelled_log.parquet").iterdir()

    for df in (
        logs.read_input(spark, data_dir, "labelled_log"),
        logs.read_logs(spark, data_dir)[0],
        logs.InputSnapshot(spark, data_dir, "labelled_log").rows(),
    ):
        assert df.sparkSession is spark
        assert df.rdd.getNumPartitions() >= file.stat().st_size / 1024
        assert collect_rows(df, "row_id") == sorted(
            (click["row_id"],) for click in clicks
        )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == allowed
