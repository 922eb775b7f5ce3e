"""Test the CLI. The end-to-end CSV-to-submission flow is covered by the training tests."""

from __future__ import annotations

import pytest

from clickspark.cli import get_jobs, main
from clickspark.session import TRAIN_DATES, VALID_DATE
from tests.helpers import collect_rows


def test_lists_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_jobs())


def test_runs_job_with_arguments_and_session_dates(spark, odd_dir, tmp_path, configure):
    configure(TRAIN_DATES, "2017-11-06")
    configure(VALID_DATE, "2017-11-08")
    output = str(tmp_path / "result")

    main(
        [
            "run",
            "staged_features",
            odd_dir,
            "--set",
            "stages='split','time'",
            "--output",
            output,
        ]
    )

    days = spark.read.parquet(output).filter("split != 'test'").select("split", "day")
    assert collect_rows(days.distinct()) == [("train", 6), ("valid", 8)]


def test_rejects_unsupported_job_arguments(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "split_sizes", odd_dir, "--work-dir", "anywhere", "--set", "n=3"])
    assert "split_sizes does not take n, work_dir" in capsys.readouterr().err
