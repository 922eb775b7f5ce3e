"""Tests for stored tables and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from clickspark.session import MAX_BROADCAST_ROWS
from clickspark.sources import tables
from clickspark.sources.files import fingerprint
from clickspark.sources.scratch import materialize, materialized, shared_folder
from clickspark.sources.tables import RETAINED_VERSIONS, MissingTableError, Workspace
from tests.helpers import collect_rows


def numbers(spark, start, end, version=0):
    return spark.range(start, end, 1, 1).selectExpr(
        "id", "nullif(int(id div 2), 0) AS part", f"{version} AS version"
    )


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating separate runs."""
    return lambda: Workspace(spark, tmp_path).table("numbers", partition_by="part")


def test_failed_write_leaves_table_unchanged(spark, open_table):
    failing_df = numbers(spark, 0, 9).filter("assert_true(id < 8) IS NULL")
    with pytest.raises(PySparkException):
        open_table().replace(failing_df)
    with pytest.raises(MissingTableError):
        open_table().read()

    open_table().replace(numbers(spark, 0, 3), step=1)
    with pytest.raises(PySparkException):
        open_table().replace(failing_df, step=2)

    assert collect_rows(open_table().read()) == [(0, None, 0), (1, None, 0), (2, 1, 0)]
    assert open_table().notes == {"step": 1}


def test_merge_rewrites_only_affected_partitions(spark, open_table):
    table = open_table()
    table.replace(numbers(spark, 0, 4))
    unaffected_folders = table.folders([1])

    table.merge(numbers(spark, 1, 2, 1).union(numbers(spark, 4, 5, 1)), ["id"])

    assert collect_rows(table.read(), "id", "version") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    assert table.folders([1]) == unaffected_folders
    assert collect_rows(spark.read.parquet(*unaffected_folders), "id") == [(2,), (3,)]


def test_merge_above_broadcast_threshold_writes_one_file_per_partition(
    spark, open_table, configure
):
    configure(MAX_BROADCAST_ROWS, 10)
    table = open_table()
    table.replace(numbers(spark, 0, 140))

    table.merge(numbers(spark, 0, 140, 1).filter("id % 2 = 1"), ["id"])

    assert collect_rows(table.read(), "id", "version") == [
        (n, n % 2) for n in range(140)
    ]
    assert len(table.read().inputFiles()) == 70


def test_accumulate_compacts_periodically(spark, open_table, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTED_TOGETHER", 2)
    rows_written = []
    for n in range(5):
        open_table().accumulate(numbers(spark, n, n + 1), lambda df: df, batch=n)
        rows_written.append(open_table().read_last_write().count())
    assert rows_written == [1, 2, 1, 4, 1]
    assert collect_rows(open_table().read(), "id") == [(n,) for n in range(5)]


def test_reader_sees_later_commits_from_other_runs(spark, open_table):
    reader = open_table().create_if_missing("id bigint, part int, version int")
    assert reader.read().isEmpty()
    open_table().append(numbers(spark, 0, 1))
    open_table().append(numbers(spark, 1, 2))
    assert reader.read().count() == 2


def test_run_deletes_only_its_own_expired_files(spark, open_table):
    open_table().replace(numbers(spark, 0, 1))
    table, folders = open_table(), open_table().folders()
    for _ in range(RETAINED_VERSIONS + 2):
        table.replace(numbers(spark, 0, 1))
        folders += table.folders()

    assert [folder for folder in folders if not Path(folder).exists()] == [folders[1]]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert shared_folder(make_fake_session("local[2]")).startswith("file:")
    for master in ("yarn", "k8s://cluster", "spark://localhost:7077"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_fake_session(master))


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    original_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "a").write_text("12")
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint
