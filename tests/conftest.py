from __future__ import annotations

import os
from contextlib import contextmanager
from unittest import mock

import pytest

from clickspark.session import MIN_SLICE_ROWS, session_builder
from clickspark.sources.files import Folder
from tests.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session that slices even tiny groups and uses a time zone with DST."""
    session = (
        session_builder("local[*]")
        .config("spark.driver.memory", "4g")
        # Most generated code runs only once in tests, so the optimising JIT is not worth its cost.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(MIN_SLICE_ROWS, "2")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write edge-case input tables with nulls, duplicates, late rows and extreme values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def stop_before_commit():
    """Yield a context manager that injects and expects a failure between a write and its commit.

    The first `after` commits to the table at `path` still succeed.
    """
    original_create_text = Folder.create_text
    remaining_commits = {}

    def create_text_or_fail(folder, name, text):
        if folder.path in remaining_commits:
            remaining_commits[folder.path] -= 1
            if remaining_commits[folder.path] < 0:
                raise InterruptedError("stopped on purpose")
        original_create_text(folder, name, text)

    @contextmanager
    def inject_failure(path, after=0):
        remaining_commits[str(path)] = after
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
        del remaining_commits[str(path)]

    with mock.patch.object(Folder, "create_text", create_text_or_fail):
        yield inject_failure
