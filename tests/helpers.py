"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
import os
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa

from clickspark.jobs.sql import get_sql_statement
from clickspark.schema import LABELLED_LOG, SCORING_LOG, to_ddl
from clickspark.sources.literals import literal_table
from clickspark.sources.logs import INPUT_TABLES, input_path
from tests.made_up import make_arrow_table

_DEFAULT_CLICK = {
    "ip": 1,
    "app": 1,
    "device": 1,
    "os": 1,
    "channel": 1,
    "click_time": "2017-11-07 10:00:00",
    "is_attributed": 0,
}


def make_table(spark, schema, rows):
    """Build a DataFrame from dicts that override the default click. IDs default to 0, 1, 2, etc."""

    def build_row(row_id, overrides):
        values = {**_DEFAULT_CLICK, next(iter(schema)): row_id, **overrides}
        return [
            (
                dt.datetime.fromisoformat(values[name])
                if dtype == "timestamp_ntz" and isinstance(values[name], str)
                else values[name]
            )
            for name, dtype in schema.items()
        ]

    return literal_table(
        spark,
        [build_row(*indexed_row) for indexed_row in enumerate(rows)],
        to_ddl(schema),
    )


def labelled_log(spark, rows):
    return make_table(spark, LABELLED_LOG, rows)


def scoring_log(spark, rows):
    return make_table(spark, SCORING_LOG, rows)


def clicks_at(*timestamps):
    """Return row overrides for one default click at each timestamp."""
    return [{"click_time": timestamp} for timestamp in timestamps]


def collect_rows(df, *columns, order=None):
    """Collect rows as tuples, sorted by `order` or, by default, by the selected columns."""
    columns = columns or df.columns
    return [
        tuple(row) for row in df.orderBy(*(order or columns)).select(*columns).collect()
    ]


def run_reference_sql(data_dir, query_name):
    """Run a reference query on `data_dir` with DuckDB, treating missing tables as empty."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = input_path(str(data_dir), table)
            if os.path.exists(path):
                file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.read_parquet(file_glob).create_view(table)
            else:
                conn.from_arrow(make_arrow_table(table, [])).create(table)
        return conn.sql(get_sql_statement(query_name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-9, 1e-12, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def pairwise_auc(scores, labels):
    """Compute ROC AUC directly by comparing every positive-negative pair."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, float)
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return (pair_signs.mean() + 1) / 2


def plan_operators(df):
    """Return the lines of the physical plan with their tree prefixes stripped."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"^[\s:+*\-()\d]+", "", line) for line in plan.splitlines()]


@contextmanager
def side_by_side(work, names):
    """Run `work(name)` concurrently for all names and yield a function that waits for one result.

    Jobs on small tables spend most of their time in planning and scheduling, so they overlap well.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(work, name) for name in names}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)
