"""Tests for per-step Spark session configuration overrides."""

from __future__ import annotations

from clickspark.session import (
    MAX_TASK_ROWS,
    bind_to_session,
    session_with_conf,
    get_setting,
)
from tests.helpers import collect_rows


def test_bind_to_session_applies_overrides_without_changing_original_conf(
    spark, configure
):
    configure(MAX_TASK_ROWS, 77)
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    df = spark.range(9).selectExpr("(id, nullif(id, 2) AS other) AS pair")
    original_conf = spark.conf.getAll

    bound_df = bind_to_session(session_with_conf(spark, overrides), df)

    assert bound_df.schema == df.schema and collect_rows(bound_df) == collect_rows(df)
    assert bound_df.repartition("pair").rdd.getNumPartitions() == 3
    assert (
        get_setting(bound_df.sparkSession, MAX_TASK_ROWS) == 77
        and spark.conf.getAll == original_conf
    )
