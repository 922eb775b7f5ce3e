"""Test that window feature results are independent of slice boundaries."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from clickspark.operators.lookups import join_feature_lookups, join_lookup
from clickspark.operators.slicing import SLICE, Slices, with_bucket_index
from clickspark.operators.windows import (
    BucketTotals,
    DistinctCount,
    Gaps,
    GroupTotal,
    RunningDistinct,
    RunningTotal,
    iter_feature_steps,
    with_features,
)
from clickspark.session import MAX_BROADCAST_ROWS, MAX_TASK_ROWS, MIN_SLICE_ROWS
from clickspark.sources.literals import literal_table
from clickspark.sources.scratch import materialize
from tests.helpers import plan_operators, collect_rows

START = dt.datetime(2017, 11, 7)
FEATURES = [
    GroupTotal("total", ("key", "bucket"), "value"),
    BucketTotals("size", ("key", "bucket"), "1", earlier=("size_1", "size_2")),
    DistinctCount("variety", ("key",), "value"),
    Gaps("gaps", ("key", "bucket")),
    RunningTotal("highest", ("key",), "value", F.max),
    RunningDistinct("variety_so_far", ("key", "bucket"), "value"),
]


def compute_reference_features(row, rows):
    row_id, key, bucket, _, click_time = row
    if key is None:
        return (row_id, *[None] * 9)

    def non_null_values(group):
        return [other[3] for other in group if other[3] is not None]

    def get_bucket_rows(lag):
        return [
            other
            for other in same_key
            if bucket is not None and other[2] == bucket - lag
        ]

    same_key = [other for other in rows if other[1] == key]
    preceding = [other for other in get_bucket_rows(0) if other[0] < row_id]
    following = [other for other in get_bucket_rows(0) if other[0] > row_id]
    return (
        row_id,
        (
            sum(non_null_values(get_bucket_rows(0)))
            if non_null_values(get_bucket_rows(0))
            else None
        ),
        *(len(get_bucket_rows(lag)) or None for lag in range(3)),
        len(set(non_null_values(same_key))),
        (click_time - preceding[-1][4]).total_seconds() if preceding else None,
        abs(following[0][4] - click_time).total_seconds() if following else None,
        max(
            non_null_values(other for other in same_key if other[0] <= row_id),
            default=None,
        ),
        None if bucket is None else len(set(non_null_values([*preceding, row]))),
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_features_match_brute_force_for_any_slice_boundaries(spark, rng):
    rows = [
        (
            3 * i,
            rng.choice([*range(12), 1, 1, 1, None]),
            rng.choice([0, 1, 1, 2, 4, None]),
            rng.choice([*range(6), None, None]),
            START + dt.timedelta(seconds=rng.randrange(40) / 4),
        )
        for i in range(600)
    ]
    schema = "id bigint, key int, bucket int, value int, click_time timestamp_ntz"
    df = materialize(literal_table(spark, rng.sample(rows, len(rows)), schema))
    slices = Slices.of(df, ["key"], ["id"])
    groups = collect_rows(df.selectExpr(f"{slices._group()} AS hash").distinct())
    cut_probs = {group: rng.choice([0, 0.005, 0.05, 1]) for (group,) in groups}
    cuts = [
        (g, pos)
        for g in cut_probs
        for pos in range(0, 1800, 4)
        if rng.random() < cut_probs[g]
    ]

    result = with_features(df, FEATURES, replace(slices, cuts=tuple(cuts)))

    assert collect_rows(result, "id", *result.columns[5:]) == [
        compute_reference_features(r, rows) for r in rows
    ]


def test_rejects_feature_not_grouped_by_slice_keys(spark):
    df = spark.range(3).selectExpr("id", "id AS key", "id AS other")
    with pytest.raises(ValueError, match="grouped by at least"):
        with_features(df, [GroupTotal("n", ("other",), "1")], Slices(("key",), ("id",)))


@pytest.fixture
def skewed(spark, configure):
    """Return 60,000 rows, the last third of which share a single hot key."""
    configure(MIN_SLICE_ROWS, 1000)
    return spark.range(60_000).selectExpr("id", "if(id >= 40000, -1, id div 4) AS key")


def test_only_hot_key_is_sliced_and_slices_are_balanced(skewed):
    sizes = (
        Slices.of(skewed, ["key"], ["id"]).assign(skewed).groupBy("key", SLICE).count()
    )
    assert sizes.filter("key >= 0").count() == 10_000
    assert sizes.agg(F.max("count")).first()[0] < 60_000 / 8


@pytest.mark.parametrize("n_rows", [40_000, 120_000])
def test_window_task_size_stays_bounded_as_input_grows(spark, configure, n_rows):
    configure(MAX_TASK_ROWS, 2500)
    df = spark.range(n_rows).selectExpr("id", "if(id % 4 = 0, -1, id div 4) AS key")
    slices = Slices.of(df, ["key"], ["id"])

    result = with_features(df, [GroupTotal("n", ("key",), "1")], slices)

    is_correct = expr(f"n = if(key < 0, {n_rows // 4}, 3)")
    tasks = result.groupBy(spark_partition_id()).agg(count_if(is_correct)).collect()
    assert (
        sum(size for _, size in tasks) == n_rows
        and max(size for _, size in tasks) < 3 * 2500
    )


def test_step_caches_are_uncompressed_and_omit_stale_intermediate_columns(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS key", "id % 6 AS value")
    features = [
        GroupTotal("n", ("key",), "1"),
        DistinctCount("variety", ("key",), "value"),
    ]
    compression_key = "spark.sql.inMemoryColumnarStorage.compressed"
    actual = []

    for step in iter_feature_steps(df, features, Slices.of(df, ["key"], ["id"])):
        cache = next(
            line for line in plan_operators(step) if line.startswith("InMemoryRelation")
        )
        assert (
            "_handed_n" not in cache
            and step.sparkSession.conf.get(compression_key) == "false"
        )
        actual.append(collect_rows(step, *step.columns[3:]))

    assert (
        actual == [[(20,)] * 40, [(20, 3)] * 40]
        and spark.conf.get(compression_key) == "true"
    )


def test_small_tables_are_not_sliced(spark, configure):
    configure(MIN_SLICE_ROWS, 1000)
    assert Slices.of(spark.range(1500), [], ["id"]).cuts == ()


@pytest.mark.parametrize("constants", [[], [3], [1, 3, 3, 3, 8], list(range(0, 16, 2))])
def test_bucket_index_counts_boundaries_below_value(spark, constants):
    result = with_bucket_index(spark.range(-1, 17), "n", col("id"), constants, "bigint")
    assert collect_rows(result) == [
        (v, sum(c < v for c in constants)) for v in range(-1, 17)
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, skewed, configure, limit, is_broadcast
):
    configure(MAX_BROADCAST_ROWS, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = spark.range(-1, 5000).selectExpr("int(id) AS key", "2 * id AS found")

    joined = join_lookup(skewed, lookup, ["key"], ["id"])

    assert (
        any(line.startswith("BroadcastHashJoin") for line in plan_operators(joined))
        == is_broadcast
    )
    n_correct = count_if(expr("found <=> if(key < 5000, 2 * key, NULL)"))
    assert tuple(joined.agg(count("*"), n_correct).first()) == (60_000, 60_000)


def test_null_safe_join_is_used_only_for_lookups_with_null_keys(spark):
    df = spark.range(3).selectExpr(
        "id", "nullif(id, 0) AS plain", "nullif(id, 0) AS gappy"
    )
    entries = [("plain", 0, 5), ("plain", 1, 6), ("gappy", None, 7), ("gappy", 2, 8)]
    lookups = literal_table(
        spark, entries, "feature string, feature_value bigint, bin int"
    )

    joined = join_feature_lookups(df, lookups, ["plain", "gappy"], ["id"])

    joins = [
        line for line in plan_operators(joined) if line.startswith("BroadcastHashJoin")
    ]
    assert ["isnull(" in line for line in joins] == [True, False]
    expected = [(0, None, 7), (1, 6, None), (2, None, 8)]
    assert collect_rows(joined, "id", "plain_bin", "gappy_bin") == expected


def test_step_pairs_share_cache_and_keep_their_own_columns(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS key")
    features = [GroupTotal(f"n{n}", ("key",), str(n)) for n in range(5)]
    n_caches = []

    for step_no, step in enumerate(
        iter_feature_steps(df, features, Slices(("key",), ("id",))), 1
    ):
        n_caches.append(
            sum(line.startswith("InMemoryRelation") for line in plan_operators(step))
        )
        assert (
            collect_rows(step, *step.columns[2:])
            == [tuple(range(0, 20 * step_no, 20))] * 40
        )

    assert n_caches[:2] == [1, 1] and n_caches[3] == n_caches[4]


def test_slice_boundaries_are_deterministic(skewed):
    assert Slices.of(skewed, ["key"], ["id"]) == Slices.of(skewed, ["key"], ["id"])
