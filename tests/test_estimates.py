"""Test AUC and sketch-based estimates against exact results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from clickspark.jobs import imported_model, reports
from clickspark.operators import sketches
from clickspark.operators.ranking import approx_roc_auc, auc_from_counts, roc_auc
from clickspark.sources.literals import literal_table
from tests.helpers import pairwise_auc, collect_rows, run_reference_sql


def make_scored_df(spark, scores, labels):
    return literal_table(
        spark, zip(scores, labels, strict=True), "score double, is_attributed int"
    )


@pytest.mark.parametrize(
    ("scores", "labels", "expected"),
    [
        ([0.1, 0.4, 0.4, 0.8, 0.9], [0, 0, 1, 1, None], (2, 2, 0.875)),
        ([-0.0, 0.0], [0, 1], (1, 1, 0.5)),
        ([0.1, 0.4], [0, 0], (0, 2, None)),
        ([0.1, None], [0, 1], (1, 1, None)),
        ([], [], (0, 0, None)),
    ],
)
def test_auc_handles_edge_cases(spark, scores, labels, expected):
    assert collect_rows(roc_auc(make_scored_df(spark, scores, labels), "score")) == [
        expected
    ]


@pytest.mark.parametrize(
    ("centre", "width"), [(0, 3), (0, 1e-12), (-5, 1e-6), (0, 1e305)]
)
def test_auc_is_accurate_across_score_scales(spark, centre, width):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2000)
    scores = centre + width * np.floor(100 * rng.normal(labels, 1)) / 100
    df = make_scored_df(spark, scores.tolist(), labels.tolist())
    expected = pairwise_auc(scores, labels)

    assert roc_auc(df, "score").first().auc == pytest.approx(expected, abs=1e-12)
    assert approx_roc_auc(df, "score").first().auc == pytest.approx(expected, abs=0.005)


def test_auc_handles_pair_count_exceeding_bigint(spark):
    rows = [(0.0, 10**10, 3 * 10**12), (1.0, 3 * 10**10, 10**12)]
    counts = literal_table(
        spark, rows, "score double, n_positive bigint, n_negative bigint"
    )
    assert auc_from_counts(counts, "score").first().auc == pytest.approx(
        0.75, abs=1e-15
    )


def test_imported_model_approx_auc_is_close_to_exact(spark, small_dir):
    exact = (
        run_reference_sql(small_dir, "imported_model_auc").sort_by("split").to_pylist()
    )
    assert collect_rows(imported_model.approx_roc_auc(spark, small_dir)) == [
        pytest.approx(tuple(row.values()), abs=0.005) for row in exact
    ]


def test_channel_audience_matches_exact_counts_on_edge_cases(spark, odd_dir):
    clicks = (
        run_reference_sql(odd_dir, "union_logs")
        .to_pandas()
        .dropna(subset=["channel", "click_time"])
    )
    clicks["period"] = [[f"{time:%Y-%m-%d}", "all"] for time in clicks.click_time]
    exact = [
        (
            *key,
            len(rows),
            rows.ip.nunique(),
            len(rows.groupby(["ip", "device", "os"]).size()),
        )
        for key, rows in clicks.explode("period").groupby(["channel", "period"])
    ]
    assert collect_rows(reports.approx_channel_audience(spark, odd_dir)) == exact


def test_large_audience_estimates_are_within_tolerance(spark):
    clicks = spark.range(200_000).selectExpr(
        "id div 4 AS ip",
        "int(id % 4 div 2) AS device",
        "0 AS os",
        "0 AS channel",
        "make_timestamp_ntz(2017, 11, 7 + id % 2, 0, 0, 0) AS click_time",
    )
    estimates = collect_rows(
        sketches.channel_audience(clicks), "approx_ips", "approx_visitors"
    )
    assert estimates == [pytest.approx((50_000, 100_000), rel=0.03)] * 3


def test_finds_heavy_hitters_among_many_rare_values(spark):
    ip_expr = "if(id % 200 = 0, -1, if(id % 300 = 1, -2, if(id > 40000, -3, id)))"
    clicks = spark.range(60_000).select(expr(ip_expr).alias("ip"))
    heavy_hitters_df = sketches.heavy_hitters(clicks, "ip", 0.005)
    assert collect_rows(heavy_hitters_df) == [(-3, 19_834, 60_000), (-1, 300, 60_000)]


def test_heavy_ips_match_exact_counts_on_edge_cases(spark, odd_dir):
    counts = Counter(
        run_reference_sql(odd_dir, "union_logs")["ip"].drop_null().to_pylist()
    )
    expected = [
        (ip, n, counts.total())
        for ip, n in counts.items()
        if n >= 0.055 * counts.total()
    ]
    assert 1 < len(expected) < len(counts)
    assert collect_rows(reports.approx_heavy_ips(spark, odd_dir, 0.055)) == sorted(
        expected
    )


def test_bin_edges_are_observed_values_near_target_quantiles(spark, small_dir):
    gaps = run_reference_sql(small_dir, "arrival_gaps").to_pandas()
    ips = (
        run_reference_sql(small_dir, "union_logs")
        .to_pandas()
        .query("source == 'labelled'")
        .ip
    )
    columns = {"ip": ips, **gaps.drop(columns="row_id")}

    edges = collect_rows(reports.approx_bin_edges(spark, small_dir))

    assert [row[:2] for row in edges] == [
        (f, k) for f in sorted(columns) for k in range(1, 100)
    ]
    for feature, edge_no, edge, n_values in edges:
        values = columns[feature].dropna()
        assert n_values == len(values) and (values == edge).any()
        assert (
            (values < edge).mean() - 0.005
            <= edge_no / 100
            <= (values <= edge).mean() + 0.005
        )
