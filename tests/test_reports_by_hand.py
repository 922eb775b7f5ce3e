"""Tests for reports and model evaluation on a log small enough to verify by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from clickspark.cli import get_jobs
from clickspark.schema import LABELLED_LOG, MODEL_NODES, SCORING_LOG
from tests import made_up


def make_timestamp(day, hour, second=0):
    return dt.datetime(2017, 11, day, hour, 0, second)


# IP 1 has three clicks on the 7th, one arriving out of order. The 9th is the validation date.
LABELLED = [
    (0, 1, 1, 0, 0, 10, make_timestamp(7, 10), 1),
    (1, 1, 1, 0, 0, 20, make_timestamp(7, 10, 30), 0),
    (2, 1, 2, 0, 0, 20, make_timestamp(7, 10, 25), 0),
    (3, 2, 1, 0, 0, 20, make_timestamp(9, 10), 1),
    (4, 2, 3, 0, 0, 20, make_timestamp(9, 10), 0),
    (5, 2, 3, 0, 0, 20, make_timestamp(9, 10), 0),
    (6, None, 1, 0, 0, 10, None, None),
]
SCORING = [
    (0, 1, 3, 0, 0, 30, make_timestamp(10, 4)),
    (1, 3, None, 0, 0, 10, make_timestamp(10, 15)),
]
# The margins of the six clicks with non-null labels are 1.5, 0.5, -1.5, 0.5, -1.5 and -1.5.
MODEL = [
    (1, 1, "category", "app", 0, [1], True, 0),
    (1, 2, "leaf", "", 0, [], False, 1),
    (1, 3, "leaf", "", 0, [], False, -1),
    (2, 1, "number", "channel", 10, [], False, 0),
    (2, 2, "leaf", "", 0, [], False, 0.5),
    (2, 3, "leaf", "", 0, [], False, -0.5),
]


def mean_log_loss(*signed_margins):
    return sum(math.log1p(math.exp(-margin)) for margin in signed_margins) / len(
        signed_margins
    )


def score(margin):
    return 1 / (1 + math.exp(-margin))


FEATURES = ("ip", "app", "device", "os", "channel", "hour", "minute")


def goes_left(node, click):
    time = click["click_time"]
    value = {**click, "hour": time and time.hour, "minute": time and time.minute}[
        node["feature"]
    ]
    if value is None:
        return node["null_left"]
    return (
        value <= node["threshold"]
        if node["kind"] == "number"
        else value in node["left_values"]
    )


@pytest.mark.parametrize("n_labelled", [0, 200])
def test_odds_factors_match_brute_force_shapley_values(spark, tmp_path, n_labelled):
    log = made_up.make_labelled_clicks(n_labelled, null_share=0.1)
    clicks = made_up.scoring_clicks(12, null_share=0.2)
    nodes = {(node["tree_no"], node["node_no"]): node for node in made_up.model_nodes()}
    roots = [node_key for node_key in nodes if node_key[1] == 1]
    covers = dict.fromkeys(nodes, 0)
    for click, (tree_no, node_no) in itertools.product(log, roots):
        while nodes[tree_no, node_no]["kind"] != "leaf":
            node_no = 2 * node_no + (not goes_left(nodes[tree_no, node_no], click))
            covers[tree_no, node_no] += 1

    def get_expected_margin(click, subset, node_key):
        node = nodes[node_key]
        children = [(node_key[0], 2 * node_key[1] + side) for side in (0, 1)]
        if node["kind"] == "leaf":
            return node["leaf_value"]
        if node["feature"] in subset:
            return get_expected_margin(
                click, subset, children[not goes_left(node, click)]
            )
        total = sum(covers[child] for child in children)
        weights = [covers[child] / total if total else 0.5 for child in children]
        return sum(
            weight * get_expected_margin(click, subset, child)
            for weight, child in zip(weights, children)
        )

    result_df = get_jobs()["explain_click_scores"](
        spark, made_up.write_tables(tmp_path, log, clicks)
    )

    subsets = [
        frozenset(s)
        for size in range(8)
        for s in itertools.combinations(FEATURES, size)
    ]
    for click, row in zip(clicks, sorted(result_df.collect()), strict=True):
        margins = {
            subset: sum(get_expected_margin(click, subset, root) for root in roots)
            for subset in subsets
        }
        shapley_values = [
            sum(
                (margins[s | {f}] - margins[s]) / 7 / math.comb(6, len(s))
                for s in subsets[:-1]
            )
            for f in FEATURES
        ]
        odds = map(math.exp, [margins[subsets[0]], *shapley_values])
        assert row[1:] == pytest.approx((score(margins[subsets[-1]]), *odds), rel=1e-12)
