"""Test held-out accuracy and invariants of the training jobs with their production settings."""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from clickspark.jobs import training
from clickspark.models.boosting import BoostedModel
from clickspark.models.settings import Predictors
from clickspark.models.trees import Trees
from clickspark.plans.prediction import StagedRecipe, build_recipe
from clickspark.sources.logs import read_input, read_logs
from clickspark.sources.tables import Workspace
from tests import made_up
from tests.helpers import pairwise_auc, side_by_side, run_reference_sql

JOBS = [
    "staged_predictions",
    "pooled_predictions",
    "all_feature_predictions",
    "csv_to_submission",
    "staged_csv_to_submission",
    "configured_training_runs",
    "retrain_and_promote",
    "blended_predictions",
    "calibrated_predictions",
    "continue_boosting",
    "fit_boosted_trees",
    "metric_history",
    "custom_metric_stopping",
    "feature_importance",
    "tune_boosting",
    "predictor_ablation",
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write edge-case tables whose two training dates can fill several 100-row leaves."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"), n=6000)


@pytest.fixture(scope="module")
def outcome(spark, odd_dir, tmp_path_factory):
    """Yield a function that returns a job's result and workspace by job name."""
    output_dir = tmp_path_factory.mktemp("training")

    def run_job(name):
        result = getattr(training, name)(spark, odd_dir, output_dir / name)
        return result.toArrow().to_pandas(), Workspace(spark, output_dir / name)

    with side_by_side(run_job, JOBS) as get_outcome:
        yield get_outcome


def check_and_join_reference(result, data_dir, query_name):
    """Join the result to the reference validation and test rows, asserting a one-to-one match."""
    reference = (
        run_reference_sql(data_dir, query_name).to_pandas().query("split != 'train'")
    )
    assert len(result) == len(reference)
    joined = reference.merge(result, on=["split", "id"], validate="one_to_one")
    assert len(joined) == len(reference)
    return joined


@pytest.mark.parametrize(
    ("name", "column"),
    [("staged_predictions", "score"), ("calibrated_predictions", "probability")],
)
def test_score_clicks_uses_saved_model_and_calibration_map(
    outcome, odd_dir, name, column
):
    result, workspace = outcome(name)
    scores = training.score_clicks(workspace.spark, odd_dir, workspace.path)
    assert dict(scores.collect()) == dict(
        result.query("split == 'test'").set_index("id")[column]
    )


def compute_reference_scores(rows, model_id):
    """Score rows in plain Python from a synthetic stored model's header, bin and node tables."""
    header, bins, nodes = (
        [row for row in table if row["model_id"] == model_id]
        for table in made_up.stored_models().values()
    )
    nodes = {(node["tree_no"], node["node_no"]): node for node in nodes}

    def get_bin(value, kind, points, **_):
        if kind == "number":
            return 99 if pd.isna(value) else sum(point < value for point in points)
        return min(points.index(value), 98) if value in points else 99

    def score_row(row):
        binned, margin = {
            spec["feature"]: get_bin(row[spec["feature"]], **spec) for spec in bins
        }, 0
        for tree_no in range(1, header[0]["best_iteration"] + 1):
            node_no = 1
            while (node := nodes[tree_no, node_no])["feature"]:
                node_no = 2 * node_no + (
                    binned[node["feature"]] not in node["left_bins"]
                )
            margin += node["leaf_value"]
        if values := header[0]["map_values"]:
            return values[sum(edge < margin for edge in header[0]["map_edges"])]
        return 1 / (1 + np.exp(-margin))

    return [score_row(row) for row in rows.to_dict("records")]


def test_build_recipe_preserves_predictor_types_unless_overridden():
    assert build_recipe("staged") == StagedRecipe()
    assert build_recipe("pooled", ["ip", "app"]).predictors == Predictors(
        ("app",), ("ip",)
    )
    assert build_recipe("pooled", ["ip", "app"], ["ip"]).predictors == Predictors(
        ("ip",), ("app",)
    )
    with pytest.raises(ValueError, match="among the predictors"):
        build_recipe("pooled", ["app"], ["ip"])


def test_single_override_preserves_other_quick_settings(spark, odd_dir, tmp_path):
    training.fit_boosted_trees(
        spark, odd_dir, tmp_path, ["app"], overrides={"max_iterations": 1}
    )
    report = Workspace(spark, tmp_path / "model").table("report").read().first()
    expected = replace(training.QUICK_SETTINGS, max_iterations=1)
    assert json.loads(report.recipe)["settings"] == asdict(expected)


def test_valid_share_applies_to_selected_row_range(spark, odd_dir, tmp_path):
    recipe = build_recipe(
        "pooled", ["app"], skip_rows=1000, max_rows=100, valid_share=0.29
    )
    splits = recipe.features(read_logs(spark, odd_dir), Workspace(spark, tmp_path))
    ids = sorted(pd.read_parquet(f"{odd_dir}/labelled_log.parquet").row_id)
    for split, expected in [("train", ids[1000:1071]), ("valid", ids[1071:1100])]:
        assert (
            sorted(row.id for row in splits.where(splits.split == split).collect())
            == expected
        )


def test_continued_boosting_improves_auc_and_preserves_imported_trees(
    spark, outcome, odd_dir
):
    result, workspace = outcome("continue_boosting")
    joined = check_and_join_reference(result, odd_dir, "click_margins")
    assert list(joined.base_score) == pytest.approx(list(joined.score_x))
    assert pairwise_auc(joined.score_y, joined.is_attributed) > pairwise_auc(
        joined.base_score, joined.is_attributed
    )
    imported = Trees.from_table(read_input(spark, odd_dir, "model_nodes"))
    extended = BoostedModel.load(workspace.child("model")).trees
    assert extended.first(len(imported)).nodes == imported.nodes
    assert set(joined.added_trees) == {len(extended) - len(imported)}


def test_fitted_trees_respect_settings(outcome):
    nodes, workspace = outcome("fit_boosted_trees")
    assert len(nodes) == len(BoostedModel.load(workspace.child("model")).trees.nodes)
    assert nodes.node_no.max() < 2**5
    assert nodes.query("tree_no == 1 and node_no == 1").feature.item() == "app_bin"


@pytest.mark.parametrize(
    ("name", "column", "sign"),
    [("metric_history", "auc", 1), ("custom_metric_stopping", "metric_value", -1)],
)
def test_early_stopping_ends_history_five_iterations_after_best(
    outcome, name, column, sign
):
    history = outcome(name)[0]
    metrics = history.pivot(index="iteration", columns="dataset", values=column)
    best_iteration = (sign * metrics.valid).idxmax()
    assert list(metrics.index) == list(range(1, best_iteration + 6))
    assert list(history.query("is_best").iteration) == [best_iteration, best_iteration]
    assert (metrics > 0).all(axis=None)


def test_importance_lists_every_predictor(outcome):
    importance = outcome("feature_importance")[0].set_index("feature")
    assert sorted(importance.index) == sorted(StagedRecipe.predictors.names)
    assert importance.n_splits["app"] > 0
    assert importance.n_splits.sum() < 198 * importance.best_iteration.max()


def test_tuning_selects_first_trial_with_highest_auc(outcome):
    trials = (
        outcome("tune_boosting")[0]
        .set_index(["max_depth", "column_percent"])
        .sort_index()
    )
    assert list(trials.index) == [(4, 70), (4, 89), (8, 70), (8, 89)]
    assert list(trials.query("is_best").index) == [trials.valid_auc.idxmax()]
    assert trials.valid_auc.max() > 0.8


def test_ablating_code_predictors_causes_largest_auc_drop(outcome):
    trials = outcome("predictor_ablation")[0].set_index("dropped")
    expected_counts = {
        "none": 11,
        "codes": 7,
        "hour": 10,
        "gaps": 9,
        "distinct_counts": 7,
    }
    assert trials.n_predictors.to_dict() == expected_counts
    assert list(trials.auc_change) == list(trials.valid_auc - trials.valid_auc["none"])
    assert trials.auc_change.idxmin() == "codes" and trials.auc_change["codes"] < -0.1


def test_backtest_has_no_same_day_label_leakage(spark, tmp_path):
    second_day = made_up.FIRST_DAY.replace(day=7)
    last_day = made_up.FIRST_DAY.replace(day=9)
    log = made_up.make_labelled_clicks(3000, null_share=0.02)
    log = [row for row in log if row["click_time"] and row["click_time"] >= second_day]
    relabelled = [
        {**row, "is_attributed": 1} if row["click_time"] >= last_day else row
        for row in log
    ]

    def run_backtest(name, rows):
        data_dir = made_up.append_input_file(tmp_path / name, "labelled_log", rows)
        scores = training.daily_model_backtest(spark, data_dir, n_trees=2)
        return scores.orderBy("row_id").toArrow().to_pandas()

    result = run_backtest("original", log)

    assert result.equals(run_backtest("relabelled", relabelled))
    first, *later = (
        rows for _, rows in result.merge(pd.DataFrame(log)).groupby("click_date")
    )
    assert set(first.n_train) == {0} and first.score.isna().all()
    assert set(later[0].n_train) == {first.is_attributed.count()}
    assert [pairwise_auc(rows.score, rows.is_attributed) > 0.8 for rows in later] == [
        True,
        True,
    ]
