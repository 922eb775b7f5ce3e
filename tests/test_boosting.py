"""Test boosted tree training, scoring and validation, including against a brute-force reference."""

from __future__ import annotations

import datetime as dt
import gc
import pickle
import random
from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler

from clickspark.models import evaluation, growing, kernels, training_rows
from clickspark.models.boosting import BoostedModel, fit_boosted_trees
from clickspark.models.metrics import AUC, WEIGHTED_LOG_LOSS, Metric, weighted_log_loss
from clickspark.models.settings import BoostingSettings, Predictors
from clickspark.models.trees import LEAF, NUMBER, ModelError, Node, Trees
from clickspark.sources.literals import literal_table
from clickspark.sources.scratch import materialize
from clickspark.sources.tables import Workspace
from tests.helpers import pairwise_auc, plan_operators, collect_rows

PREDICTORS = Predictors(("code",), ("x", "y"))
SETTINGS = BoostingSettings(
    learning_rate=0.5,
    max_leaves=5,
    max_depth=3,
    min_leaf_rows=30,
    column_share=1.0,
    positive_weight=3.0,
    max_iterations=2,
    patience=None,
)


@pytest.fixture(scope="module")
def sample():
    """Generate rows whose label depends on the parity of code, on x, and on y being low or null."""
    rng, n = np.random.default_rng(0), 2000
    pdf = pd.DataFrame({name: rng.integers(0, 12, n) for name in PREDICTORS.names})
    pdf["y"] = pdf.y.where(rng.random(n) > 0.2)
    log_odds = -3 + 2 * (pdf.code % 2) + 0.2 * pdf.x + 1.5 * ~(pdf.y > 3)
    pdf["is_attributed"] = (rng.random(n) < 1 / (1 + np.exp(-log_odds))).astype("int32")
    return pdf.assign(
        id=range(n), split=np.where(np.arange(n) < 1500, "train", "valid")
    )


@pytest.fixture(scope="module")
def splits(spark, sample):
    return materialize(spark.createDataFrame(sample).replace(float("nan"), None))


def collect_scores(model, splits):
    return np.array(collect_rows(model.score(splits), "score", order=["id"])).ravel()


def compute_reference_margins(sample, settings):
    """Compute margins by trying every split threshold and null direction on the unbinned rows."""
    margin = np.zeros(len(sample))
    is_train = (sample.split == "train").to_numpy()
    label = sample.is_attributed.to_numpy()
    split_masks = [
        ((sample[column] <= threshold) | sample[column].isna() & null_left).to_numpy()
        for column in ("x", "y")
        for threshold in range(-1, 12)
        for null_left in (False, True)
    ]

    def compute_leaf_value_and_score(mask):
        mask = mask & is_train
        gradient = gradients[mask].sum()
        hessian = hessians[mask].sum()
        if mask.sum() < settings.min_leaf_rows or hessian < settings.min_leaf_curvature:
            return 0, -np.inf
        gradient = np.sign(gradient) * max(abs(gradient) - settings.l1, 0)
        return -gradient / (hessian + settings.l2), gradient**2 / (
            hessian + settings.l2
        )

    def compute_gain(candidate):
        mask = leaves[candidate[0]]
        goes_left = candidate[1]
        left, right, parent = (
            compute_leaf_value_and_score(m)[1]
            for m in (mask & goes_left, mask & ~goes_left, mask)
        )
        return left + right - parent

    for _ in range(settings.max_iterations):
        prob = 1 / (1 + np.exp(-margin))
        weight = np.where(label, settings.positive_weight, 1)
        gradients, hessians = weight * (prob - label), weight * prob * (1 - prob)
        leaves = [np.ones(len(sample), bool)]
        while len(leaves) < settings.max_leaves:
            leaf_index, goes_left = max(
                ((i, m) for i in range(len(leaves)) for m in split_masks),
                key=compute_gain,
            )
            if compute_gain((leaf_index, goes_left)) <= 0:
                break
            mask = leaves.pop(leaf_index)
            leaves += [mask & goes_left, mask & ~goes_left]
        for mask in leaves:
            margin[mask] += (
                settings.learning_rate * compute_leaf_value_and_score(mask)[0]
            )
    return margin


@pytest.mark.parametrize(
    "changes", [{}, {"l1": 4.0, "l2": 20.0, "min_leaf_curvature": 60.0}]
)
def test_trees_match_brute_force_reference(splits, sample, changes):
    settings = replace(SETTINGS, max_depth=30, **changes)
    fit = fit_boosted_trees(splits, Predictors(numeric=("x", "y")), settings, record=[])
    expected = 1 / (1 + np.exp(-compute_reference_margins(sample, settings)))
    np.testing.assert_allclose(collect_scores(fit.model, splits), expected, atol=1e-5)


def test_saved_model_matches_history_and_early_stopping(
    spark, splits, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(training_rows, "_MAX_REPLAYED_TREES", 2)
    settings = replace(
        SETTINGS, learning_rate=1.0, row_share=0.7, max_iterations=50, patience=2
    )
    fit = fit_boosted_trees(splits, PREDICTORS, settings)
    fit.save(Workspace(spark, tmp_path))
    model = BoostedModel.load(Workspace(spark, tmp_path))
    valid_auc = fit.history["valid"]

    assert list(valid_auc) == list(range(1, fit.best_iteration + 3))
    assert fit.best_iteration == max(valid_auc, key=valid_auc.get) == len(model.trees)
    assert fit.best_value > 0.78
    for dataset, rows in sample.assign(score=collect_scores(model, splits)).groupby(
        "split"
    ):
        expected = pairwise_auc(rows.score, rows.is_attributed)
        assert fit.history[dataset][fit.best_iteration] == pytest.approx(
            expected, abs=1e-12
        )
    importance = dict(collect_rows(model.importance()))
    assert sum(importance.values()) == len(model.trees.splits) and all(
        importance.values()
    )


def test_many_bands_give_same_history_with_one_large_shuffle(splits, monkeypatch):
    expected = fit_boosted_trees(splits, PREDICTORS, SETTINGS).history
    plans = []

    def evaluate_and_record_plan(margins):
        plans.append(plan_operators(result := margins.auc_and_loss()))
        return result

    monkeypatch.setattr(evaluation, "BAND_ROWS", 150)
    fit = fit_boosted_trees(
        splits, PREDICTORS, SETTINGS, replace(AUC, evaluate=evaluate_and_record_plan)
    )

    assert fit.history == expected
    operators = [line.split()[0] for line in plans[0]]
    assert operators[operators.index("FlatMapGroupsInArrow") :].count("Exchange") == 1


def test_large_model_serializes_compactly_and_matches_tree_traversal(spark):
    rng, nodes = random.Random(0), {}
    for key in (
        (tree_no, node_no) for tree_no in range(1, 101) for node_no in range(1, 128)
    ):
        split = Node(*key, NUMBER, "ip", rng.randrange(2**32), (), rng.random() < 0.5)
        nodes[key] = (
            split if key[1] < 64 else Node(*key, LEAF, leaf_value=rng.randrange(99))
        )
    trees = Trees(nodes.values())
    ips = [
        None,
        0,
        *(node.threshold + offset for node in trees.splits[::63] for offset in (0, 1)),
    ]

    def traverse(ip, tree_no, node_no=1):
        node = nodes[tree_no, node_no]
        if node.kind == LEAF:
            return node.leaf_value
        goes_left = node.null_left if ip is None else ip <= node.threshold
        return traverse(ip, tree_no, 2 * node_no + (not goes_left))

    margins = literal_table(spark, zip(ips), "ip long").select("ip", trees.margin())
    assert dict(margins.collect()) == {
        ip: sum(traverse(ip, n) for n in range(1, 101)) for ip in ips
    }
    assert len(pickle.dumps((trees.routers(), trees.marks()))) < 2**20


@pytest.mark.parametrize(("n_marks", "class_bytes"), [(127, 1), (128, 8)])
def test_scoring_uses_single_byte_bins_when_they_fit(spark, n_marks, class_bytes):
    stumps = [Node(n, 1, NUMBER, "x", float(n)) for n in range(1, n_marks + 1)]
    leaves = [
        Node(s.tree_no, 2 + side, LEAF, leaf_value=side)
        for s in stumps
        for side in (0, 1)
    ]
    trees = Trees(stumps + leaves)
    item_size = trees.per_batch(
        lambda batch: np.full(batch.shape[1], batch.itemsize), "long"
    )
    df = literal_table(spark, zip([None, 1, 64, 127, 999]), "x long")

    actual = {
        x: rest for x, *rest in df.select("x", trees.margin(), item_size).collect()
    }

    margins = {None: n_marks, 1: 0, 64: 63, 127: 126, 999: n_marks}
    assert actual == {x: [margin, class_bytes] for x, margin in margins.items()}


def test_records_custom_metric(splits, sample):
    metric = Metric.from_aggregate("loss", weighted_log_loss, higher_is_better=False)
    fit = fit_boosted_trees(splits, PREDICTORS, SETTINGS, metric)

    valid = sample.assign(score=collect_scores(fit.model, splits)).query(
        "split == 'valid'"
    )
    losses = -np.log(np.where(valid.is_attributed, valid.score, 1 - valid.score))
    expected = np.average(losses, weights=np.where(valid.is_attributed, 99, 1))
    assert fit.best_value == pytest.approx(expected, rel=1e-12)


def test_validation_auc_is_comparable_to_mllib(splits):
    settings = replace(SETTINGS, max_leaves=8, max_iterations=5)
    fit = fit_boosted_trees(splits, PREDICTORS, settings, record=["valid"])

    categorical = {"ml_attr": {"type": "nominal", "num_vals": 12}}
    assembler = VectorAssembler(inputCols=list(PREDICTORS.names), outputCol="features")
    df = assembler.transform(splits.fillna(-1).withMetadata("code", categorical))
    mllib = GBTClassifier(labelCol="is_attributed", maxDepth=3, maxIter=5, stepSize=0.5)
    scored = mllib.fit(df.where("split = 'train'")).transform(
        df.where("split = 'valid'")
    )
    mllib_auc = BinaryClassificationEvaluator(
        labelCol="is_attributed", numBins=0
    ).evaluate(scored)

    assert fit.best_value > mllib_auc - 0.01


def test_model_is_independent_of_partitioning(splits, monkeypatch):
    settings = replace(SETTINGS, row_share=0.5, column_share=0.7)

    def fit_nodes(df, **overrides):
        fit = fit_boosted_trees(
            df, PREDICTORS, replace(settings, **overrides), record=[]
        )
        return fit.model.trees.nodes

    expected = fit_nodes(splits)
    assert fit_nodes(splits, seed=1) != expected
    monkeypatch.setattr(training_rows, "_MAX_UNSHUFFLED_PARTITIONS", 0)
    assert fit_nodes(materialize(splits.repartition(7, "x"))) == expected


@pytest.mark.parametrize(("task_clicks", "n_tasks"), [(1000, 2), (600, 4)])
def test_blocks_use_full_task_waves_and_small_arrow_batches(
    spark, splits, monkeypatch, task_clicks, n_tasks
):
    histograms = training_rows.GradientSample.histograms
    batch_bytes_key = "arrow.maxBytesPerBatch"
    df = materialize(splits.repartition(9))
    original_conf = spark.conf.getAll
    layouts = set()

    def record_layout(sample, *args):
        limit = sample.blocks.sparkSession.conf.get(
            f"spark.sql.execution.{batch_bytes_key}"
        )
        layouts.add((sample.n_partitions, limit))
        return histograms(sample, *args)

    task_per_file_conf = {"spark.sql.files.maxPartitionBytes": "1m"}
    monkeypatch.setattr(training_rows, "_CLICK_SETTINGS", task_per_file_conf)
    monkeypatch.setattr(training_rows, "_MIN_TASK_CLICKS", 1)
    monkeypatch.setattr(training_rows, "_MAX_TASK_CLICKS", task_clicks)
    monkeypatch.setattr(training_rows.GradientSample, "histograms", record_layout)
    fit_boosted_trees(df, PREDICTORS, replace(SETTINGS, max_iterations=1), record=[])

    assert layouts == {(n_tasks, "512k")}
    assert spark.conf.getAll == original_conf


def test_cache_eviction_does_not_change_model(splits, monkeypatch):
    settings = replace(SETTINGS, row_share=0.5)
    histograms = training_rows.GradientSample.histograms
    expected = fit_boosted_trees(
        splits, PREDICTORS, settings, record=[]
    ).model.trees.nodes

    def compute_uncached_histograms(sample, *args):
        sample.blocks.unpersist(blocking=True)
        return histograms(sample, *args)

    monkeypatch.setattr(
        training_rows.GradientSample, "histograms", compute_uncached_histograms
    )
    assert (
        fit_boosted_trees(splits, PREDICTORS, settings, record=[]).model.trees.nodes
        == expected
    )


def test_warm_start_matches_single_fit(splits):
    numeric = Predictors(numeric=("x", "y"))
    expected = fit_boosted_trees(splits, numeric, SETTINGS, record=[]).model.trees
    one_iteration = replace(SETTINGS, max_iterations=1)
    resumed = fit_boosted_trees(
        splits, numeric, one_iteration, record=[], base=expected.first(1)
    )
    assert resumed.model.trees.nodes == expected.nodes


@pytest.mark.parametrize(
    "kept", ["false", "is_attributed = 0", "split = 'valid'", "id < 3"]
)
def test_degenerate_training_data_gives_constant_scores(splits, kept):
    settings = replace(SETTINGS, max_iterations=9, patience=1)
    fit = fit_boosted_trees(splits.where(kept), PREDICTORS, settings)
    assert (fit.best_iteration, list(fit.history["train"])) == (1, [1, 2])
    assert len(set(collect_scores(fit.model, splits))) == 1


@pytest.mark.parametrize(
    ("values", "patience", "best"),
    [
        ([0.7, 0.8, 0.8, 0.79, 0.9], 2, 2),
        ([0.7, 0.8, 0.8, 0.79, 0.9], 3, 5),
        ([None, None, None], 2, 1),
    ],
)
def test_early_stopping_does_not_count_ties_as_improvement(values, patience, best):
    assert AUC.best_iteration(dict(enumerate(values, 1)), patience) == best
    losses = {iteration: value and -value for iteration, value in enumerate(values, 1)}
    assert replace(AUC, higher_is_better=False).best_iteration(losses, patience) == best


@pytest.mark.parametrize(
    ("nodes", "fault"),
    [
        ([(1, 1, NUMBER), (1, 2, LEAF)], "lacks a child"),
        ([(1, 2, LEAF), (1, 3, LEAF)], "cannot be reached"),
        ([(1, 1, LEAF), (3, 1, LEAF)], "without gaps"),
        ([(1, 1, LEAF), (1, 1, LEAF)], "occurs twice"),
        ([(1, 1, "stump")], "unknown kind"),
    ],
)
def test_rejects_malformed_models(nodes, fault):
    with pytest.raises(ModelError, match=fault):
        Trees(Node(*node) for node in nodes)


def test_rejects_out_of_range_settings():
    with pytest.raises(ValueError, match="max_bins=300, row_share=0"):
        BoostingSettings(max_bins=300, row_share=0)


def test_scoring_avoids_tree_traversal_when_bins_exceed_one_byte(spark, monkeypatch):
    stumps = [
        Node(n, 1, NUMBER, "x", float(n), null_left=n <= 50) for n in range(1, 301)
    ]
    leaves = [
        Node(s.tree_no, 2 + side, LEAF, leaf_value=side)
        for s in stumps
        for side in (0, 1)
    ]
    trees = Trees(stumps + leaves)
    df = literal_table(spark, zip([None, 1, 200, 999]), "x long")
    routers = trees.routers()
    for router in routers:
        monkeypatch.setattr(router, "_path", None)
    monkeypatch.setattr(trees, "routers", lambda: routers)

    margins = df.select("x", trees.margin())

    assert dict(margins.collect()) == {None: 250, 1: 0, 200: 199, 999: 300}


def test_mean_metric_matches_aggregate_without_per_margin_counts(splits, monkeypatch):
    aggregate = Metric.from_aggregate("loss", weighted_log_loss, higher_is_better=False)
    expected = fit_boosted_trees(splits, PREDICTORS, SETTINGS, aggregate).history

    monkeypatch.setattr(evaluation.Margins, "counts", None)
    history = fit_boosted_trees(splits, PREDICTORS, SETTINGS, WEIGHTED_LOG_LOSS).history

    assert history == {
        name: pytest.approx(values, rel=1e-12) for name, values in expected.items()
    }


def test_workers_freeze_gc_before_computing_histograms(splits, monkeypatch):
    histograms = kernels.histograms

    def require_frozen_gc(*args, **kwargs):
        if not gc.get_freeze_count():
            raise RuntimeError("Nothing is exempt from garbage collection")
        return histograms(*args, **kwargs)

    monkeypatch.setattr(kernels, "histograms", require_frozen_gc)
    assert (
        len(fit_boosted_trees(splits, PREDICTORS, SETTINGS, record=[]).model.trees) == 2
    )


def test_split_search_is_vectorized_and_sends_rare_categories_right():
    uninformative = [(0, 10, 50)] * 3 + [(0, 10, 5)]
    informative = [(20, 10, 50), (-30, 10, 50), (20, 10, 50), (-10, 10, 5)]
    histogram = np.array(
        [uninformative, uninformative, informative, informative], float
    )
    sample = training_rows.GradientSample(
        None, {0: False, 2: True, 5: True, 7: True}, 4, 1
    )

    with mock.patch.object(growing, "_worth", wraps=growing._worth) as score_spy:
        split = growing._find_best_split(histogram, sample, SETTINGS)

    assert (split.column, split.goes_left.tolist()) == (5, [True, False, True, False])
    assert split.gain == pytest.approx(2 * 40**2 / 30) and score_spy.call_count == 2


def test_rejects_aggregated_clicks_when_individual_rows_are_required(splits):
    with pytest.raises(ValueError, match="a row for each click"):
        fit_boosted_trees(splits, PREDICTORS, SETTINGS, record=[], copies="id")
