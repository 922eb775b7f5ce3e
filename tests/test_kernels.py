"""Tests for the vectorised boosting kernels against naive reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from clickspark.models import kernels
from tests.helpers import pairwise_auc


def make_random_tree(rng, n_splits, leaf_values):
    splits, leaves = {}, [1]
    for _ in range(n_splits):
        node_no = leaves.pop(rng.integers(len(leaves)))
        splits[node_no] = rng.integers(5), np.sort(rng.choice(101, 4, replace=False))
        leaves += [2 * node_no, 2 * node_no + 1]
    return kernels.TreeRouter(
        splits, {node_no: rng.choice(leaf_values) for node_no in leaves}, 256
    )


def pack_blocks(bins, labels, margins):
    columns = {f"c{i}": column for i, column in enumerate(bins)}
    base_columns = dict(
        dataset=["train"] * len(labels), row_key=np.arange(len(labels)), label=labels
    )
    table = pa.table(base_columns | columns | {"margin": margins})
    return list(kernels.pack(table.to_batches(100), dict.fromkeys(columns), 100))


@pytest.mark.parametrize("n_tests", [0, 1, 8, 9, 16, 17, 200])
def test_lookup_table_routing_matches_tree_traversal(n_tests, monkeypatch):
    rng = np.random.default_rng(n_tests)
    tree = make_random_tree(rng, n_tests, rng.random(999))
    bins = rng.integers(0, 110, (5, 3000))
    expected = tree.outputs(bins)
    monkeypatch.setattr(tree, "_path", None)
    assert (tree.outputs(bins.astype(np.uint8)) == expected).all()


@pytest.mark.parametrize(("n_tests", "n_slots"), [(0, 1), (7, 4), (60, 30)])
def test_small_batches_pack_into_one_block_with_exact_histograms(n_tests, n_slots):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 100, (5, 2000))
    labels = rng.integers(0, 2, 2000)
    slot_router = make_random_tree(rng, n_tests, np.arange(-bool(n_tests), n_slots))
    expected = np.zeros((n_slots, 5, 100, 3))
    for row, slot in enumerate(slot_router.outputs(bins)):
        if slot >= 0:
            expected[slot, range(5), bins[:, row]] += 0.5 - labels[row], 0.25, 1

    (block,) = kernels.gradients(
        pack_blocks(bins, labels, np.zeros(2000)), [], [*range(5)], 1, 0, 1
    )
    (histogram,) = kernels.histograms([block], slot_router, (n_slots, 5, 100))

    actual = np.zeros_like(expected)
    actual.reshape(-1, 3)[histogram["cell"].to_numpy()] = np.transpose(
        histogram.columns[1:]
    )
    assert (actual == expected).all()


@pytest.mark.parametrize(("unit", "bytes_per_margin"), [(2.0**-8, 5), (0.001, 9)])
def test_margin_encoding_is_compact_and_preserves_auc_and_loss(unit, bytes_per_margin):
    rng = np.random.default_rng(0)
    margins = rng.integers(-500, 500, 3000) * unit
    labels = (rng.random(3000) < 0.2).astype(int)
    zero_tree = kernels.TreeRouter({}, {1: 0.0}, 256)
    band_bounds = {1: np.sort(margins[[0, 1, 1, 2]])}
    bins = np.zeros((1, 1000), np.uint8)
    blocks = [("train", bins, labels[n::3], margins[n::3]) for n in range(3)]
    runs = pa.Table.from_batches(
        run
        for block in blocks
        for run in kernels.margin_runs([block], [zero_tree], 1, band_bounds)
    )
    packed = b"".join(runs["margins"].to_pylist() + runs["counts"].to_pylist())
    assert len(packed) <= bytes_per_margin * len(margins)

    concordant_pairs = n_negative = loss = 0
    for band in np.unique(runs["band"]):
        band_runs = runs.filter(runs["band"].to_numpy() == band)
        (total,) = kernels.band_totals(band_runs, with_loss=True).to_pylist()
        concordant_pairs += total["wins"] + total["n_positive"] * n_negative
        n_negative = n_negative + total["n_negative"]
        loss = loss + total["loss"]
    assert concordant_pairs / n_negative / labels.sum() == pytest.approx(
        pairwise_auc(margins, labels), abs=1e-12
    )
    assert loss == pytest.approx(
        np.logaddexp(0, np.where(labels, -margins, margins)).sum()
    )


@pytest.mark.parametrize("sizes", [[], [0], [3, 9, 16], [12] * 19 + [17, 200]])
def test_ensemble_output_equals_sum_of_tree_outputs(sizes):
    rng = np.random.default_rng(0)
    trees = [
        make_random_tree(rng, n_splits, rng.integers(-999, 999, 99) / 64)
        for n_splits in sizes
    ]
    bins = rng.integers(0, 110, (5, 3000))
    expected = sum((tree.outputs(bins) for tree in trees), np.zeros(3000))
    assert (kernels.TreeRouter.summed(trees)(bins.astype(np.uint8)) == expected).all()


def test_auc_search_cost_does_not_grow_with_run_count(monkeypatch):
    rng = np.random.default_rng(0)
    original_searchsorted = np.searchsorted
    lookup_counts = []
    margins = rng.integers(0, 5000, 4000) / 8
    labels = rng.integers(0, 2, 4000)
    zero_tree = kernels.TreeRouter({}, {1: 0.0}, 256)
    bins = np.zeros((1, 100), np.uint8)
    blocks = [("train", bins, labels[n::40], margins[n::40]) for n in range(40)]
    runs = [
        run
        for block in blocks
        for run in kernels.margin_runs([block], [zero_tree], 1, {})
    ]

    def spy_searchsorted(sorted_values, search_keys):
        lookup_counts.append(len(search_keys))
        return original_searchsorted(sorted_values, search_keys)

    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    (total,) = kernels.band_totals(
        pa.Table.from_batches(runs), with_loss=False
    ).to_pylist()
    monkeypatch.undo()

    assert sum(lookup_counts) <= len(margins)
    auc = total["wins"] / total["n_positive"] / total["n_negative"]
    assert auc == pytest.approx(pairwise_auc(margins, labels), abs=1e-12)


@pytest.mark.parametrize("n_margins", [0, 1, 500])
def test_counts_margins_without_mutating_input(n_margins):
    margins = np.random.default_rng(0).integers(-40, 40, n_margins) / 8
    original = margins.copy()
    np.testing.assert_equal(
        kernels._counted(margins), np.unique(original, return_counts=True)
    )
    assert (margins == original).all()


def test_histogram_counts_are_exact_with_more_rows_than_cells():
    bins = np.random.default_rng(0).integers(0, 4, (3, 900))
    zeros = np.zeros(900)
    (block,) = kernels.gradients(
        pack_blocks(bins, zeros, zeros), [], [0, 1, 2], 1, 0, 1
    )
    (histogram,) = kernels.histograms(
        [block] * 2, kernels.TreeRouter({}, {1: 0}, 256), (1, 3, 4)
    )
    assert histogram["n_rows"].to_pylist() == [
        2 * n for column in bins for n in np.bincount(column)
    ]


@pytest.mark.parametrize(("depth", "n_steps"), [(5, 0), (6, 0), (7, 1), (8, 2)])
def test_deep_tree_is_traversed_only_beyond_depth_six(depth, n_steps):
    rng = np.random.default_rng(depth)
    first_leaf = 2**depth
    splits = {
        n: (rng.integers(5), (0, rng.integers(30, 70))) for n in range(1, first_leaf)
    }
    tree = kernels.TreeRouter(
        splits, {n: n for n in range(first_leaf, 2 * first_leaf)}, 256
    )
    bins = rng.integers(0, 100, (5, 20_000))
    assert (tree.outputs(bins.astype(np.uint8)) == tree.outputs(bins)).all()
    assert tree._upper[2] == n_steps


def test_batched_scoring_of_small_trees_matches_per_tree_sum_exactly(monkeypatch):
    rng = np.random.default_rng(0)
    split_points = [np.arange(50.0)] * 5
    trees = [make_random_tree(rng, n % 17, rng.random(99)) for n in range(40)]
    columns = [
        pa.array(rng.integers(-4, 99, 900) / 2, mask=rng.random(900) < 0.1)
        for _ in split_points
    ]
    classes = np.array(list(map(kernels.value_classes, columns, split_points)))
    expected = sum(tree.outputs(classes) for tree in trees)
    monkeypatch.setattr(kernels.TreeRouter, "outputs", None)
    assert (kernels.TreeMargins(split_points, trees)(columns) == expected).all()
