"""Tree split selection from histograms aggregated by Spark.

Gains and leaf values follow second-order boosting (Friedman, Hastie and Tibshirani, "Additive
logistic regression", 2000): for rows with gradient sum G and Hessian sum H, the optimal step is
-G / H, which reduces their loss in proportion to G^2 / H.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from clickspark.models.kernels import TreeRouter
from clickspark.models.settings import MAX_BINS, BoostingSettings
from clickspark.models.training_rows import GradientSample
from clickspark.models.trees import CATEGORY, LEAF, NUMBER, Node

_EPSILON = 1e-9


@dataclass(frozen=True)
class _Split:
    gain: float
    column: int
    goes_left: np.ndarray
    # Gradient sum, Hessian sum and row count for the left and right children.
    child_sums: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GrownTree:
    """A decision tree over binned features, with splits and leaves keyed by node ID."""

    splits: Mapping[int, _Split]
    leaves: Mapping[int, float]

    @classmethod
    def neutral(cls) -> GrownTree:
        """Return a single-leaf tree that adds zero to every margin."""
        return cls({}, {1: 0.0})

    def router(self, columns: Sequence[int] | None = None) -> TreeRouter:
        """Build the router that tasks apply to binned rows, optionally projected to `columns`."""
        conditions = {
            node_id: (
                split.column if columns is None else columns.index(split.column),
                np.flatnonzero(np.diff(split.goes_left, prepend=False, append=False)),
            )
            for node_id, split in self.splits.items()
        }
        return TreeRouter(conditions, self.leaves, MAX_BINS)

    def nodes(
        self, tree_no: int, edges: Mapping[str, Sequence[float] | None]
    ) -> list[Node]:
        """Return the nodes in storage format, converting numeric bins back to thresholds."""
        nodes = [
            Node(tree_no, n, LEAF, leaf_value=value) for n, value in self.leaves.items()
        ]
        for node_id, split in self.splits.items():
            name = list(edges)[split.column]
            left = split.goes_left
            if edges[name] is None:
                bins = tuple(np.flatnonzero(left).tolist())
                nodes.append(Node(tree_no, node_id, CATEGORY, name, left_values=bins))
            else:
                bounds = [-math.inf, *edges[name], math.inf]
                threshold = bounds[min(left[:-1].sum(), len(bounds) - 1)]
                nodes.append(
                    Node(tree_no, node_id, NUMBER, name, threshold, (), bool(left[-1]))
                )
        return nodes


def grow_tree(sample: GradientSample, settings: BoostingSettings) -> GrownTree:
    """Grow a tree leaf-wise, always splitting the leaf with the highest gain.

    Each Spark job builds histograms for all candidate leaves, so there is about one job per level.
    Only the smaller sibling is aggregated; the other is derived by subtracting it from the parent.
    """
    histograms = {1: sample.histograms(GrownTree({}, {1: 0}).router(), 1)[0]}
    candidates: dict[int, _Split | None] = {}
    while True:
        for node_id in histograms.keys() - candidates.keys():
            candidates[node_id] = _find_best_split(
                histograms[node_id], sample, settings
            )
        splits = _select_best_first_splits(candidates, settings.max_leaves - 1)
        leaves = [
            n
            for parent in splits
            for n in (2 * parent, 2 * parent + 1)
            if n not in splits
        ]
        smaller_children = [
            2 * parent + int(split.child_sums[1][2] < split.child_sums[0][2])
            for parent, split in splits.items()
            if 2 * parent not in histograms and parent.bit_length() < settings.max_depth
        ]
        if not smaller_children:
            break
        slots = dict.fromkeys(leaves, -1) | {
            n: slot for slot, n in enumerate(smaller_children)
        }
        router = GrownTree(splits, slots).router(list(sample.columns))
        child_histograms = sample.histograms(router, len(smaller_children))
        for node_id, histogram in zip(smaller_children, child_histograms, strict=True):
            histograms[node_id] = histogram
            histograms[node_id ^ 1] = histograms[node_id // 2] - histogram
    sums = {n: splits[n // 2].child_sums[n % 2] for n in leaves} or {
        1: histograms[1][0].sum(0)
    }
    return GrownTree(
        splits, {n: _leaf_value(total, settings) for n, total in sums.items()}
    )


def _select_best_first_splits(
    candidates: Mapping[int, _Split | None], max_splits: int
) -> dict[int, _Split]:
    splits: dict[int, _Split] = {}
    heap = [(0.0, 1)] if candidates[1] else []
    while heap and len(splits) < max_splits:
        _, node_id = heapq.heappop(heap)
        splits[node_id] = candidates[node_id]
        for child in (2 * node_id, 2 * node_id + 1):
            if candidates.get(child):
                heapq.heappush(heap, (-candidates[child].gain, child))
    return splits


def _find_best_split(
    histogram: np.ndarray, sample: GradientSample, settings: BoostingSettings
) -> _Split | None:
    """Return the highest-gain split, or None if no split exceeds `min_gain`.

    The search is vectorized across columns because executors are idle while it runs. Ties go to
    the first candidate.
    """
    total = histogram[0].sum(axis=0)
    is_categorical = np.array([*sample.columns.values()])
    orders, is_candidate = _bin_orders(histogram, is_categorical, settings)
    n_columns, n_bins, _ = histogram.shape
    flat_indices = orders + n_bins * np.arange(n_columns)[:, None, None]
    left_sums = histogram.reshape(-1, 3).take(flat_indices, axis=0).cumsum(axis=2)
    l2 = settings.l2 + settings.category_smoothing * is_categorical[:, None, None]
    gains = _worth(left_sums, settings, l2) + _worth(total - left_sums, settings, l2)
    gains -= _soft_threshold_gradient(total, settings) ** 2 / (
        total[1] + settings.l2 + _EPSILON
    )
    gains[~is_candidate] = -np.inf
    column_idx, order_idx, split_idx = best = np.unravel_index(
        gains.argmax(), gains.shape
    )
    if not gains[best] > settings.min_gain + _EPSILON:
        return None
    goes_left = np.zeros(n_bins, bool)
    sums = left_sums[best].copy()
    goes_left[orders[column_idx, order_idx, : split_idx + 1]] = True
    return _Split(
        gains[best], list(sample.columns)[column_idx], goes_left, (sums, total - sums)
    )


def _bin_orders(
    histogram: np.ndarray, is_categorical: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return two bin orderings per column and a mask of the prefixes to try as the left child.

    Numeric bins are in ascending order, with nulls last or first. Frequent categories are sorted
    by smoothed gradient-to-Hessian ratio, both ascending and descending.
    """
    indices = np.arange(histogram.shape[1])
    orders = np.empty((len(histogram), 2, len(indices)), int)
    orders[:], is_candidate = (indices, (indices - 1) % len(indices)), np.ones(
        orders.shape, bool
    )
    gradient, hessian, n_rows = histogram[is_categorical].transpose(2, 0, 1)
    is_frequent = n_rows >= settings.min_category_rows
    ratios = np.zeros_like(gradient)
    np.divide(
        gradient, hessian + settings.category_smoothing, out=ratios, where=is_frequent
    )
    ranked = np.lexsort((ratios, ~is_frequent))
    n_frequent = is_frequent.sum(axis=1, keepdims=True)
    orders[is_categorical, 0] = ranked
    orders[is_categorical, 1] = np.take_along_axis(
        ranked, n_frequent - 1 - indices, axis=1
    )
    is_candidate[is_categorical] = (indices < n_frequent)[:, None]
    return orders, is_candidate


def _worth(sums: np.ndarray, settings: BoostingSettings, l2: np.ndarray) -> np.ndarray:
    """Return each candidate leaf's gain, or -inf if its row count or Hessian sum is too small."""
    hessian, n_rows = sums[..., 1], sums[..., 2]
    is_valid = (n_rows >= settings.min_leaf_rows) & (
        hessian >= settings.min_leaf_curvature
    )
    gain = _soft_threshold_gradient(sums, settings) ** 2 / (hessian + l2 + _EPSILON)
    return np.where(is_valid, gain, -np.inf)


def _soft_threshold_gradient(
    sums: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    gradient = sums[..., 0]
    return np.sign(gradient) * np.maximum(np.abs(gradient) - settings.l1, 0)


def _leaf_value(sums: np.ndarray, settings: BoostingSettings) -> float:
    step = -_soft_threshold_gradient(sums, settings) / (
        sums[1] + settings.l2 + _EPSILON
    )
    value = settings.learning_rate * np.clip(
        step, -settings.max_step, settings.max_step
    )
    # Multiples of 2**-20 sum exactly, so a row gets the same margin in training and scoring.
    return float(np.rint(value * 2**20) / 2**20)
