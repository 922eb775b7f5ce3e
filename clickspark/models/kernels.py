"""Vectorized NumPy kernels that tasks run on Arrow batches for scoring and training.

This module depends only on NumPy and Arrow. It is pickled by value, so the library does not have
to be installed on the workers.
"""

from __future__ import annotations

import gc
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]
# A chunk of clicks: (dataset name, feature classes, labels, current margins).
ClickArrays = tuple[str, np.ndarray, np.ndarray, np.ndarray]
# Maps (margins, labels) to per-click (values, weights).
MetricTermsFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Gradients are quantized to multiples of this, so their sums do not depend on partitioning.
_GRADIENT_UNIT = 2.0**-24
# Maximum number of entries for expanding a tree's splits into a per-batch lookup table.
_MAX_TABLE_ENTRIES = 1 << 18
# Target number of clicks per sorted run of margins.
_RUN_ROWS = 1 << 19
# Target clicks per block: large enough to amortize call overhead, small enough for the CPU cache.
_BLOCK_ROWS = 1 << 15
# Trees with up to this many splits precompute their output for every combination of outcomes.
_MAX_LISTED_TESTS = 16
# Number of such trees whose split outcomes are fetched in a single lookup.
_JOINT_TREES = 16
# Larger trees evaluate this many top splits at once, with one bit per frontier node below them.
_UPPER_TESTS = 63
# Maximum number of classes for precomputing outcomes when classes do not fit in one byte.
_MAX_LISTED_CLASSES = 1 << 12


class TreeRouter:
    """Routes a batch of rows through one decision tree, level by level.

    Rows are encoded as `classes`: one integer below `n_classes` per feature and row, such as a bin.
    `splits` maps a node number to its feature index and the sorted start and end bounds of the
    class ranges that go left. This keeps a node's size independent of the rest of the model.

    Nodes are addressed by their index in `numbers`. A leaf is its own `left` child.
    """

    def __init__(
        self,
        splits: Mapping[int, tuple[int, Sequence[int]]],
        leaves: Mapping[int, float],
        n_classes: int,
    ) -> None:
        self.numbers = sorted([*splits, *leaves])
        node_index = {number: index for index, number in enumerate(self.numbers)}
        rules = [splits.get(number, (0, (0, n_classes))) for number in self.numbers]
        self.feature = np.array([feature for feature, _ in rules])
        self.left = np.array(
            [node_index[2 * n if n in splits else n] for n in self.numbers]
        )
        self.value = np.array([leaves.get(number, 0) for number in self.numbers])
        self._n_classes = n_classes
        self._is_listed = len(splits) <= _MAX_LISTED_TESTS
        self._range_ends = np.concatenate(
            [
                index * n_classes + np.array(bounds, int)
                for index, (_, bounds) in enumerate(rules)
            ]
        )

    def leaves(self, classes: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        *_, leaves = self._path(classes)
        return leaves

    def outputs(self, classes: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if classes.dtype == np.uint8 and not self._is_listed:
            return self._walk_bins(classes)
        if classes.dtype not in (np.uint8, np.uint16) or not self._is_listed:
            return self.value.take(self.leaves(classes))
        bitmasks, values = self._listed
        outcomes = np.zeros((2, classes.shape[1]), np.uint8)
        for (byte, feature), table in bitmasks.items():
            outcomes[byte] |= _lookup_bytes(table, classes[feature])
        return _take_unchecked(values, outcomes[1].astype(np.uint16) << 8 | outcomes[0])

    @staticmethod
    def summed(trees: Sequence[TreeRouter]) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function from bins to summed outputs. Small trees share one pass per feature."""
        large_trees = [tree for tree in trees if not tree._is_listed]
        lookups = [tree._listed for tree in trees if tree._is_listed]
        groups = []
        for start in range(0, len(lookups), _JOINT_TREES):
            bitmasks, values = zip(*lookups[start : start + _JOINT_TREES])
            # NumPy copies rows fastest if their size is a power of two.
            width = 1 << (len(values) - 1).bit_length()
            tables = defaultdict(partial(np.zeros, (256, width), np.uint16))
            for tree_index, tree_masks in enumerate(bitmasks):
                for (byte, feature), table in tree_masks.items():
                    tables[feature][:, tree_index] |= (
                        table.astype(np.uint16) << 8 * byte
                    )
            groups.append((width, tables, values))

        def sum_outputs(bins: np.ndarray) -> np.ndarray:
            margin = sum(
                (tree.outputs(bins) for tree in large_trees), np.zeros(bins.shape[1])
            )
            for width, tables, values in groups:
                outcomes = np.zeros((bins.shape[1], width), np.uint16)
                for feature, table in tables.items():
                    outcomes |= _take_unchecked(table, bins[feature], axis=0)
                for output_table, outcome in zip(values, outcomes.T):
                    margin += _take_unchecked(output_table, outcome)
            return margin

        return sum_outputs

    def visits(self, classes: np.ndarray) -> np.ndarray:
        """Count the splits on each feature along each row's decision path."""
        counts = np.zeros(classes.shape, np.int64)
        rows = np.arange(classes.shape[1])
        for nodes in self._path(classes):
            counts[self.feature.take(nodes), rows] += self.left.take(nodes) != nodes
        return counts

    def sides(self) -> Callable[[np.ndarray | int, np.ndarray], np.ndarray]:
        """Build a function that maps nodes and classes to a branch: 0 for left, 1 for right."""
        bounds, width = self._range_ends, self._n_classes
        if len(self.numbers) * width > _MAX_TABLE_ENTRIES:
            return (
                lambda nodes, codes: ~np.searchsorted(
                    bounds, nodes * width + codes, "right"
                )
                & 1
            )
        lengths = np.diff(bounds, prepend=0, append=len(self.numbers) * width)
        table = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        return lambda nodes, codes: table.take(nodes * width + codes)

    @cached_property
    def _bin_sides(self) -> np.ndarray:
        """Lookup table of `sides` by node and class, padded to at least 256 classes."""
        bins = np.arange(max(256, self._n_classes)).clip(max=self._n_classes - 1)
        return self.sides()(np.arange(len(self.numbers))[:, None], bins).astype(
            np.uint8
        )

    @cached_property
    def _listed(self) -> tuple[dict[tuple[int, int], np.ndarray], np.ndarray]:
        """Lookup tables from bin to bitmask (one bit per split) and from bitmask to output."""
        is_split = self.left != np.arange(len(self.left))
        bitmasks, nodes = defaultdict(int), np.zeros(1, int)
        for bit, split in enumerate(np.flatnonzero(is_split)):
            bitmasks[bit // 8, self.feature[split]] |= self._bin_sides[split] << bit % 8
            nodes = np.hstack(
                [
                    np.where(nodes == split, self.left[split] + side, nodes)
                    for side in (0, 1)
                ]
            )
        return dict(bitmasks), self.value.take(nodes)

    @cached_property
    def _upper(self) -> tuple[dict[int, np.ndarray], np.ndarray, int]:
        """Per-bin bitmasks of the unreachable frontier nodes directly below the top splits.

        Also returns the frontier nodes and the maximum number of steps from one of them to a leaf.
        """
        queue, splits = [0], []
        for node in queue:
            if self.left[node] != node and len(splits) < _UPPER_TESTS:
                splits.append(node)
                queue += [self.left[node], self.left[node] + 1]
        frontier = np.setdiff1d(queue, splits)
        unreachable = defaultdict(int)
        subtree_masks = np.zeros(
            len(self.left), np.min_scalar_type(1 << len(frontier) - 1)
        )
        subtree_masks[frontier] = 1 << np.arange(len(frontier), dtype=np.uint64)
        for node in reversed(splits):
            left, right = subtree_masks[self.left[node] : self.left[node] + 2]
            subtree_masks[node] = left | right
            unreachable[self.feature[node]] |= np.where(
                self._bin_sides[node], left, right
            )
        deepest = self.numbers[-1]
        shallowest = min(
            (self.numbers[node] for node in frontier if self.left[node] != node),
            default=deepest,
        )
        return (
            dict(unreachable),
            frontier,
            deepest.bit_length() - shallowest.bit_length(),
        )

    def _walk_bins(self, bins: np.ndarray) -> np.ndarray:
        tables, frontier, n_steps = self._upper
        unreachable = np.zeros(
            bins.shape[1], np.min_scalar_type(1 << len(frontier) - 1)
        )
        for feature, table in tables.items():
            unreachable |= _take_unchecked(table, bins[feature])
        nodes = _take_unchecked(
            frontier, np.bitwise_count(unreachable & ~(unreachable + 1))
        )
        rows = np.arange(len(nodes))
        feature_offsets = self.feature * len(nodes)
        for _ in range(n_steps):
            bin_offsets = _take_unchecked(feature_offsets, nodes)
            bin_offsets += rows
            cell = nodes << 8
            cell += _take_unchecked(bins.ravel(), bin_offsets)
            nodes = _take_unchecked(self.left, nodes)
            nodes += _take_unchecked(self._bin_sides.ravel(), cell)
        return _take_unchecked(self.value, nodes)

    def _path(self, classes: np.ndarray) -> Iterator[np.ndarray]:
        rows = np.arange(classes.shape[1])
        get_side = self.sides()
        nodes = np.zeros_like(rows)
        feature_offsets = self.feature * len(rows)
        yield nodes
        for _ in range(self.numbers[-1].bit_length() - 1):
            nodes = self.left.take(nodes) + get_side(
                nodes, classes.take(feature_offsets.take(nodes) + rows)
            )
            yield nodes


def value_classes(values: pa.Array, marks: np.ndarray) -> np.ndarray:
    """Encode raw values: 2i just below `marks[i]`, 2i + 1 if equal, and the last class for null."""
    numbers = values.to_numpy(zero_copy_only=False)
    indices = np.searchsorted(marks, numbers)
    encoded = 2 * indices + (np.append(marks, np.nan).take(indices) == numbers)
    return np.where(np.isnan(numbers), 2 * len(marks) + 1, encoded)


def batch_classes(batch: pa.RecordBatch, marks: Mapping[str, np.ndarray]) -> np.ndarray:
    """Encode each column in `marks` with `value_classes`."""
    classes = [value_classes(batch[column], marks[column]) for column in marks]
    return np.array(classes, int).reshape(len(marks), batch.num_rows)


class TreeMargins:
    """Sums tree outputs for raw columns, using lookup tables when there are few classes."""

    def __init__(
        self, marks: Sequence[np.ndarray], trees: Sequence[TreeRouter]
    ) -> None:
        self._marks, self._trees = marks, trees

    def __call__(self, columns: Sequence[pa.Array]) -> np.ndarray:
        n_classes = 2 * max(map(len, self._marks)) + 2
        class_dtype = (
            np.min_scalar_type(n_classes - 1)
            if n_classes <= _MAX_LISTED_CLASSES
            else int
        )
        classes = np.array(list(map(value_classes, columns, self._marks)), class_dtype)
        # Large trees would be summed out of order, which could change floating-point rounding.
        if classes.dtype == np.uint8 and all(tree._is_listed for tree in self._trees):
            return self._summed(classes)
        return sum(tree.outputs(classes) for tree in self._trees)

    @cached_property
    def _summed(self) -> Callable[[np.ndarray], np.ndarray]:
        return TreeRouter.summed(self._trees)


def pack(
    batches: Batches, edges: Mapping[str, Sequence[float] | None], n_bins: int
) -> Batches:
    """Pack rows into blocks, binning the columns that have edges. Nulls go in the last bin.

    An optional `_copies` column acts as a frequency weight in `gradients` and `histograms`.
    """

    def bin_column(rows: pa.RecordBatch, column: str) -> np.ndarray:
        values = rows[column].to_numpy(zero_copy_only=False)
        if edges[column] is None:
            return values
        return np.where(
            np.isnan(values), n_bins - 1, np.searchsorted(edges[column], values)
        )

    parts = (
        (
            dataset,
            np.array([bin_column(rows, column) for column in edges], np.uint8),
            rows["row_key"].to_numpy().astype(np.uint32),
            rows["label"].to_numpy().astype(np.int8),
            rows["margin"].to_numpy(),
            *([rows["_copies"].to_numpy()] if _has_copies(rows) else []),
        )
        for batch in batches
        for dataset, rows in _split_by_dataset(batch)
    )
    for dataset, bins, row_key, label, margin, *copies in _rebatch(parts, _BLOCK_ROWS):
        block = _build_block(bins=bins, row_key=row_key, label=label, margin=margin)
        block = block.append_column("dataset", pa.array([dataset]))
        yield (
            block.append_column("_copies", _to_binary_array(*copies))
            if copies
            else block
        )


def project(blocks: Batches, columns: list[int]) -> Batches:
    """Select the given feature columns from each block's bins."""
    for block in _iter_blocks(blocks):
        field_index = block.schema.get_field_index("bins")
        yield block.set_column(
            field_index, "bins", _to_binary_array(_read_bins(block)[columns])
        )


def advance(blocks: Batches, trees: Sequence[TreeRouter]) -> Batches:
    """Add the trees' outputs to each block's margins."""
    predict = TreeRouter.summed(trees)
    for block in _iter_blocks(blocks):
        field_index = block.schema.get_field_index("margin")
        yield block.set_column(
            field_index,
            "margin",
            _to_binary_array(_read_margin(block) + predict(_read_bins(block))),
        )


def clicks_of_blocks(
    blocks: Batches, trees: Sequence[TreeRouter]
) -> Iterator[ClickArrays]:
    """Unpack stored blocks into click arrays, adding the trees' outputs to the margins."""
    predict = TreeRouter.summed(trees)
    for block in _iter_blocks(blocks):
        bins = _read_bins(block)
        label = _read_array(block, "label", np.int8)
        yield block["dataset"][0].as_py(), bins, label, _read_margin(block) + predict(
            bins
        )


def clicks_of_rows(
    batches: Batches, marks: Mapping[str, np.ndarray]
) -> Iterator[ClickArrays]:
    """Convert rows with `dataset`, `label` and raw features into click arrays with zero margins."""
    for batch in batches:
        for dataset, rows in _split_by_dataset(batch):
            yield dataset, batch_classes(rows, marks), rows[
                "label"
            ].to_numpy(), np.zeros(len(rows))


def margin_counts(
    parts: Iterable[ClickArrays], trees: Sequence[TreeRouter], first: int
) -> Batches:
    """Yield label counts by margin as list columns after each tree, from iteration `first`."""
    for dataset, classes, label, margin in _rebatch(parts):
        for iteration, tree in enumerate(trees, first):
            margin = margin + tree.outputs(classes)
            distinct, n_rows = _counted(margin)
            indices = np.searchsorted(distinct, np.sort(margin[label == 1]))
            n_positive = np.bincount(indices, minlength=len(distinct))
            arrays = dict(
                margin=distinct, n_positive=n_positive, n_negative=n_rows - n_positive
            )
            yield pa.record_batch(
                {"dataset": [dataset], "iteration": [iteration]}
                | {
                    name: pa.ListArray.from_arrays([0, len(n_rows)], arrays[name])
                    for name in arrays
                }
            )


def term_sums(
    parts: Iterable[ClickArrays],
    trees: Sequence[TreeRouter],
    first: int,
    terms: MetricTermsFn,
) -> Batches:
    """Sum the weighted metric values and the weights after each tree, from iteration `first`."""
    sums = defaultdict(partial(np.zeros, (2, len(trees))))
    for dataset, classes, label, margin in parts:
        for tree_index, tree in enumerate(trees):
            margin = margin + tree.outputs(classes)
            values, weights = terms(margin, label)
            sums[dataset][:, tree_index] += (values * weights).sum(), weights.sum()
    for dataset, (total, weight) in sums.items():
        keys = {
            "dataset": [dataset] * len(trees),
            "iteration": first + np.arange(len(trees)),
        }
        yield pa.record_batch(keys | {"total": total, "weight": weight})


def log_losses(
    margin: np.ndarray, label: np.ndarray, positive_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each click's log loss (natural log, overflow-safe) and its weight."""
    is_positive = label == 1
    error_margin = np.maximum(np.where(is_positive, -margin, margin), 0)
    losses = error_margin + np.log1p(np.exp(-np.abs(margin)))
    return losses, np.where(is_positive, positive_weight, 1.0)


def margin_runs(
    parts: Iterable[ClickArrays],
    trees: Sequence[TreeRouter],
    first: int,
    cuts: Mapping[int, np.ndarray],
) -> Batches:
    """Yield sorted runs of click counts by margin after each tree, from iteration `first`.

    Each row covers one label and band (margin range). The iteration's `cuts` are the band
    boundaries; without any there is a single band. Margins and counts are serialized in the
    narrowest lossless dtypes, which are recorded in `types`.
    """
    for dataset, classes, labels, margin in _rebatch(parts):
        rows_by_label = {
            bool(n): np.flatnonzero(labels == n) for n in (0, 1) if n in labels
        }
        for iteration, tree in enumerate(trees, first):
            margin += tree.outputs(classes)
            downcast = margin.astype(np.float32)
            downcast = downcast if np.array_equal(downcast, margin) else margin
            for is_positive, rows in rows_by_label.items():
                distinct, counts = _counted(_take_unchecked(downcast, rows))
                counts = counts.astype(np.min_scalar_type(counts.max()))
                bounds = np.searchsorted(
                    distinct, [*cuts.get(iteration, []), np.nan], "right"
                )
                bounds, bands = np.unique(np.append(0, bounds), return_index=True)
                metadata = dict(
                    dataset=dataset, iteration=iteration, is_positive=is_positive
                )
                metadata["types"] = distinct.dtype.char + counts.dtype.char
                yield pa.record_batch(
                    {
                        name: [value] * (len(bounds) - 1)
                        for name, value in metadata.items()
                    }
                    | {"band": bands[1:] - 1}
                    | {
                        "margins": _to_binary_array(distinct, bounds),
                        "counts": _to_binary_array(counts, bounds),
                    }
                )


def margin_sample(
    parts: Iterable[ClickArrays], trees: Sequence[TreeRouter], first: int, share: float
) -> Batches:
    """Yield margins for a random fraction of the clicks after each tree, from iteration `first`."""
    rng = np.random.default_rng()
    for _, classes, _, margin in _rebatch(parts):
        rows = np.flatnonzero(rng.random(len(margin)) < share)
        classes = classes.take(rows, axis=1)
        margin = margin[rows]
        for iteration, tree in enumerate(trees, first):
            margin = margin + tree.outputs(classes)
            yield pa.record_batch(
                {"iteration": np.full(len(rows), iteration), "margin": margin}
            )


def band_totals(runs: pa.Table, with_loss: bool) -> pa.Table:
    """Aggregate a band's runs into one row of label counts, `wins` and total log `loss`.

    `wins` is the Mann-Whitney U statistic: the number of positive-negative pairs in which the
    positive has the higher margin, with ties counting half. Only the positive runs are merged. Each
    negative run is compared with them by binary-searching the longer array for the shorter one's
    values, so that more runs do not multiply the work.
    """

    def read_runs(is_positive: bool) -> Iterator[list[np.ndarray]]:
        columns = runs.select(["is_positive", "types", "margins", "counts"]).columns
        for label, dtypes, *arrays in zip(*columns):
            if label.as_py() == is_positive:
                buffers = (array.as_buffer() for array in arrays)
                yield [
                    arr.astype(float)
                    for arr in map(np.frombuffer, buffers, dtypes.as_py())
                ]

    margins, counts = np.hstack([np.zeros((2, 0)), *read_runs(True)])
    pos_margins, inverse = np.unique(margins, return_inverse=True)
    n_positive = np.bincount(inverse, counts)
    n_negative = 0
    wins = 0.0
    loss = n_positive @ np.logaddexp(0, -pos_margins)
    pos_cum_counts = np.append(0, n_positive.cumsum())
    for margins, counts in read_runs(False):
        if len(margins) < len(pos_margins):
            n_above = pos_cum_counts[-1] - _midranks(
                margins, pos_margins, pos_cum_counts
            )
            wins += (counts * n_above).sum()
        else:
            wins += (
                n_positive
                * _midranks(pos_margins, margins, np.append(0, counts.cumsum()))
            ).sum()
        loss += counts @ np.logaddexp(0, margins) if with_loss else np.nan
        n_negative += int(counts.sum())
    totals = dict(
        n_positive=int(n_positive.sum()), n_negative=n_negative, wins=wins, loss=loss
    )
    group_key = runs.select(["dataset", "iteration", "band"]).slice(0, 1).to_pylist()[0]
    return pa.Table.from_pylist([group_key | totals])


def leaf_counts(
    batches: Batches, marks: Mapping[str, np.ndarray], trees: Sequence[TreeRouter]
) -> Batches:
    """Count the rows in a partition that end at each node."""
    counts = [np.zeros(len(tree.numbers), np.int64) for tree in trees]
    for batch in batches:
        classes = batch_classes(batch, marks)
        for count, tree in zip(counts, trees, strict=True):
            count += np.bincount(tree.leaves(classes), minlength=len(count))
    n_rows = np.concatenate([np.zeros(0, np.int64), *counts])
    yield pa.record_batch({"place": np.arange(len(n_rows)), "n_rows": n_rows})


def shapley_values(
    classes: np.ndarray, tree: TreeRouter, shares: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values per feature and row, relative to the tree's mean output.

    `shares` holds each node's probability given its parent, used to marginalize unknown features. A
    leaf's probability is a product with one factor per feature: those probabilities if it is
    unknown, otherwise an indicator of whether the row satisfies all its splits on the path. Shapley
    values are integrals of such a product from "all unknown" to "all known" (Owen, 1972).
    Gauss-Legendre quadrature evaluates them exactly, and they depend only on the set of features on
    which a row deviates from the path.
    """
    values = np.zeros(classes.shape)
    get_side = tree.sides()
    points, weights = np.polynomial.legendre.leggauss(len(classes) // 2 + 1)
    unit_points = (points[:, None, None] + 1) / 2
    stack = [(0, {}, np.zeros(classes.shape[1], np.int64))]
    while stack:
        node, path_probs, off_path_mask = stack.pop()
        if tree.left[node] != node:
            feature = tree.feature[node]
            next_nodes = tree.left[node] + get_side(node, classes[feature])
            for child in (tree.left[node], tree.left[node] + 1):
                child_probs = path_probs | {
                    feature: path_probs.get(feature, 1.0) * shares[child]
                }
                bit = 1 << list(child_probs).index(feature)
                stack.append(
                    (child, child_probs, off_path_mask | (next_nodes != child) * bit)
                )
        elif path_probs:
            masks, inverse = np.unique(off_path_mask, return_inverse=True)
            probs = np.array(list(path_probs.values()))
            delta = 1 - (masks[:, None] >> np.arange(len(probs)) & 1) - probs
            factors = probs + unit_points * delta
            for index, feature in enumerate(path_probs):
                products = np.delete(factors, index, axis=2).prod(axis=2)
                effect = delta[:, index] * sum(
                    w / 2 * row for w, row in zip(weights, products)
                )
                values[feature] += (tree.value[node] * effect).take(inverse)
    return values


def gradients(
    blocks: Batches,
    trees: Sequence[TreeRouter],
    columns: Sequence[int],
    row_share: float,
    draw: int,
    positive_weight: float,
) -> Batches:
    """Yield blocks of sampled rows and `columns` with weighted log loss gradients and Hessians.

    Rows are sampled by hashing their key with the seed `draw`, so task retries are deterministic.
    """
    predict = TreeRouter.summed(trees)
    for block in _iter_blocks(blocks):
        hashes = _read_array(block, "row_key", np.uint32) * np.uint32(draw | 1)
        rows = np.flatnonzero(hashes < row_share * 2**32)
        if len(rows) == 0:
            continue
        bins, label, margin = arrays = (
            _read_bins(block),
            _read_array(block, "label", np.int8),
            _read_margin(block),
        )
        if len(rows) < len(hashes):
            bins, label, margin = (_take_unchecked(array, rows) for array in arrays)
        probability = 0.5 + 0.5 * np.tanh((margin + predict(bins)) / 2)
        scale = np.where(
            label == 1, positive_weight / _GRADIENT_UNIT, 1 / _GRADIENT_UNIT
        )
        derivatives = np.empty((len(rows), 2), np.float32)
        derivatives[:, 0] = np.rint(scale * (probability - label))
        derivatives[:, 1] = np.ceil(scale * probability * (1 - probability))
        derivatives *= _GRADIENT_UNIT
        copies = (
            {"_copies": _read_array(block, "_copies", np.int64)[rows]}
            if _has_copies(block)
            else {}
        )
        yield _build_block(bins=bins[columns], derivatives=derivatives, **copies)


def histograms(
    blocks: Batches, slots: TreeRouter, shape: tuple[int, int, int]
) -> Batches:
    """Aggregate a partition's gradients, Hessians and row counts by (slot, column, bin) cell.

    `slots` maps each row to its leaf's slot, or -1 if that leaf is not requested. The gradient and
    Hessian are summed as one complex number, for two columns at once if their joint table is small.
    """
    n_slots, n_columns, n_bins = shape
    n_pairs = n_columns // 2 * (n_slots * n_bins**2 <= _MAX_TABLE_ENTRIES // 2)
    sizes = [n_slots * n_bins**2] * n_pairs + [n_slots * n_bins] * (
        n_columns - 2 * n_pairs
    )
    tables = [(np.zeros(size, complex), np.zeros(size, np.int64)) for size in sizes]
    for block in _iter_blocks(blocks):
        bins = _read_bins(block)
        derivatives = _read_array(block, "derivatives", np.complex64)
        offset = 0
        rows, copies = slice(None), 1
        if len(slots.numbers) > 1 or slots.value[0] != 0:
            slot = slots.outputs(bins)
            rows = np.flatnonzero(slot >= 0)
            bins = _take_unchecked(bins, rows)
            derivatives = _take_unchecked(derivatives, rows)
            offset = _take_unchecked(slot, rows) * n_bins
        cells = bins[n_pairs:] + np.asarray(offset, np.min_scalar_type(sizes[0]))
        cells[:n_pairs] *= n_bins
        cells[:n_pairs] += bins[:n_pairs]
        derivatives = derivatives.astype(complex)
        if has_copies := _has_copies(block):
            copies = _read_array(block, "_copies", np.int64)[rows]
            derivatives *= copies
        for cell, (total, count) in zip(cells, tables, strict=True):
            cell = cell.astype(np.intp)
            np.add.at(total, cell, derivatives)
            if len(cell) > len(count) and not has_copies:
                count += np.bincount(cell, minlength=len(count))
            else:
                np.add.at(count, cell, copies)
    sums = np.zeros((3, *shape))
    for index, (total, count) in enumerate(tables):
        table = np.reshape([total.real, total.imag, count], (3, n_slots, n_bins, -1))
        sums[:, :, n_pairs + index] = table.sum(axis=3)
        if index < n_pairs:
            sums[:, :, index] = table.sum(axis=2)
    cells = np.flatnonzero(sums[2])
    yield pa.record_batch(
        [cells, *sums.reshape(3, -1)[:, cells]],
        ["cell", "slope", "curvature", "n_rows"],
    )


def freeze_imports() -> None:
    """Once per worker, exempt what it has loaded so far from garbage collection.

    A worker collects after every task. With pandas and Arrow loaded, that takes longer than summing
    a level of a tree, and the next level waits for it.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int = -1
) -> np.ndarray:
    """Call `take` with indices known to be in bounds. NumPy's default mode is only half as fast."""
    return values.take(indices, axis, mode="wrap")


def _lookup_bytes(table: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Look up each class in a byte table."""
    if classes.dtype == np.uint8:
        return np.frombuffer(bytearray(classes).translate(table), np.uint8)
    return _take_unchecked(table, classes)


def _counted(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct margins and their counts, with fewer copies than `np.unique`."""
    margins, is_boundary = np.sort(margins), np.ones(len(margins) + 1, bool)
    np.not_equal(margins[1:], margins[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return _take_unchecked(margins, bounds[:-1]), np.diff(bounds)


def _midranks(
    queries: np.ndarray, margins: np.ndarray, cum_counts: np.ndarray
) -> np.ndarray:
    """Count a run's clicks below each query margin from its cumulative counts. Ties count half."""
    idx = np.searchsorted(margins, queries)
    return (
        cum_counts.take(idx)
        + cum_counts.take(idx + (margins.take(idx, mode="clip") == queries))
    ) / 2


def _split_by_dataset(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    datasets = batch["dataset"].dictionary_encode()
    for index, dataset in enumerate(datasets.dictionary.to_pylist()):
        yield dataset, batch.filter(datasets.indices.to_numpy() == index)


def _rebatch(parts: Iterable[tuple], n_rows: int = _RUN_ROWS) -> Iterator[tuple]:
    """Coalesce `(dataset, *arrays)` tuples into per-dataset chunks of about `n_rows` clicks."""
    buffers: dict[str, list] = defaultdict(list)

    def flush(dataset: str) -> tuple:
        return dataset, *map(np.hstack, zip(*buffers.pop(dataset), strict=True))

    for dataset, *arrays in parts:
        buffers[dataset].append(arrays)
        if sum(len(margin) for *_, margin in buffers[dataset]) >= n_rows:
            yield flush(dataset)
    yield from map(flush, list(buffers))


def _build_block(bins: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    columns = {
        name: _to_binary_array(array)
        for name, array in {"bins": bins, **arrays}.items()
    }
    return pa.record_batch({"n_rows": [bins.shape[1]], **columns})


def _to_binary_array(array: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Serialize the array as one binary value, or one per pair of consecutive bounds."""
    offsets = (
        np.array([0, array.size] if bounds is None else bounds, np.int32)
        * array.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(array.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _has_copies(batch: pa.RecordBatch) -> bool:
    return "_copies" in batch.schema.names


def _read_margin(block: pa.RecordBatch) -> np.ndarray:
    return _read_array(block, "margin", np.float64)


def _iter_blocks(blocks: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in blocks for row in range(batch.num_rows))


def _read_array(block: pa.RecordBatch, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(block[column][0].as_buffer(), dtype)


def _read_bins(block: pa.RecordBatch) -> np.ndarray:
    return _read_array(block, "bins", np.uint8).reshape(-1, block["n_rows"][0].as_py())
