"""An additive tree ensemble, stored as a node table and applied as a column expression.

Node 1 is a tree's root, and node k has the children 2k (left) and 2k + 1. Trained and imported
models share this format.

Trees are evaluated in an Arrow UDF. As nested `CASE` expressions, a few dozen trees exceed the size
limit for generated Java code and score more slowly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from clickspark.functions.columns import array_literal
from clickspark.models import kernels
from clickspark.schema import MODEL_NODES, enforce_schema, to_ddl
from clickspark.sources.literals import literal_table

cloudpickle.register_pickle_by_value(kernels)

LEAF, NUMBER, CATEGORY = KINDS = ("leaf", "number", "category")

# Every task gets a copy of the model, so its size is limited.
MAX_NODES = 500_000


class Node(NamedTuple):
    """A tree node. Values <= `threshold` (numeric) or in `left_values` (categorical) go left."""

    tree_no: int
    node_no: int
    kind: str
    feature: str = ""
    threshold: float = 0.0
    left_values: tuple[int, ...] = ()
    null_left: bool = False
    leaf_value: float = 0.0


class ModelError(ValueError):
    """Raised when a node table does not describe a valid tree ensemble."""


class Trees:
    """An ensemble of trees numbered from 1. A row's *margin* is the sum of its leaf values."""

    def __init__(self, nodes: Iterable[Node] = ()) -> None:
        self.nodes = tuple(sorted(nodes, key=lambda node: (node.tree_no, node.node_no)))
        self.splits = tuple(node for node in self.nodes if node.kind != LEAF)
        self.features = sorted({node.feature for node in self.splits})
        _validate_nodes(self.nodes)

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> Trees:
        """Load and validate a node table."""
        rows = (
            enforce_schema(nodes_df, MODEL_NODES, "model")
            .limit(MAX_NODES + 1)
            .collect()
        )
        if len(rows) > MAX_NODES:
            raise ModelError(f"The model has more than {MAX_NODES} nodes")
        if any(value is None for row in rows for value in row):
            raise ModelError("The model has null fields")
        return cls(
            Node(*row)._replace(
                left_values=tuple(v for v in row.left_values if v is not None)
            )
            for row in rows
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the node table in the format that `from_table` reads."""
        rows = [(node_id, *node) for node_id, node in enumerate(self.nodes, 1)]
        return literal_table(spark, rows, f"node_id bigint, {to_ddl(MODEL_NODES)}")

    def __len__(self) -> int:
        return self.nodes[-1].tree_no if self.nodes else 0

    def first(self, n_trees: int) -> Trees:
        """Return the model truncated to its first `n_trees` trees."""
        return Trees(node for node in self.nodes if node.tree_no <= n_trees)

    def followed_by(self, other: Trees) -> Trees:
        """Return a new model with the trees of `other` renumbered and appended."""
        renumbered = (
            node._replace(tree_no=node.tree_no + len(self)) for node in other.nodes
        )
        return Trees([*self.nodes, *renumbered])

    def margin(self) -> Column:
        """Return each row's margin, computed from the model's feature columns."""
        if not self.features:
            return lit(math.fsum(node.leaf_value for node in self.nodes))
        predict_margins = kernels.TreeMargins(
            list(self.marks().values()), self.routers()
        )

        def apply_trees(*columns: pa.Array) -> pa.Array:
            return pa.array(predict_margins(columns))

        return arrow_udf(apply_trees, "double")(*self.inputs())

    def visits(self) -> Column:
        """Return an array counting the splits on each of `features` in a row's decision paths."""
        if not self.features:
            return array_literal([], "bigint")
        routers = self.routers()
        return self.per_batch(
            lambda batch: sum(tree.visits(batch) for tree in routers), "array<bigint>"
        )

    def marks(self) -> dict[str, np.ndarray]:
        """Return the sorted split values (thresholds and categories) for each feature."""
        split_values: dict[str, set[float]] = {
            feature: set() for feature in self.features
        }
        for node in self.splits:
            node_values = [node.threshold] if node.kind == NUMBER else node.left_values
            split_values[node.feature].update(node_values)
        return {
            name: np.array(sorted(values), float)
            for name, values in split_values.items()
        }

    def inputs(self) -> list[Column]:
        """Return the feature columns cast to double, as the kernels expect."""
        return [col(feature).cast("double") for feature in self.features]

    def routers(self) -> list[kernels.TreeRouter]:
        """Build one router per tree, to be applied to the `kernels.value_classes` of `marks`."""
        split_values, routers = self.marks(), []
        n_classes = 2 * max(map(len, split_values.values()), default=0) + 2
        for _, nodes in itertools.groupby(self.nodes, lambda node: node.tree_no):
            splits, leaves = {}, {}
            for node in nodes:
                if node.kind == LEAF:
                    leaves[node.node_no] = float(node.leaf_value)
                else:
                    feature_idx = self.features.index(node.feature)
                    splits[node.node_no] = feature_idx, _left_class_ranges(
                        node, split_values[node.feature]
                    )
            routers.append(kernels.TreeRouter(splits, leaves, n_classes))
        return routers

    def per_batch(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], result_type: str
    ) -> Column:
        """Apply `batch_fn` to each batch of value classes, returning a scalar or array per row."""
        split_values = list(self.marks().values())
        classify = kernels.value_classes
        # Classes that fit in a byte are routed with lookup tables, which is several times faster.
        class_dtype = (
            np.uint8 if 2 * max(map(len, split_values), default=0) + 1 < 256 else int
        )

        def apply_trees(*columns: pa.Array) -> pa.Array:
            result = batch_fn(
                np.array(list(map(classify, columns, split_values)), class_dtype)
            )
            if result.ndim == 1:
                return pa.array(result)
            offsets = np.arange(0, result.size + 1, len(result), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, result.T.ravel())

        return arrow_udf(apply_trees, result_type)(*self.inputs())


def _left_class_ranges(node: Node, marks: np.ndarray) -> list[int]:
    """Return the start and end of each `kernels.value_classes` range that goes left at `node`."""
    if node.kind == NUMBER:
        bounds = [0, 2 * np.searchsorted(marks, node.threshold) + 2]
    else:
        indices = np.searchsorted(marks, sorted(set(node.left_values)))
        bounds = (2 * indices[:, None] + (1, 2)).ravel().tolist()
    return bounds + [2 * len(marks) + 1, 2 * len(marks) + 2] * node.null_left


def _validate_nodes(nodes: tuple[Node, ...]) -> None:
    kinds = {(node.tree_no, node.node_no): node.kind for node in nodes}
    if len(kinds) < len(nodes):
        raise ModelError("A node occurs twice")
    tree_numbers = sorted({node.tree_no for node in nodes})
    if tree_numbers != list(range(1, len(tree_numbers) + 1)):
        raise ModelError("Trees must be numbered from 1 without gaps")
    for (tree_no, node_no), kind in kinds.items():
        location = f"Node {node_no} of tree {tree_no}"
        if kind not in KINDS:
            raise ModelError(f"{location} has the unknown kind {kind!r}")
        if node_no < 1 or (tree_no, 1) not in kinds:
            raise ModelError(f"{location} cannot be reached from a root")
        if kind != LEAF and not all(
            (tree_no, 2 * node_no + side) in kinds for side in (0, 1)
        ):
            raise ModelError(f"{location} lacks a child")
