"""Build duplicate classes by collapsing exact duplicates and finding connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from clickspark.sources.scratch import MaterializeFn

# Distributed contraction runs until the graph has at most this many edges (4 MB).
LINKS_PER_TASK = 250_000


def deduplicate_content(
    df: DataFrame, content_cols: list[str], order_col: str
) -> DataFrame:
    """Deduplicate by content, adding `first` (minimum `order_col`), `copies` and a `node` id.

    The ids are unique but nondeterministic, so materialize the result before using it.
    """
    return (
        df.groupBy(*content_cols)
        .agg(F.min(order_col).alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def assign_duplicate_classes(
    nodes_df: DataFrame, components_df: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Return nodes that have a duplicate or an edge, with `first` set to their class's minimum."""
    members_df = store(
        nodes_df.join(components_df, "node", "left").filter(
            "copies > 1 OR root IS NOT NULL"
        )
    )
    canonical_df = (
        members_df.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("first").alias("lead"))
    )
    # Materializing this side of the join lets Spark split a skewed component across tasks.
    linked_df = (
        members_df.drop("first")
        .join(store(canonical_df), "root")
        .withColumnRenamed("lead", "first")
    )
    return linked_df.unionByName(members_df.filter("root IS NULL")).drop("root")


def connected_components(
    edges_df: DataFrame, store: MaterializeFn, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`node`, `other`) with a `root` unique to its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the neighbour with the smallest hash, which shrinks both chains and stars by a
    constant factor. Neighbours are only aggregated, so there is no limit on node degree.
    """
    edges_df = store(edges_df.select("node", "other"))
    mappings = []
    while edges_df.count() > links_per_task:
        symmetric_df = edges_df.selectExpr(
            "inline(array((node, other), (other AS node, node AS other)))"
        )
        rank_exprs = (
            f"(xxhash64({name}, {len(mappings)}) AS rank, {name} AS id)"
            for name in symmetric_df.columns
        )
        min_hash_root = expr(f"min(least({', '.join(rank_exprs)})).id AS root")
        mappings.append(store(symmetric_df.groupBy("node").agg(min_hash_root)))
        for _ in range(2):
            edges_df = edges_df.join(mappings[-1], "node").selectExpr(
                "other AS node", "root AS other"
            )
        edges_df = edges_df.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges_df = store(edges_df.filter("node < other").distinct())
    roots_df = store(
        edges_df.coalesce(1).mapInArrow(
            _compute_local_components, "node long, root long"
        )
    )
    for mapping_df in reversed(mappings):
        resolved_df = roots_df.toDF("root", "final")
        roots_df = mapping_df.join(resolved_df, "root", "left").selectExpr(
            "node", "coalesce(final, root) AS root"
        )
        roots_df = store(roots_df)
    return roots_df


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each zero-indexed node of an in-memory graph to the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["node"], batch["other"]]) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
