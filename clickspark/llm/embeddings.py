"""Detect near-duplicate vectors by cosine similarity.

Multiprobe cross-polytope LSH generates candidate pairs, and each pair is verified in double
precision, so no pair below the threshold is ever linked. Identical vectors are hashed once. Dense
clusters skip pairwise comparison: by the triangle inequality, vectors within half the threshold
angle of the centroid are all linked, so only vectors outside the cluster are checked against them.

- A vector that is null, empty or zero, or has a null or non-finite component, is never linked.
- Vectors may have any dimension, and vectors of different dimensions are never linked.
- The smallest id in a class is canonical. Null ids sort last, and a hash of the vector breaks ties.
- Duplicate rows count as links to each other and get the same result.
- Empty input returns an empty result. Columns other than `vec_id` and `embedding` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lit,
    mode,
    size,
)

from clickspark.llm.arrays import count_pairwise_overlaps
from clickspark.llm.cells import group_buckets_into_cells, map_groups, assign_tiles
from clickspark.llm.components import (
    deduplicate_content,
    connected_components,
    assign_duplicate_classes,
    find_component_roots,
)
from clickspark.llm.cross_polytope import CrossPolytopeTables
from clickspark.llm.documents import attach, row_key
from clickspark.sources.scratch import MaterializeFn, materialize, scratch_tables

# Only this many of the largest cells get a centroid. The rest are compared exhaustively.
MAX_CENTRES = 128

# Prevents rounding errors from assigning a vector to a dense cluster.
_COSINE_MARGIN = 1e-9
_IS_FINITE_NONZERO = """exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and recall settings for the search.

    The number of hashes and tables scales with the number of vectors, so a pair at the threshold is
    missed with a probability of about `miss_rate` at any input size, and closer pairs less often.
    `block_rows` limits how many vectors a task compares at once, not which are compared.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    n_probes: int = 4
    block_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie strictly between 0 and 1")


def near_duplicate_vectors(
    vectors_df: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Return each row's `vec_id`, `n_links` to other rows, `component_id` and `kept` flag.

    `component_id` is the id of the class's canonical vector, the only one marked as `kept`.
    """
    keyed_df = vectors_df.select(
        row_key("vec_id", "embedding").alias("key"), "embedding"
    )
    with scratch_tables(vectors_df.sparkSession) as store:
        nodes_df = store(
            deduplicate_content(
                keyed_df.filter(_IS_FINITE_NONZERO), ["embedding"], "key"
            )
        )
        members_df = _find_candidate_cells(nodes_df, search, store)
        clusters_df = _find_dense_clusters(nodes_df, members_df, search, store)
        matches_df = store(
            _verify_candidates(
                nodes_df, members_df, clusters_df, search, store
            ).unionByName(clusters_df)
        )

        edges_df = matches_df.select("node", "other").filter("node <> other").distinct()
        classes_df = assign_duplicate_classes(
            nodes_df, connected_components(edges_df, store), store
        )
        counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        return materialize(
            attach(
                keyed_df, store(classes_df.join(counts_df, "node", "left")), "embedding"
            ).selectExpr(
                "key.id AS vec_id",
                "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
                "coalesce(first, key).id AS component_id",
                "coalesce(first, key) = key AS kept",
            )
        )


def _find_candidate_cells(
    nodes_df: DataFrame, search: CosineSearch, store: MaterializeFn
) -> DataFrame:
    n_vectors, dim = nodes_df.agg(count("*"), mode(size("embedding"), True)).first()
    tables = CrossPolytopeTables.sized_for(
        n_vectors,
        dim or 1,
        search.threshold,
        search.miss_rate,
        search.n_probes,
        search.seed,
    )
    buckets_df = nodes_df.select("node", "embedding").mapInArrow(
        partial(_hash_vectors, tables), "node long, bucket long, is_home boolean"
    )
    return group_buckets_into_cells(store(buckets_df), store, having="bool_or(is_home)")


def _find_dense_clusters(
    nodes_df: DataFrame,
    members_df: DataFrame,
    search: CosineSearch,
    store: MaterializeFn,
) -> DataFrame:
    """Return each `node` near a centroid, its cluster id (`other`) and intra-cluster `n_links`."""
    sizes_df = (
        members_df.groupBy("cell").count().filter(col("count") > search.block_rows)
    )
    cells = [
        row.cell for row in sizes_df.orderBy(desc("count"), "cell").take(MAX_CENTRES)
    ]
    if not cells:
        return nodes_df.selectExpr("node", "node AS other", "copies AS n_links").filter(
            "false"
        )
    dense_df = store(
        members_df.filter(col("cell").isin(cells)).join(nodes_df.drop("first"), "node")
    )
    sums_df = dense_df.mapInArrow(
        _sum_unit_vectors, "cell long, axis long, total double"
    )
    centres: dict[int, list[float]] = {cell: [] for cell in cells}
    for cell, _, total in sorted(
        sums_df.groupBy("cell", "axis").sum("total").collect()
    ):
        centres[cell].append(total)

    min_cosine = math.cos(math.acos(search.threshold) / 2) + _COSINE_MARGIN
    assign = partial(
        _assign_centres, [np.array(centre) for centre in centres.values()], min_cosine
    )
    assigned_df = store(
        dense_df.mapInArrow(assign, "node long, copies long, centre long").distinct()
    )
    clusters_df = assigned_df.groupBy("centre").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    assigned_df = assigned_df.join(broadcast(clusters_df), "centre")
    return store(assigned_df.selectExpr("node", "other", "size - copies AS n_links"))


def _verify_candidates(
    nodes_df: DataFrame,
    members_df: DataFrame,
    clusters_df: DataFrame,
    search: CosineSearch,
    store: MaterializeFn,
) -> DataFrame:
    """Return, per tile, each linked `node` with its local root (`other`) and `n_links`."""
    labelled_df = (
        members_df.groupBy("node")
        .agg(collect_list("cell").alias("cells"))
        .join(clusters_df, "node", "left")
        .selectExpr(
            "node", "cells", "explode(cells) AS cell", "coalesce(other, node) AS label"
        )
        .selectExpr("* EXCEPT (cells)", "filter(cells, c -> c < cell) AS earlier_cells")
        .withColumn("load", lit(1 / search.block_rows))
    )
    tiled_df = (
        assign_tiles(store(labelled_df), store)
        .drop("cell", "load")
        .join(nodes_df.drop("first"), "node")
    )
    count_links = partial(_count_links, search.threshold)
    return map_groups(tiled_df, "tile", count_links, ["node", "other", "n_links"])


def _hash_vectors(
    tables: CrossPolytopeTables, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, unit_vectors in _batch_by_dimension(batches):
        buckets = tables.buckets(unit_vectors)
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), buckets[0].size),
                "bucket": buckets.ravel(),
                "is_home": np.arange(buckets.size) % tables.n_probes == 0,
            }
        )


def _count_links(threshold: float, tile: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    vectors = _rescale_vectors(tile)
    nodes = tile["node"].to_numpy()
    dot_products = vectors @ vectors.T
    norms = np.sqrt(dot_products.diagonal())
    adjacency = dot_products / (norms[:, None] * norms) >= threshold
    for column in ("side", "label"):
        values = tile[column].to_numpy()
        adjacency &= values[:, None] != values
    if not adjacency.any():
        return nodes[:0], nodes[:0], nodes[:0]
    # Count each pair only in its lowest shared cell to avoid double counting.
    earlier_cells = tile["earlier_cells"]
    adjacency &= (
        count_pairwise_overlaps(
            earlier_cells.flatten().to_numpy(),
            np.diff(earlier_cells.offsets.to_numpy()),
        )
        == 0
    )
    n_links = adjacency @ tile["copies"].to_numpy()
    roots = nodes[find_component_roots(len(nodes), *np.nonzero(adjacency))]
    return nodes[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _sum_unit_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, unit_vectors in _batch_by_dimension(batches):
        cells = batch["cell"].to_numpy()
        axes = np.arange(unit_vectors.shape[1])
        for cell in np.unique(cells):
            total = unit_vectors[cells == cell].sum(axis=0)
            yield pa.record_batch(
                {"cell": np.full_like(axes, cell), "axis": axes, "total": total}
            )


def _assign_centres(
    centres: list[np.ndarray], min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to the first centroid with similarity above `min_cosine`, or drop it."""
    for batch, unit_vectors in _batch_by_dimension(batches):
        assignments = np.full(len(unit_vectors), -1)
        for index, centre in enumerate(centres):
            if len(centre) == unit_vectors.shape[1]:
                is_close = (unit_vectors * centre).sum(
                    axis=1
                ) > min_cosine * np.linalg.norm(centre)
                assignments[is_close & (assignments < 0)] = index
        result = batch.select(["node", "copies"]).append_column(
            "centre", pa.array(assignments)
        )
        yield result.filter(assignments >= 0)


def _batch_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches by vector dimension and yield each sub-batch with its unit vectors."""
    for batch in batches:
        dims = np.diff(batch["embedding"].offsets.to_numpy())
        for dim in np.unique(dims):
            sub_batch = batch.filter(dims == dim)
            vectors = _rescale_vectors(sub_batch)
            yield sub_batch, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return float64 vectors, each scaled by a power of two to keep its squares in range."""
    vectors = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
