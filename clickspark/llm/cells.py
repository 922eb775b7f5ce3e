"""Verification of hash bucket candidates, without materialising pairs or capping bucket size.

A *cell* is a set of nodes that must be compared pairwise; a *members* table has the columns `cell`
and `node`. A small cell is processed by one task. An oversized cell is partitioned into *blocks* of
bounded size, and a task processes a *tile* of one or two blocks. A member's `load` is the fraction
of a block's capacity that it uses. Tasks return one row per node, never one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    xxhash64,
)

from clickspark.llm.arrays import iter_runs
from clickspark.llm.components import connected_components
from clickspark.llm.documents import split_by_bloom_filter
from clickspark.sources.scratch import MaterializeFn

BLOCK_BYTES = 2 << 20
_OUTPUT_ROWS = 10_000
_COALESCED_BYTES = 4 * BLOCK_BYTES


def text_load(block_rows: int) -> Column:
    """Compute `load` from `text` so that blocks are bounded in both rows and bytes."""
    byte_fraction = least(octet_length("text") / BLOCK_BYTES, lit(1.0))
    return greatest(lit(1 / block_rows), byte_fraction).alias("load")


def group_buckets_into_cells(
    entries_df: DataFrame, store: MaterializeFn, having: str = "true"
) -> DataFrame:
    """Build cell members from (`bucket`, `node`) entries, grouping buckets by their minimum node.

    Near-duplicates collide in many buckets, which this reduces to a few cells. Single-entry buckets
    and buckets that fail the aggregate condition `having` are dropped.
    """
    is_shared = expr(f"count(*) > 1 AND {having}").alias("shared")
    bucket_cells_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("cell"), is_shared
    )
    bucket_cells_df = store(bucket_cells_df.filter("shared").drop("shared"))
    candidates_df, _ = split_by_bloom_filter(entries_df, bucket_cells_df, "bucket")
    return store(
        candidates_df.join(bucket_cells_df, "bucket").select("cell", "node").distinct()
    )


def assign_tiles(members: DataFrame, store: MaterializeFn) -> DataFrame:
    """Replicate members into tiles so each pair in a cell with different `label` is compared once.

    Two rows in a `tile` are compared if their `side` differs. Members with a cell's dominant label
    are not tiled against each other, so a large, already connected component takes linear work.
    """
    label_loads_df = members.groupBy("cell", "label").agg(F.sum("load").alias("load"))
    agg_exprs = (
        "max((load, label)) AS main",
        "sum(load) AS total",
        "count(*) AS n_labels",
    )
    cells_df = (
        label_loads_df.groupBy("cell")
        .agg(*map(expr, agg_exprs))
        .filter("n_labels > 1")
        .selectExpr(
            "cell",
            "if(total > 1, main.label, NULL) AS main_label",
            "if(total > 1, ceil(main.load), 0) AS n_main",
            "greatest(1, ceil(total - main.load)) AS n_others",
        )
    )
    block_expr = """if(label = main_label, n_others + pmod(xxhash64(node), n_main),
                  pmod(xxhash64(node), n_others))"""
    partners_expr = "sequence(0, n_others - 1 + if(block < n_others, n_main, 0))"
    return (
        members.join(store(cells_df), "cell")
        .withColumn("block", expr(block_expr))
        .withColumn("partner", explode(expr(partners_expr)))
        .selectExpr(
            *members.columns,
            "xxhash64(cell, least(block, partner), greatest(block, partner)) AS tile",
            "if(block = partner, node, block) AS side",
        )
    )


def link_cells(
    members: DataFrame,
    items: DataFrame,
    connect: Callable[[pa.RecordBatch], np.ndarray],
    store: MaterializeFn,
    hopeless: Callable[[DataFrame], DataFrame] | None = None,
    joint_rows: int = 1,
) -> DataFrame:
    """Return the connected components (`node`, `root`) of all verified edges within cells.

    `items` is a materialised table with each member's `node`, `load` and content. `connect` takes a
    batch of items and returns, for each, the batch index of its component's representative.
    It may skip pairs with the same `label` (already connected) or `side` (compared elsewhere).
    `hopeless` is an optional pruning function that takes a table of items and returns the nodes
    that cannot match any other item in it.
    With `joint_rows`, `connect` receives several whole tiles at once, ordered by `tile`; see
    `map_groups`.

    The first pass finds components within each block, which fully resolves small cells. The second
    exhaustively compares the components still disconnected in oversized cells, tile by tile.
    """

    def build_spanning_forest(group: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        nodes = group["node"].to_numpy()
        roots = nodes[connect(group)]
        return nodes[nodes != roots], roots[nodes != roots]

    def find_verified_edges(tiles_df: DataFrame, content_df: DataFrame) -> DataFrame:
        df = tiles_df.select("tile", "node", "label", "side").join(
            content_df.drop("load"), "node"
        )
        return map_groups(
            df, "tile", build_spanning_forest, ["node", "other"], joint_rows
        )

    loads_df = members.join(items.select("node", "load"), "node")
    # Replicate two hub nodes to every block so that near-duplicates connect across blocks.
    hubs = array(F.min("node"), F.max("node")).alias("hubs")
    oversized_df = loads_df.groupBy("cell").agg(
        ceil(F.sum("load")).alias("n_blocks"), hubs
    )
    oversized_df = store(oversized_df.filter("n_blocks > 1"))
    blocks_df = members.join(oversized_df, "cell", "left").selectExpr(
        "cell", "pmod(xxhash64(node, cell), coalesce(n_blocks, 1)) AS block", "node"
    )
    block_hubs_df = oversized_df.selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    blocks_df = blocks_df.union(
        block_hubs_df.selectExpr("cell", "block", "explode(hubs)")
    )
    blocks_df = blocks_df.withColumn("tile", xxhash64("cell", "block"))
    blocks_df = blocks_df.selectExpr("*", "node AS label", "node AS side")
    components_df = connected_components(find_verified_edges(blocks_df, items), store)
    if not oversized_df.count():
        return components_df

    candidates_df = store(loads_df.join(oversized_df, "cell", "left_semi"))
    if hopeless:
        candidates_df = candidates_df.join(
            hopeless(items.join(candidates_df, "node", "left_semi")),
            "node",
            "left_anti",
        )
    candidates_df = candidates_df.join(components_df, "node", "left")
    candidates_df = store(
        candidates_df.selectExpr(
            "cell", "node", "load", "coalesce(root, node) AS label"
        )
    )
    known_edges_df = components_df.filter("node <> root").toDF("node", "other")
    new_edges_df = find_verified_edges(
        assign_tiles(candidates_df, store),
        split_by_bloom_filter(items, candidates_df, "node")[0],
    )
    return connected_components(new_edges_df.union(known_edges_df), store)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: list[str],
    joint_rows: int = 1,
) -> DataFrame:
    """Group by a numeric key and apply `func`, which returns one array per `long` output column.

    Group size must be bounded. Unlike `applyInArrow`, this transfers many small groups per Arrow
    batch. Groups are coalesced into one call until they reach `joint_rows` or `_COALESCED_BYTES`.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for result in map(
            func, _coalesce_groups(_iter_groups(batches, key), joint_rows)
        ):
            if len(result[0]):
                results.append(result)
                n_rows += len(result[0])
            if n_rows >= _OUTPUT_ROWS:
                yield pa.record_batch(list(np.hstack(results)), columns)
                results, n_rows = [], 0
        if results:
            yield pa.record_batch(list(np.hstack(results)), columns)

    schema = ", ".join(f"{column} long" for column in columns)
    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _coalesce_groups(
    groups: Iterable[pa.RecordBatch], joint_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_rows, n_bytes = [], 0, 0
    for group in groups:
        buffer.append(group)
        n_rows += len(group)
        if (
            n_rows >= joint_rows
            or (n_bytes := n_bytes + group.nbytes) >= _COALESCED_BYTES
        ):
            yield pa.concat_batches(buffer) if len(buffer) > 1 else group
            buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    group, group_key = None, None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in iter_runs(keys):
            chunk = batch.slice(start, end - start)
            if keys[start] == group_key:
                chunk = pa.concat_batches([group, chunk])
            elif group is not None:
                yield group
            group, group_key = chunk, keys[start]
    if group is not None:
        yield group
