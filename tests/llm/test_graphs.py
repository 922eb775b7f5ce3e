"""Test the shared deduplication primitives: connected components, tiling and the Bloom filter."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from clickspark.llm.cells import assign_tiles
from clickspark.llm.components import connected_components
from clickspark.llm.documents import attach, split_by_bloom_filter
from clickspark.session import MAX_BROADCAST_ROWS
from clickspark.sources.literals import literal_table
from clickspark.sources.scratch import materialize
from tests.helpers import collect_rows
from tests.llm.made_up import components


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(300)),
        *((300, node) for node in range(301, 600)),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    edges_df = literal_table(spark, edges, "node long, other long")

    nodes_by_root = defaultdict(set)
    for node, root in connected_components(
        edges_df, materialize, links_per_task=40
    ).collect():
        nodes_by_root[root].add(node)

    node_components = components(900, edges)
    expected = {frozenset(node_components[node]) for edge in edges for node in edge}
    assert set(map(frozenset, nodes_by_root.values())) == expected


def test_tiles_cover_each_cross_label_pair_once_and_scale_linearly_for_hot_cells(spark):
    members = [(1, node, max(node, 394), 0.1) for node in range(400)]
    members += [(2, node, node, 0.1) for node in range(45)] + [
        (3, 0, 0, 0.1),
        (3, 1, 1, 0.1),
    ]
    members_df = literal_table(
        spark, members, "cell long, node long, label long, load double"
    )

    rows_by_tile = defaultdict(list)
    for row in assign_tiles(members_df, materialize).collect():
        rows_by_tile[row.tile].append(row)

    pair_counts = Counter(
        (a.cell, *sorted([a.node, b.node]))
        for rows in rows_by_tile.values()
        for a, b in itertools.combinations(rows, 2)
        if a.side != b.side and a.label != b.label
    )
    pairs = itertools.combinations(members, 2)
    assert pair_counts == {
        (a[0], a[1], b[1]): 1 for a, b in pairs if a[0] == b[0] and a[2] != b[2]
    }
    assert max(map(len, rows_by_tile.values())) < 40
    assert (
        sum(row.cell == 1 for rows in rows_by_tile.values() for row in rows) < 2 * 400
    )


def test_saturated_bloom_filter_adds_false_positives_without_changing_join_result(
    spark, configure
):
    df = spark.range(2000)
    lookup_df = spark.range(0, 2000, 10).selectExpr("id", "-id AS found")
    expected = [(n, None if n % 10 else -n) for n in range(2000)]
    assert split_by_bloom_filter(df, lookup_df, "id")[0].count() == 200
    assert collect_rows(attach(df, lookup_df, "id")) == expected

    configure(MAX_BROADCAST_ROWS, 4)
    assert split_by_bloom_filter(df, lookup_df, "id")[0].count() > 1000
    assert collect_rows(attach(df, lookup_df, "id")) == expected
