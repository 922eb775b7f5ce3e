"""Per-click score explanations using exact Shapley values for a tree ensemble.

The value of a feature subset is the expected margin when only those features are known. At a node
that splits on any other feature, both children are weighted by their cover: the number of
background clicks that reach them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from clickspark.functions.columns import array_literal
from clickspark.models import kernels
from clickspark.models.trees import Trees


def with_odds_factors(
    clicks: DataFrame, trees: Trees, background: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `base_odds` and a `<feature>_factor` odds multiplier for each feature.

    Their product is the click's odds. A feature that is not used in any split has a factor of 1.
    """
    routers = trees.routers()
    explain = kernels.shapley_values
    fractions = list(
        map(_node_cover_fractions, routers, _compute_leaf_covers(background, trees))
    )
    base_margin = math.fsum(map(_mean_output, routers, fractions))
    shap_values = array_literal([], "double")
    if trees.features:
        shap_values = trees.per_batch(
            lambda batch: sum(map(partial(explain, batch), routers, fractions)),
            "array<double>",
        )
    model_factors = {
        name: exp(col("_values")[i]) for i, name in enumerate(trees.features)
    }
    factors = {f"{name}_factor": model_factors.get(name, lit(1.0)) for name in features}
    explained = clicks.withColumns(
        {"_values": shap_values, "base_odds": exp(lit(base_margin))}
    )
    return explained.withColumns(factors).drop("_values")


def _compute_leaf_covers(background: DataFrame, trees: Trees) -> list[np.ndarray]:
    """Count the rows that end at each node, per tree. Each task emits one row per model node."""
    routers = trees.routers()
    count_leaf_rows = partial(kernels.leaf_counts, marks=trees.marks(), trees=routers)
    partial_counts = background.select(lit(0), *trees.inputs()).mapInArrow(
        count_leaf_rows, "place long, n_rows long"
    )
    totals = partial_counts.groupBy("place").sum("n_rows").toArrow()
    offsets = np.cumsum([0, *(len(router.numbers) for router in routers)])
    covers = np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=offsets[-1]
    )
    return np.split(covers, offsets[1:-1])


def _node_cover_fractions(
    tree: kernels.TreeRouter, leaf_covers: np.ndarray
) -> np.ndarray:
    """Return each node's fraction of its parent's cover, or 0.5 if no rows reach the parent."""
    covers = leaf_covers.astype(float)
    fractions = np.ones(len(leaf_covers))
    for node_idx, left in reversed(list(enumerate(tree.left))):
        if left != node_idx:
            children = slice(left, left + 2)
            covers[node_idx] = covers[children].sum()
            fractions[children] = (
                covers[children] / covers[node_idx] if covers[node_idx] else 0.5
            )
    return fractions


def _mean_output(tree: kernels.TreeRouter, shares: np.ndarray, place: int = 0) -> float:
    if (left := tree.left[place]) == place:
        return tree.value[place]
    return sum(
        shares[child] * _mean_output(tree, shares, child) for child in (left, left + 1)
    )
