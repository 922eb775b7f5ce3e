"""The pooled plan: compute features over the union of both logs, then split by position.

A visitor's scoring clicks contribute to the features of their labelled clicks, and vice versa. This
makes the features richer, but they can only be computed once the scoring log is complete.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from contextlib import closing
from fractions import Fraction

from pyspark.sql import DataFrame

from clickspark.functions.times import TIME_PARTS, with_time_parts
from clickspark.operators.behaviour import CLICK_GAPS, DISTINCT_COUNTS, HOUR_COUNT
from clickspark.operators.slicing import Slices
from clickspark.operators.splits import (
    POOLED_ORDER,
    VALID_FRACTION,
    extend_with_test_split,
    pool_logs,
    position_split,
)
from clickspark.operators.windows import (
    WindowFeature,
    iter_feature_steps,
    order_for_sort_reuse,
    with_features,
)
from clickspark.plans.stages import is_current, report_splits
from clickspark.schema import CODES, LABEL, VISITOR
from clickspark.sources.tables import StoredTable, Workspace

FEATURES = (CLICK_GAPS, HOUR_COUNT, *DISTINCT_COUNTS)
FEATURE_COLUMNS = tuple(column for feature in FEATURES for column in feature.columns)


def with_pooled_features(
    pooled_df: DataFrame,
    features: Sequence[WindowFeature] = FEATURES,
    slices: Slices | None = None,
) -> DataFrame:
    """Add the features to the pooled rows in one shuffle."""
    slices = slices or Slices.of(pooled_df, VISITOR, POOLED_ORDER)
    # Each window copies every column, so drop the time parts and recompute them when needed.
    return with_features(with_time_parts(pooled_df), features, slices).drop(*TIME_PARTS)


def run_pooled_plan(
    labelled: DataFrame,
    scoring: DataFrame,
    workspace: Workspace,
    features: Sequence[WindowFeature] = FEATURES,
    snapshots: bool = True,
    input_tag: str | None = None,
    valid_share: Fraction = VALID_FRACTION,
) -> DataFrame:
    """Write the feature table, partitioned by split, and return the stored table.

    With `snapshots`, the table is checkpointed after every feature, and a rerun with the same
    `input_tag` resumes from the last complete snapshot. The clicks are shuffled once either way,
    but snapshots cost one write per feature, so they are only worthwhile if a run is likely to be
    interrupted. The size and columns of each split are written to the `split_report` table.
    """
    ordered_features = order_for_sort_reuse(features, VISITOR)
    feature_names = [feature.name for feature in ordered_features]
    tag = input_tag and f"{input_tag} {valid_share} {feature_names}"
    feature_table = workspace.table("features", partition_by="split")

    def write_features(df: DataFrame) -> None:
        split = extend_with_test_split(
            position_split(labelled, valid_share, "id")
        ).alias("split")
        feature_columns = [column for feature in features for column in feature.columns]
        output_df = with_time_parts(df).select(
            split, "id", *CODES, LABEL, *TIME_PARTS, *feature_columns
        )
        feature_table.replace(output_df, input=tag)

    if not is_current(feature_table, tag):
        if snapshots and len(features) > 1:
            snapshot_tables = [
                workspace.table(f"after_{name}") for name in feature_names[:-1]
            ]
            _run_with_snapshots(
                pool_logs(labelled, scoring),
                ordered_features,
                snapshot_tables,
                tag,
                write_features,
            )
        else:
            write_features(with_pooled_features(pool_logs(labelled, scoring), features))
    report_splits(feature_table, workspace)
    return feature_table.read()


def _run_with_snapshots(
    pooled_df: DataFrame,
    features: Sequence[WindowFeature],
    snapshots: Sequence[StoredTable],
    tag: str | None,
    write_features: Callable[[DataFrame], None],
) -> None:
    n_done = sum(
        1 for _ in itertools.takewhile(lambda table: is_current(table, tag), snapshots)
    )
    df = snapshots[n_done - 1].read() if n_done else pooled_df
    slices = Slices.of(df, VISITOR, POOLED_ORDER)
    df = with_time_parts(df).drop(
        *set(TIME_PARTS).difference(*(f.keys for f in features))
    )
    with closing(iter_feature_steps(df, features[n_done:], slices)) as steps:
        for snapshot in snapshots[n_done:]:
            snapshot.replace(next(steps), input=tag)
        write_features(next(steps))
