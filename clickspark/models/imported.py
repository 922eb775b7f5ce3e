"""Scoring and diagnostics for a saved model that splits on raw click columns."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, isnull, lit, posexplode

from clickspark.functions.columns import sum_columns
from clickspark.functions.labels import is_label_known
from clickspark.functions.times import with_time_parts
from clickspark.models import kernels
from clickspark.models.evaluation import Margins
from clickspark.models.metrics import AUC
from clickspark.models.trees import ModelError, Trees
from clickspark.schema import LABEL, VALID
from clickspark.sources.literals import literal_table


def with_margin(clicks: DataFrame, trees: Trees) -> DataFrame:
    """Add each click's `margin`."""
    return with_time_parts(clicks).select(
        *clicks.columns, trees.margin().alias("margin")
    )


def iteration_history(splits: DataFrame, trees: Trees) -> DataFrame:
    """Return exact `auc` and mean `log_loss` per iteration for each split with known labels."""
    labelled_df = with_time_parts(splits.filter(is_label_known()))
    label_columns = col("split").alias("dataset"), col(LABEL).alias("label")
    input_df = labelled_df.select(*label_columns, *trees.inputs())
    decode_clicks = partial(kernels.clicks_of_rows, marks=trees.marks())
    history = Margins(
        input_df, labelled_df.count(), decode_clicks, trees.routers()
    ).auc_and_loss()
    return history.selectExpr("int(iteration)", "dataset AS split", "auc", "log_loss")


def find_best_iteration(
    valid_df: DataFrame, trees: Trees, patience: int
) -> tuple[int, float | None]:
    """Return the iteration selected by early stopping on validation AUC, along with its AUC."""
    if not len(trees):
        raise ModelError("The model has no trees")
    history = iteration_history(valid_df.withColumn("split", lit(VALID)), trees)
    aucs = dict.fromkeys(range(1, len(trees) + 1)) | dict(
        history.select("iteration", "auc").collect()
    )
    best_iter = AUC.best_iteration(aucs, patience)
    return best_iter, aucs[best_iter]


def feature_usage(clicks: DataFrame, trees: Trees) -> DataFrame:
    """Count the splits, trees, node visits and null-valued visits for each feature in the model."""
    n_splits = Counter(node.feature for node in trees.splits)
    n_trees = Counter(
        feature for feature, _ in {(n.feature, n.tree_no) for n in trees.splits}
    )
    model_counts = literal_table(
        clicks.sparkSession,
        [
            (i, name, n_splits[name], n_trees[name])
            for i, name in enumerate(trees.features)
        ],
        "place int, feature string, n_splits bigint, n_trees bigint",
    )
    is_null = array(*map(isnull, trees.features)).cast("array<boolean>")
    visit_counts = (
        with_time_parts(clicks)
        .select(
            is_null.alias("is_null"),
            posexplode(trees.visits()).alias("place", "n_visits"),
        )
        .withColumn("n_null_visits", expr("if(is_null[place], n_visits, 0)"))
        .groupBy("place")
        .agg(*sum_columns("n_visits", "n_null_visits"))
    )
    return model_counts.join(visit_counts, "place", "left").drop("place").fillna(0)
