"""Gradient-boosted trees with early stopping on a validation metric.

MLlib's `GBTClassifier` is unsuitable: it only stops on its own loss, has no patience setting,
rejects nulls and cannot warm-start from an existing model. Here each tree level is one Spark
aggregation over the training rows (see `training_rows`), and `growing` selects the splits from the
resulting histograms.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from clickspark.functions.labels import sigmoid
from clickspark.models.encoding import bin_column, with_bins, with_numeric_bins
from clickspark.models.growing import GrownTree, grow_tree
from clickspark.models.metrics import AUC, Metric
from clickspark.models.settings import BoostingSettings, Predictors
from clickspark.models.training_rows import BinnedRows, TrainingRows
from clickspark.models.trees import Trees
from clickspark.operators.splits import SPLIT_ROW_KEY
from clickspark.schema import TRAIN, VALID
from clickspark.sources.literals import literal_table
from clickspark.sources.tables import Workspace

logger = logging.getLogger(__name__)

# Maximum number of trees grown between two evaluations.
_MAX_TREES_PER_PASS = 12

# Metric values keyed by dataset, then by iteration.
History = dict[str, dict[int, float | None]]


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble and the categorical bins it was trained on.

    Numeric predictors are used unbinned, unless they have bin `edges`.
    """

    predictors: Predictors
    max_bins: int
    bins: DataFrame
    trees: Trees
    edges: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def score(
        self, df: DataFrame, key_columns: Sequence[str] = SPLIT_ROW_KEY
    ) -> DataFrame:
        """Add `margin` and `score`, the probability of label 1. `key_columns` identify a row."""
        encoded = with_bins(
            df, self.bins, self.predictors.categorical, self.max_bins, key_columns
        )
        encoded = with_numeric_bins(encoded, self.edges, self.max_bins)
        margins = encoded.select(*df.columns, self.trees.margin().alias("margin"))
        return margins.withColumn("score", sigmoid(margins.margin))

    def importance(self) -> DataFrame:
        """Return `n_splits`, the number of nodes that split on each predictor."""
        counts = Counter(node.feature for node in self.trees.splits)
        rows = [
            (name, counts[name] + counts[bin_column(name)])
            for name in self.predictors.names
        ]
        return literal_table(
            self.bins.sparkSession, rows, "feature string, n_splits bigint"
        )

    def save(self, workspace: Workspace, **notes: Any) -> None:
        """Save the model. Trees are written last, with `notes` and the bins table's write ID."""
        bins = workspace.table("bins")
        bins.replace(self.bins)
        workspace.table("trees").replace(
            self.trees.to_table(workspace.spark),
            predictors=asdict(self.predictors),
            max_bins=self.max_bins,
            edges=dict(self.edges),
            bins=bins.write_id,
            **notes,
        )

    @staticmethod
    def is_stored(workspace: Workspace) -> bool:
        """Return whether the workspace contains a saved model."""
        return workspace.table("trees").exists()

    @classmethod
    def load(cls, workspace: Workspace) -> BoostedModel:
        """Load a model written by `save`."""
        trees = workspace.table("trees")
        bins = workspace.table("bins")
        nodes, metadata = trees.read(), trees.notes
        if metadata["bins"] != bins.write_id:
            raise ValueError(f"The last save to {workspace.path} did not finish")
        predictors = Predictors(
            **{k: tuple(names) for k, names in metadata["predictors"].items()}
        )
        edges = metadata.get("edges", {})
        return cls(
            predictors,
            metadata["max_bins"],
            bins.read(),
            Trees.from_table(nodes),
            edges,
        )


@dataclass(frozen=True)
class FitResult:
    """The model at its best iteration, with its training history."""

    model: BoostedModel
    metric: Metric
    history: History
    best_iteration: int

    @property
    def best_value(self) -> float | None:
        """The validation metric at the best iteration."""
        return self.history.get(VALID, {}).get(self.best_iteration)

    def history_table(self) -> DataFrame:
        """Return one row per iteration and dataset, with the metric and an `is_best` flag."""
        rows = [
            (iteration, dataset, value, iteration == self.best_iteration)
            for dataset, values in self.history.items()
            for iteration, value in values.items()
        ]
        schema = f"iteration int, dataset string, `{self.metric.name}` double, is_best boolean"
        return literal_table(self.model.bins.sparkSession, sorted(rows), schema)

    def save(self, workspace: Workspace, **notes: Any) -> None:
        """Save the model along with the `history` and `importance` tables."""
        self.model.save(workspace, **notes)
        workspace.table("history").replace(self.history_table())
        workspace.table("importance").replace(self.model.importance())


def fit_boosted_trees(
    splits: DataFrame,
    predictors: Predictors,
    settings: BoostingSettings = BoostingSettings(),
    metric: Metric = AUC,
    record: Sequence[str] = (TRAIN, VALID),
    base: Trees | None = None,
    copies: str | None = None,
) -> FitResult:
    """Fit on the train split, skipping unknown labels, with early stopping on the validation split.

    `splits` contains `split`, `id`, the label and the predictors; it is read more than once, so it
    should be materialized. The metric is recorded for the splits in `record`, and always for the
    validation split when early stopping is enabled. With `base`, training warm-starts from that
    model, which counts as iteration 0 and may remain the best.

    `copies` names a frequency weight column: the number of identical clicks each row represents.
    A weighted fit records no metric, and its predictors and settings must satisfy
    `can_fit_from_counts`.
    """
    if copies and (record or not can_fit_from_counts(predictors, settings)):
        raise ValueError(
            "Metrics, row sampling and numeric predictors need a row for each click"
        )
    binned = BinnedRows.of(splits, predictors, settings.max_bins, base, copies)
    return fit_binned_rows(binned, settings, metric, record)


def can_fit_from_counts(predictors: Predictors, settings: BoostingSettings) -> bool:
    """Return whether click counts grouped by label and predictors are enough to fit the trees."""
    return not predictors.numeric and settings.row_share == 1 and not settings.patience


def fit_binned_rows(
    binned: BinnedRows,
    settings: BoostingSettings,
    metric: Metric = AUC,
    record: Sequence[str] = (TRAIN, VALID),
) -> FitResult:
    """Fit like `fit_boosted_trees`, but on pre-binned rows. `settings.max_bins` is ignored."""
    early_stopping_datasets = [VALID] if settings.patience else []
    history: History = {dataset: {} for dataset in (*record, *early_stopping_datasets)}
    base = Trees() if binned.base is None else binned.base
    with closing(TrainingRows(binned)) as rows:
        if binned.base is not None:
            _evaluate(rows, [GrownTree.neutral()], 0, metric, history)
        trees, best_iter = _boost(rows, settings, metric, history)
    best_trees = enumerate(trees[:best_iter], 1)
    added = Trees(
        node for tree_no, tree in best_trees for node in tree.nodes(tree_no, rows.edges)
    )
    model = BoostedModel(
        binned.predictors, binned.n_bins, binned.bins, base.followed_by(added)
    )
    fit = FitResult(model, metric, history, best_iter)
    logger.info(
        "Best iteration %d of %d, valid %s %s",
        best_iter,
        len(trees),
        metric.name,
        fit.best_value,
    )
    return fit


def _boost(
    rows: TrainingRows, settings: BoostingSettings, metric: Metric, history: History
) -> tuple[list[GrownTree], int]:
    """Run the boosting loop, updating `history`, and return the trees and the best iteration.

    Trees up to `patience` iterations past the best are needed regardless of their metric, so they
    are grown in one pass and evaluated in one job without growing any unnecessary trees.
    """
    trees: list[GrownTree] = []
    while True:
        best_iter = n_required = settings.max_iterations
        if settings.patience:
            best_iter = metric.best_iteration(
                history[VALID] or {1: None}, settings.patience
            )
            n_required = min(n_required, best_iter + settings.patience)
        if len(trees) == n_required:
            return trees, best_iter
        start, new_trees = len(trees) + 1, []
        for tree_no in range(
            start, min(n_required, len(trees) + _MAX_TREES_PER_PASS) + 1
        ):
            with rows.sample(
                [tree.router() for tree in new_trees], settings, tree_no
            ) as sample:
                new_trees.append(grow_tree(sample, settings))
        _evaluate(rows, new_trees, start, metric, history)
        rows.advance([tree.router() for tree in new_trees])
        trees += new_trees


def _evaluate(
    rows: TrainingRows,
    trees: Sequence[GrownTree],
    start: int,
    metric: Metric,
    history: History,
) -> None:
    """Record the metric in `history` after each tree, numbering iterations from `start`."""
    if not history:
        return
    for values in history.values():
        values.update(dict.fromkeys(range(start, start + len(trees))))
    margins = rows.margins([tree.router() for tree in trees], start, list(history))
    for row in metric.evaluate(margins).collect():
        history[row["dataset"]][row["iteration"]] = row[metric.name]
    last_iter = start + len(trees) - 1
    summary = ", ".join(
        f"{dataset} {values[last_iter]}" for dataset, values in history.items()
    )
    logger.info("Iteration %d, %s: %s", last_iter, metric.name, summary)
