"""Training metrics and early stopping."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickspark.functions.labels import POSITIVE_WEIGHT, total_log_loss
from clickspark.models import kernels
from clickspark.models.evaluation import Margins


@dataclass(frozen=True)
class Metric:
    """An evaluation metric and its optimization direction.

    `evaluate` returns one row per `dataset` and `iteration`, with the value in the column `name`.
    """

    name: str
    evaluate: Callable[[Margins], DataFrame]
    higher_is_better: bool

    @classmethod
    def from_aggregate(
        cls, name: str, agg_fn: Callable[..., Column], higher_is_better: bool
    ) -> Metric:
        """Create a metric from the column aggregate `agg_fn(margin, n_positive, n_negative)`."""

        def evaluate(margins: Margins) -> DataFrame:
            value = agg_fn(col("margin"), col("n_positive"), col("n_negative"))
            return (
                margins.counts().groupBy("dataset", "iteration").agg(value.alias(name))
            )

        return cls(name, evaluate, higher_is_better)

    @classmethod
    def from_mean(
        cls, name: str, terms_fn: kernels.MetricTermsFn, higher_is_better: bool
    ) -> Metric:
        """Create a weighted-mean metric from the values and weights of `terms_fn(margins, labels)`.

        Each task emits two sums per tree, whereas `from_aggregate` needs a row per distinct margin.
        """
        return cls(name, lambda margins: margins.mean(terms_fn, name), higher_is_better)

    def best_iteration(self, scores: Mapping[int, float | None], patience: int) -> int:
        """Return the iteration selected by early stopping.

        Starting from the first iteration, only a strictly better, non-null score replaces the best.
        Iterations more than `patience` after the best are ignored.
        """
        sign = 1 if self.higher_is_better else -1
        best, *remaining = sorted(scores)
        for iteration in remaining:
            if iteration - best > patience:
                break
            score = scores[iteration]
            best_score = scores[best]
            if score is not None and (
                best_score is None or sign * score > sign * best_score
            ):
                best = iteration
        return best


AUC = Metric("auc", Margins.auc, higher_is_better=True)
WEIGHTED_LOG_LOSS = Metric.from_mean(
    "log_loss",
    partial(kernels.log_losses, positive_weight=POSITIVE_WEIGHT),
    higher_is_better=False,
)


def mean_log_loss(margin: Column, n_positive: Column, n_negative: Column) -> Column:
    """Return an aggregate expression for the mean log loss per click."""
    return F.sum(total_log_loss(margin, n_positive, n_negative)) / F.sum(
        n_positive + n_negative
    )


def weighted_log_loss(margin: Column, n_positive: Column, n_negative: Column) -> Column:
    """Return the mean log loss aggregate, with attributed clicks weighted as in training."""
    return mean_log_loss(margin, POSITIVE_WEIGHT * n_positive, n_negative)
