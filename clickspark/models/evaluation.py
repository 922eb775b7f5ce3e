"""Per-iteration model evaluation using a single shuffle of packed margins.

Each task counts its clicks by margin, sorts them, and packs them into one row per *band* (a range
of margins). The shuffled row count therefore scales with tasks and bands rather than clicks. Band
boundaries are quantiles of a small sample; they only affect partitioning, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from clickspark.models import kernels

# Target clicks per band, unless that would require more than `MAX_BANDS` bands.
BAND_ROWS = 2_000_000
MAX_BANDS = 20_000
_SAMPLES_PER_BAND = 16
# Samples come from rows holding about this many clicks per band. Other rows are not unpacked.
_MAX_EXPANDED_PER_BAND = 250_000

_COUNTS_SCHEMA = (
    "dataset string, iteration long, "
    "margin array<double>, n_positive array<long>, n_negative array<long>"
)
_SUMS_SCHEMA = "dataset string, iteration long, total double, weight double"
_RUNS_SCHEMA = (
    "dataset string, iteration long, is_positive boolean, types string, band long, "
    "margins binary, counts binary"
)
_BANDS_SCHEMA = (
    "dataset string, iteration long, band long, "
    "n_positive long, n_negative long, wins double, loss double"
)


@dataclass(frozen=True)
class Margins:
    """The margins of `n_clicks` labelled clicks after each of `trees`, from iteration `first`.

    `clicks` runs in each task to convert batches of `rows` into the trees' input arrays.
    """

    rows: DataFrame
    n_clicks: int
    clicks: Callable[[kernels.Batches], Iterable[kernels.ClickArrays]]
    trees: Sequence[kernels.TreeRouter]
    first: int = 1

    def counts(self) -> DataFrame:
        """Return partial `n_positive` and `n_negative` counts per dataset, iteration and margin."""
        arrays = self._per_task(
            kernels.margin_counts, _COUNTS_SCHEMA
        ).withColumnRenamed("margin", "all")
        count_exprs = (
            f"{name}[place] AS {name}" for name in ("n_positive", "n_negative")
        )
        exploded = arrays.selectExpr("*", "posexplode(`all`) AS (place, margin)")
        return exploded.selectExpr("dataset", "iteration", "margin", *count_exprs)

    def mean(self, terms_fn: kernels.MetricTermsFn, name: str) -> DataFrame:
        """Return the weighted mean of the metric terms per `dataset` and `iteration`, as `name`."""
        mean = expr("try_divide(sum(total), sum(weight))").alias(name)
        partial_sums = self._per_task(kernels.term_sums, _SUMS_SCHEMA, terms_fn)
        return partial_sums.groupBy("dataset", "iteration").agg(mean)

    def auc(self) -> DataFrame:
        """Return the exact `auc` per `dataset` and `iteration`."""
        return self._measures(with_loss=False).drop("log_loss")

    def auc_and_loss(self) -> DataFrame:
        """Return the exact `auc` and the mean `log_loss` per `dataset` and `iteration`."""
        return self._measures(with_loss=True)

    def _measures(self, with_loss: bool) -> DataFrame:
        keys = ["dataset", "iteration"]
        band_totals = kernels.band_totals
        bands = self._per_task(kernels.margin_runs, _RUNS_SCHEMA, self._cuts()).groupBy(
            *keys, "band"
        )
        band_window = Window.partitionBy(*keys).orderBy("band")
        negatives_below = F.sum("n_negative").over(band_window) - col("n_negative")
        u_stat = "sum(wins + double(n_positive) * beaten)"
        return (
            bands.applyInArrow(lambda runs: band_totals(runs, with_loss), _BANDS_SCHEMA)
            .withColumn("beaten", negatives_below)
            .groupBy(*keys)
            .agg(
                expr(
                    f"try_divide({u_stat}, double(sum(n_positive)) * sum(n_negative)) AS auc"
                ),
                expr("sum(loss) / sum(n_positive + n_negative) AS log_loss"),
            )
        )

    def _cuts(self) -> dict[int, np.ndarray]:
        n_bands = min(math.ceil(self.n_clicks / BAND_ROWS), MAX_BANDS)
        if n_bands < 2:
            return {}
        row_fraction = min(1.0, _MAX_EXPANDED_PER_BAND / BAND_ROWS)
        fraction = n_bands * _SAMPLES_PER_BAND / (row_fraction * self.n_clicks)
        subset = replace(self, rows=self.rows.sample(row_fraction, seed=self.first))
        sample = subset._per_task(
            kernels.margin_sample, "iteration long, margin double", fraction
        )
        iterations, margins = (column.to_numpy() for column in sample.toArrow().columns)
        return {
            iteration: np.sort(margins[iterations == iteration])[::_SAMPLES_PER_BAND][
                1:
            ]
            for iteration in set(iterations.tolist())
        }

    def _per_task(self, kernel: Callable, schema: str, *args: object) -> DataFrame:
        decode_clicks = self.clicks
        trees = self.trees
        first_iter = self.first
        return self.rows.mapInArrow(
            lambda batches: kernel(decode_clicks(batches), trees, first_iter, *args),
            schema,
        )
