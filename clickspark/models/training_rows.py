"""Training and validation data for one fit, and the Spark jobs that boosting runs over it.

Boosting reads the same rows hundreds of times, so they are binned once and stored as *blocks*:
table rows that each hold thousands of clicks as byte arrays, one byte per predictor. Blocks load
into NumPy without per-click conversion, which would cost several times as much as the computation.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from clickspark.functions.columns import sum_columns
from clickspark.functions.labels import is_label_known
from clickspark.models import kernels
from clickspark.models.encoding import bin_column, fit_bins, with_bins
from clickspark.models.evaluation import Margins
from clickspark.models.settings import BoostingSettings, Predictors
from clickspark.models.trees import Trees
from clickspark.operators.sketches import bin_edges
from clickspark.operators.slicing import repartition_small_scan
from clickspark.operators.splits import SPLIT_ROW_KEY, in_split
from clickspark.schema import LABEL, TRAIN, VALID
from clickspark.session import bind_to_session, session_with_conf
from clickspark.sources.scratch import materialize, scratch_tables

_BLOCK_SCHEMA = "n_rows long, bins binary, row_key binary, label binary, margin binary, dataset string"
_GRADIENT_BLOCK_SCHEMA = "n_rows long, bins binary, derivatives binary"
_HISTOGRAM_SCHEMA = "cell long, slope double, curvature double, n_rows double"

# Blocks are so wide that a task reads a whole Parquet row group at once. They are also unique, so
# dictionary encoding does not help.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Spark's defaults suit narrow rows. These settings stream blocks through a task one or two at a
# time instead of buffering many, and map each block file to exactly one task.
_BLOCK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "512k",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}
# Click rows are narrow, so limit batches by record count and avoid a byte size check per row.
_CLICK_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16384",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}
# Task startup costs as much as summing a million clicks, so use one task per core as long as the
# number of clicks per task stays within these bounds.
_MIN_TASK_CLICKS = 100_000
_MAX_TASK_CLICKS = 8_000_000
# Checkpoint the margins after this many trees, when replaying them would cost more than a rewrite.
_MAX_REPLAYED_TREES = 10
# Up to this many partitions, partial histograms are merged on the driver without a shuffle.
_MAX_UNSHUFFLED_PARTITIONS = 16


@dataclass(frozen=True)
class GradientSample:
    """The rows and columns sampled for one tree, with their loss gradients and Hessians."""

    blocks: DataFrame
    # Maps each sampled column's index in the full column list to whether it is categorical.
    columns: dict[int, bool]
    n_bins: int
    n_partitions: int

    def histograms(self, slot_router: kernels.TreeRouter, n_slots: int) -> np.ndarray:
        """Sum the gradient, Hessian and row count (last axis) by slot, column and bin.

        The size of the result depends only on the settings, not on the data volume.
        """
        shape = (n_slots, len(self.columns), self.n_bins)
        freeze_imports = kernels.freeze_imports
        histograms = kernels.histograms

        def build_partition_histograms(blocks):
            freeze_imports()
            return histograms(blocks, slot_router, shape)

        cells_df = self.blocks.mapInArrow(build_partition_histograms, _HISTOGRAM_SCHEMA)
        if self.n_partitions > _MAX_UNSHUFFLED_PARTITIONS:
            cells_df = cells_df.groupBy("cell").agg(
                *sum_columns("slope", "curvature", "n_rows")
            )
        cell_ids, *totals = (column.to_numpy() for column in cells_df.toArrow().columns)
        dense = [
            np.bincount(cell_ids, total, np.prod(shape)).reshape(shape)
            for total in totals
        ]
        return np.stack(dense, axis=-1).astype(float)


@dataclass(frozen=True)
class BinnedRows:
    """Labelled training and validation rows as blocks, with margins from `base` (zero if None).

    `edges` maps each encoded column to its bin edges, or to None if it uses categorical `bins`.
    """

    blocks: DataFrame
    n_clicks: int
    predictors: Predictors
    n_bins: int
    bins: DataFrame
    edges: dict[str, list[float] | None]
    base: Trees | None

    @classmethod
    def of(
        cls,
        splits_df: DataFrame,
        predictors: Predictors,
        n_bins: int,
        base: Trees | None = None,
        copies: str | None = None,
    ) -> BinnedRows:
        """Fit the bins on the training split. The blocks are lazy and recomputed on each read."""
        train_df = splits_df.filter(in_split(TRAIN))
        bins = materialize(fit_bins(train_df, predictors.categorical, n_bins, copies))
        labelled_df = splits_df.filter(in_split(TRAIN, VALID) & is_label_known())
        edges = {
            **dict.fromkeys(map(bin_column, predictors.categorical)),
            **_numeric_edges(
                labelled_df.filter(in_split(TRAIN)), predictors.numeric, n_bins
            ),
        }
        df = with_bins(
            repartition_small_scan(labelled_df, "id"),
            bins,
            predictors.categorical,
            n_bins,
            SPLIT_ROW_KEY,
        )
        df = df.select(
            col("split").alias("dataset"),
            xxhash64("id").alias("row_key"),
            col(LABEL).alias("label"),
            (Trees() if base is None else base).margin().alias("margin"),
            *map(bin_column, predictors.categorical),
            *(col(name).cast("double") for name in predictors.numeric),
            *([col(copies).cast("long").alias("_copies")] if copies else []),
        )
        spark = splits_df.sparkSession
        n_clicks = labelled_df.count()
        pack = partial(kernels.pack, edges=edges, n_bins=n_bins)
        df = bind_to_session(session_with_conf(spark, _CLICK_SETTINGS), df)
        blocks = _apply_kernel(df, pack, _BLOCK_SCHEMA)
        return cls(
            _repartition_round_robin(blocks, n_clicks),
            n_clicks,
            predictors,
            n_bins,
            bins,
            edges,
            base,
        )

    @contextmanager
    def stored(self) -> Iterator[BinnedRows]:
        """Yield a copy with materialized blocks, for reuse across several fits."""
        with scratch_tables(
            session_with_conf(self.bins.sparkSession, _BLOCK_CONF)
        ) as store:
            yield replace(self, blocks=store(self.blocks, **_BLOCK_WRITE_OPTIONS))

    def without(self, dropped: Collection[str]) -> BinnedRows:
        """Return a copy equivalent to binning the rows without the `dropped` predictors."""
        predictors = self.predictors.without(dropped)
        edges = list(self.edges.items())
        indices = [self.predictors.names.index(name) for name in predictors.names]
        return replace(
            self,
            blocks=_apply_kernel(
                self.blocks, partial(kernels.project, columns=indices), _BLOCK_SCHEMA
            ),
            predictors=predictors,
            bins=self.bins.filter(col("feature").isin(list(predictors.categorical))),
            edges=dict(edges[index] for index in indices),
        )


class TrainingRows:
    """Cached blocks backed by shared storage, so executor loss only replays a few trees."""

    def __init__(self, binned: BinnedRows) -> None:
        self.edges = binned.edges
        self._n_bins = binned.n_bins
        self._n_clicks = binned.n_clicks
        self._spark = session_with_conf(binned.bins.sparkSession, _BLOCK_CONF)
        self._files = ExitStack()
        self._unstored: list[kernels.TreeRouter] = []
        self._store(binned.blocks)

    def close(self) -> None:
        """Unpersist and delete the stored blocks."""
        self._files.close()

    def advance(self, trees: Sequence[kernels.TreeRouter]) -> None:
        """Include `trees` in all subsequent margin calculations."""
        self._unstored += trees

    @contextmanager
    def sample(
        self,
        trees: Sequence[kernels.TreeRouter],
        settings: BoostingSettings,
        tree_no: int,
    ) -> Iterator[GradientSample]:
        """Yield a cached sample for the tree after `trees`, deterministic for a given seed."""
        if len(self._unstored) >= _MAX_REPLAYED_TREES:
            update_margins = partial(kernels.advance, trees=self._unstored)
            self._store(_apply_kernel(self._blocks, update_margins, _BLOCK_SCHEMA))
            self._unstored = []
        rng = random.Random(f"{settings.seed}/{tree_no}")
        n_columns = max(1, int(len(self.edges) * settings.column_share + 0.5))
        categorical_flags = [
            (i, edges is None) for i, edges in enumerate(self.edges.values())
        ]
        columns = dict(sorted(rng.sample(categorical_flags, n_columns)))
        compute_gradients = partial(
            kernels.gradients,
            trees=[*self._unstored, *trees],
            columns=list(columns),
            row_share=settings.row_share,
            draw=rng.getrandbits(32),
            positive_weight=settings.positive_weight,
        )
        blocks = _apply_kernel(
            self._train, compute_gradients, _GRADIENT_BLOCK_SCHEMA
        ).persist()
        try:
            yield GradientSample(blocks, columns, self._n_bins, self._n_partitions)
        finally:
            blocks.unpersist()

    def margins(
        self,
        trees: Sequence[kernels.TreeRouter],
        first_iteration: int,
        datasets: Sequence[str],
    ) -> Margins:
        """Return the datasets' margins after each of `trees`, numbered from `first_iteration`."""
        blocks = self._blocks.filter(col("dataset").isin(*datasets)).drop("row_key")
        unpack_clicks = partial(kernels.clicks_of_blocks, trees=self._unstored)
        return Margins(blocks, self._n_clicks, unpack_clicks, trees, first_iteration)

    def _store(self, blocks: DataFrame) -> None:
        with self._files.pop_all():
            store = self._files.enter_context(scratch_tables(self._spark))
            self._blocks = store(blocks, **_BLOCK_WRITE_OPTIONS).persist()
            self._files.callback(self._blocks.unpersist)
        self._train = self._blocks.filter(col("dataset") == TRAIN)
        self._n_partitions = self._train.rdd.getNumPartitions()


def _apply_kernel(rows: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Apply `kernel` with `mapInArrow`, preserving the `_copies` column if present."""
    return rows.mapInArrow(
        kernel, schema + ", _copies binary" * ("_copies" in rows.columns)
    )


def _repartition_round_robin(blocks: DataFrame, n_clicks: int) -> DataFrame:
    """Distribute blocks round-robin. `repartition`'s random offsets can leave partitions empty."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = _task_count(n_clicks, cores)
    partition_id = "spark_partition_id()"
    offset = f"{partition_id} * {n_tasks}L div {cores} + {partition_id} div {cores}"
    row_index = f"monotonically_increasing_id() % {1 << 33}"
    assigned_df = blocks.withColumn(
        "task", expr(f"int(({offset} + {row_index}) % {n_tasks})")
    )
    return assigned_df.repartitionById(n_tasks, col("task")).drop("task")


def _task_count(n_clicks: int, cores: int) -> int:
    full_wave_tasks = cores * math.ceil(n_clicks / (cores * _MAX_TASK_CLICKS))
    return max(1, min(full_wave_tasks, n_clicks // _MIN_TASK_CLICKS))


def _numeric_edges(
    train_df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute fewer than `n_bins` edges per column, reserving the last bin for nulls."""
    edges: dict[str, set[float]] = {column: set() for column in columns}
    if columns:
        for row in (
            bin_edges(train_df, columns, n_bins - 1).filter("NOT isnan(edge)").collect()
        ):
            edges[row.feature].add(row.edge)
    return {column: sorted(values) for column, values in edges.items()}
