"""Window features that are exact over groups of any size and share one shuffle.

Rows are shuffled once, by group and slice (see `slicing`). A group that fits in one slice needs
only a regular window. For a skewed group that spans several slices, each feature first aggregates
the slices into a few *handover* rows, which carry cross-slice state: the group total, the clicks
adjacent to the slice, or the running count. These rows are unioned with the input before the
shuffle and filtered out afterwards.

A feature is null for any row with a null in its grouping keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    sequence,
    size,
    struct,
    when,
)

from clickspark.functions.columns import all_not_null, indicator
from clickspark.functions.times import epoch_micros, to_seconds
from clickspark.operators.slicing import SLICE, Slices, repartition_by_row_count
from clickspark.session import bind_to_session, session_with_conf
from clickspark.sources.logs import with_small_scans
from clickspark.sources.scratch import MaterializeFn, materialize, scratch_tables

_IS_INPUT = "_is_input"
_START = Window.unboundedPreceding
# Writing and reading a cache costs more than computing a feature, so cache features in batches.
_FEATURES_PER_CACHE = 2
# A cache is read only a few times, and compressing it would cost more than computing its features.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# An aggregate function that can also merge its own partial results: `F.sum`, `F.min` or `F.max`.
AggregateFn = Callable[[Column], Column]


@dataclass(frozen=True)
class WindowFeature(ABC):
    """Base class for features that add one or more columns computed over rows grouped by `keys`."""

    name: str
    keys: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that the feature adds."""
        return (self.name,)

    @property
    def sort_keys(self) -> tuple[str, ...]:
        """The partition columns of the feature's first window."""
        return self.keys

    @abstractmethod
    def handover(self, skewed_df: DataFrame, slices: Slices) -> DataFrame:
        """Build the rows that carry cross-slice state to each slice of a skewed group."""

    @abstractmethod
    def attach(self, rows: DataFrame, slices: Slices) -> DataFrame:
        """Add the feature columns to the union of input rows and all features' handover rows."""

    @property
    def _handed(self) -> str:
        return f"_handed_{self.name}"

    def _within_slice(self, slices: Slices, *extra_keys: str | Column) -> WindowSpec:
        return Window.partitionBy(
            *slices.keys, SLICE, *_other_keys(self.keys, slices), *extra_keys
        )

    def _across_slices(self) -> WindowSpec:
        # Used on one row per slice, so a partition has at most `MAX_SLICES` rows.
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _if_grouped(self, value: Column) -> Column:
        return when(all_not_null(self.keys), value)


def with_features(
    rows: DataFrame, features: Sequence[WindowFeature], slices: Slices
) -> DataFrame:
    """Add the features in one shuffle. Each feature's keys must include `slices.keys`.

    If any group is split, `rows` is reread to build the handover rows, so it should be a plain scan.
    """
    combined_df = _partition_by_slice(
        rows, features, slices, _materialize_with_small_scans
    )
    for feature in order_for_sort_reuse(features, slices.keys):
        combined_df = _attach_feature(combined_df, feature, slices)
    feature_columns = [column for feature in features for column in feature.columns]
    return combined_df.filter(_IS_INPUT).select(*rows.columns, *feature_columns)


def order_for_sort_reuse(
    features: Sequence[WindowFeature], common_keys: Sequence[str]
) -> list[WindowFeature]:
    """Order features so that a window whose keys are a prefix of the previous sort can reuse it."""
    return sorted(
        features,
        key=lambda f: [k for k in f.sort_keys if k not in common_keys],
        reverse=True,
    )


def iter_feature_steps(
    rows: DataFrame, features: Sequence[WindowFeature], slices: Slices
) -> Iterator[DataFrame]:
    """Yield the DataFrame after adding each feature, using one shuffle in total.

    Write each result before requesting the next. The shuffled partitions stay cached, and are
    recomputed if the executor holding them is lost.
    """
    columns, cached_dfs = rows.columns, []
    with scratch_tables(with_small_scans(rows.sparkSession)) as store:
        spark = session_with_conf(rows.sparkSession, _UNCOMPRESSED_CACHE_CONF)
        combined_df = _partition_by_slice(
            bind_to_session(spark, rows), features, slices, store
        )
        try:
            for index, feature in enumerate(features):
                if index % _FEATURES_PER_CACHE == 0:
                    for batch_feature in features[index : index + _FEATURES_PER_CACHE]:
                        combined_df = _attach_feature(
                            combined_df, batch_feature, slices
                        )
                    if feature is not features[-1]:
                        cached_dfs.append(combined_df.persist())
                columns = [*columns, *feature.columns]
                yield combined_df.filter(_IS_INPUT).select(*columns)
                if len(cached_dfs) > 1:
                    cached_dfs.pop(0).unpersist()
        finally:
            for cached_df in cached_dfs:
                cached_df.unpersist()


def _materialize_with_small_scans(rows: DataFrame) -> DataFrame:
    return materialize(bind_to_session(with_small_scans(rows.sparkSession), rows))


def _attach_feature(
    combined_df: DataFrame, feature: WindowFeature, slices: Slices
) -> DataFrame:
    """Add the feature's columns and drop its handover column."""
    return feature.attach(combined_df, slices).drop(feature._handed)


def _partition_by_slice(
    rows: DataFrame,
    features: Sequence[WindowFeature],
    slices: Slices,
    store: MaterializeFn,
) -> DataFrame:
    """Union the input with every feature's handover rows and repartition by group and slice."""
    for feature in features:
        if not set(slices.keys) <= set(feature.keys):
            raise ValueError(
                f"{feature.name} must be grouped by at least {slices.keys}"
            )
    sliced_df = slices.assign(rows)
    combined_df = sliced_df.withColumn(_IS_INPUT, lit(True))
    skewed_df = sliced_df.filter(slices.is_cut())
    # Materialize the skewed groups to avoid rescanning the whole input for each handover.
    if slices.cuts and len(features) > 1:
        skewed_df = store(skewed_df)
    for feature in features:
        handover_df = feature.handover(
            skewed_df.filter(all_not_null(feature.keys)), slices
        )
        combined_df = combined_df.unionByName(handover_df, allowMissingColumns=True)
    return repartition_by_row_count(combined_df, slices.n_rows, *slices.keys, SLICE)


@dataclass(frozen=True)
class GroupTotal(WindowFeature):
    """Aggregate of the SQL expression `value` over the whole group."""

    value: str
    fold: AggregateFn = F.sum

    def handover(self, skewed_df: DataFrame, slices: Slices) -> DataFrame:
        partials_df = skewed_df.groupBy(*self.keys, SLICE).agg(
            self.fold(expr(self.value)).alias(self._handed)
        )
        window = Window.partitionBy(*self.keys)
        return partials_df.withColumn(
            self._handed, self.fold(col(self._handed)).over(window)
        )

    def attach(self, rows: DataFrame, slices: Slices) -> DataFrame:
        window = self._within_slice(slices)
        total = coalesce(
            F.max(self._handed).over(window),
            self.fold(_mask_non_input(self.value)).over(window),
        )
        return rows.withColumn(self.name, self._if_grouped(total))


@dataclass(frozen=True)
class BucketTotals(GroupTotal):
    """A `GroupTotal` whose last key is a time bucket index, plus lagged bucket totals.

    `earlier` names the output columns for lags 1, 2 and so on. Each holds the total of the bucket
    at exactly that offset, or null if that bucket is empty.
    """

    earlier: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.name, *self.earlier)

    def handover(self, skewed_df: DataFrame, slices: Slices) -> DataFrame:
        *series_keys, bucket = self.keys
        lag = col("_back")
        # Emit a null placeholder for each lagged bucket so that the slice receives its total.
        exploded_df = skewed_df.withColumn(
            "_back", explode(sequence(lit(0), lit(len(self.earlier))))
        ).select(
            *series_keys,
            SLICE,
            (col(bucket) - lag).alias(bucket),
            when(lag == 0, expr(self.value)).alias("_part"),
        )
        return GroupTotal(self.name, self.keys, "_part", self.fold).handover(
            exploded_df, slices
        )

    def attach(self, rows: DataFrame, slices: Slices) -> DataFrame:
        *series_keys, bucket = self.keys
        extra_keys = _other_keys(series_keys, slices)
        bucket_window = Window.partitionBy(*slices.keys, SLICE, *extra_keys).orderBy(
            bucket
        )
        lagged_totals = {}
        for lag, name in enumerate(self.earlier, 1):
            # An expanding frame buffers no rows; a sliding frame would hold a bucket in memory.
            frame = bucket_window.rangeBetween(_START, -lag)
            is_exact_lag = last(bucket).over(frame) == col(bucket) - lag
            lagged_totals[name] = when(is_exact_lag, last(self.name).over(frame))
        return super().attach(rows, slices).withColumns(lagged_totals)


@dataclass(frozen=True)
class DistinctCount(WindowFeature):
    """Exact count of distinct non-null values of the column `of` over the whole group.

    Each slice collects its values into a set, so use this for low-cardinality columns, not IDs.
    """

    of: str

    def handover(self, skewed_df: DataFrame, slices: Slices) -> DataFrame:
        # `collect_set` makes Spark sort its input, so deduplicate the rows first.
        return (
            skewed_df.select(*dict.fromkeys([*self.keys, SLICE, self.of]))
            .distinct()
            .groupBy(*self.keys)
            .agg(
                count_distinct(self.of).alias(self._handed),
                collect_set(SLICE).alias(SLICE),
            )
            .withColumn(SLICE, explode(SLICE))
        )

    def attach(self, rows: DataFrame, slices: Slices) -> DataFrame:
        window = self._within_slice(slices)
        count_in_slice = size(collect_set(_mask_non_input(self.of)).over(window))
        count = coalesce(F.max(self._handed).over(window), count_in_slice)
        return rows.withColumn(self.name, self._if_grouped(count))


@dataclass(frozen=True)
class Gaps(WindowFeature):
    """Seconds between a click and the previous and next clicks, ordered by `slices.order`.

    The `previous` column is signed, so an out-of-order click has a negative gap. The `following`
    column is an absolute value. Each is null if the group has no such click. Set either name to
    None to omit that column.
    """

    previous: str | None = "prev_click_sec"
    following: str | None = "next_click_sec"
    time: str = "click_time"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(name for name in (self.previous, self.following) if name)

    def handover(self, skewed_df: DataFrame, slices: Slices) -> DataFrame:
        order_columns = [column for column in slices.order if column not in self.keys]
        click = struct(*order_columns, epoch_micros(self.time).alias(self._handed))
        endpoints_df = (
            skewed_df.filter(col(self.time).isNotNull())
            .groupBy(*self.keys, SLICE)
            .agg(F.min(click).alias("_first"), F.max(click).alias("_last"))
        )
        window = self._across_slices()
        neighbours = array(F.lag("_last").over(window), lead("_first").over(window))
        return endpoints_df.withColumn("_neighbours", neighbours).select(
            *self.keys, SLICE, inline("_neighbours")
        )

    def attach(self, rows: DataFrame, slices: Slices) -> DataFrame:
        micros = col("_micros")
        window = self._within_slice(slices, "_is_timed").orderBy(*slices.order)
        gaps = {
            self.previous: micros - F.lag(micros).over(window),
            self.following: F.abs(lead(micros).over(window) - micros),
        }
        input_micros = when(col(_IS_INPUT), epoch_micros(self.time))
        return (
            rows.withColumn("_micros", coalesce(self._handed, input_micros))
            .withColumn("_is_timed", micros.isNotNull())
            .withColumns(
                {
                    name: self._if_grouped(to_seconds(gaps[name]))
                    for name in self.columns
                }
            )
            .drop("_micros", "_is_timed")
        )


@dataclass(frozen=True)
class RunningTotal(WindowFeature):
    """Cumulative aggregate of the SQL expression `value` per group, including the current row."""

    value: str
    fold: AggregateFn = F.sum

    def handover(self, skewed_df: DataFrame, slices: Slices) -> DataFrame:
        partials_df = skewed_df.groupBy(*self.keys, SLICE).agg(
            self.fold(expr(self.value)).alias(self._handed)
        )
        prior_slices = self._across_slices().rowsBetween(_START, -1)
        return partials_df.withColumn(
            self._handed, self.fold(col(self._handed)).over(prior_slices)
        )

    def attach(self, rows: DataFrame, slices: Slices) -> DataFrame:
        # Handover rows have nulls in all order columns, so they sort first.
        window = (
            self._within_slice(slices).orderBy(*slices.order).rowsBetween(_START, 0)
        )
        total = self.fold(coalesce(self._handed, _mask_non_input(self.value))).over(
            window
        )
        return rows.withColumn(self.name, self._if_grouped(total))


@dataclass(frozen=True)
class RunningDistinct(WindowFeature):
    """Cumulative count of distinct non-null `of` values per group, including the current row."""

    of: str

    @property
    def sort_keys(self) -> tuple[str, ...]:
        return (*self.keys, self.of)

    def handover(self, skewed_df: DataFrame, slices: Slices) -> DataFrame:
        first_slice = F.min(SLICE).over(Window.partitionBy(*self.keys, self._value))
        slice_values_df = (
            skewed_df.select(*self.keys, SLICE, col(self.of).alias(self._value))
            .distinct()
            .withColumn(
                "_is_new",
                indicator((col(SLICE) == first_slice) & isnotnull(self._value)),
            )
        )
        seen_df = slice_values_df.filter("_is_new = 0").drop("_is_new")
        seen_df = seen_df.withColumn(self.of, col(self._value))
        return self._new_values.handover(slice_values_df, slices).unionByName(
            seen_df, allowMissingColumns=True
        )

    def attach(self, rows: DataFrame, slices: Slices) -> DataFrame:
        # Partitioning by the original column shares the sort with features that use it as a key.
        # Their handover rows land in these partitions, but have a null `_value` and are not counted.
        value_window = self._within_slice(slices, self.of).orderBy(*slices.order)
        n_occurrences = F.count(self._value).over(value_window.rowsBetween(_START, 0))
        is_new = (n_occurrences == 1) & col(self._value).isNotNull()
        flagged_df = rows.withColumn(
            self._value, coalesce(self._value, _mask_non_input(self.of))
        ).withColumn("_is_new", indicator(is_new))
        return self._new_values.attach(flagged_df, slices).drop("_is_new")

    @property
    def _value(self) -> str:
        return f"_value_{self.name}"

    @property
    def _new_values(self) -> RunningTotal:
        return RunningTotal(self.name, self.keys, "_is_new")


def _other_keys(keys: Sequence[str], slices: Slices) -> list[str]:
    return [key for key in keys if key not in slices.keys]


def _mask_non_input(expression: str) -> Column:
    return expr(f"CASE WHEN {_IS_INPUT} THEN {expression} END")
