"""Binning for categorical predictors, whose cardinality may be too high to split on directly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from clickspark.operators.lookups import unpivot_features, join_feature_lookups
from clickspark.operators.slicing import with_bucket_index
from clickspark.sources.literals import literal_table
from clickspark.sources.scratch import materialize

BINS_SCHEMA = "feature string, feature_value bigint, bin int"


def bin_column(predictor: str) -> str:
    """Return the name of a categorical predictor's encoded column."""
    return f"{predictor}_bin"


def fit_bins(
    train_df: DataFrame,
    predictors: Sequence[str],
    max_bins: int,
    weight_col: str | None = None,
) -> DataFrame:
    """Assign a `bin` to every non-null training value.

    Materialize the result before use, as it is read once per predictor.

    Values are ranked by descending frequency, with ties going to the smaller value. The top
    `max_bins - 2` get their own bin and the rest share an overflow bin. The last bin is reserved
    for null and unseen values. `weight_col` holds the number of rows each input row represents.
    """
    if not predictors:
        return literal_table(train_df.sparkSession, [], BINS_SCHEMA)
    overflow_bin = max_bins - 2
    keys = ["feature", "feature_value"]
    values = unpivot_features(
        train_df, predictors, *([weight_col] if weight_col else [])
    ).dropna()
    n_rows = F.sum(weight_col) if weight_col else count("*")
    counts = materialize(values.groupBy(*keys).agg(n_rows.alias("count")))
    frequency_window = Window.partitionBy("feature").orderBy(
        desc("count"), "feature_value"
    )
    # Spark also applies this filter before the window's shuffle, so no task sorts a whole column,
    # and at most `max_bins` rows per predictor are broadcast.
    top_values = counts.select(
        *keys, row_number().over(frequency_window).alias("rank")
    ).filter(col("rank") <= overflow_bin)
    return counts.join(broadcast(top_values), keys, "left").select(
        *keys, coalesce(col("rank") - 1, lit(overflow_bin)).alias("bin")
    )


def with_bins(
    df: DataFrame,
    bins: DataFrame,
    predictors: Sequence[str],
    max_bins: int,
    key_columns: Sequence[str],
) -> DataFrame:
    """Add `<predictor>_bin` columns. `bins` must have been fitted with the same `max_bins`."""
    return join_feature_lookups(df, bins, predictors, key_columns).withColumns(
        {
            name: coalesce(name, lit(max_bins - 1))
            for name in map(bin_column, predictors)
        }
    )


def with_numeric_bins(
    df: DataFrame, edges: Mapping[str, Sequence[float]], max_bins: int
) -> DataFrame:
    """Add `<predictor>_bin`, the number of bin edges below the value. Nulls get the last bin."""
    for name, sorted_edges in edges.items():
        df = with_bucket_index(df, bin_column(name), col(name), sorted_edges, "double")
        non_null_bin = when(isnotnull(name), col(bin_column(name)))
        df = df.withColumn(bin_column(name), non_null_bin.otherwise(max_bins - 1))
    return df
