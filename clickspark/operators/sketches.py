"""Fixed-size sketch estimates for aggregations that would otherwise shuffle every IP address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from clickspark.functions.columns import all_not_null, array_literal, sum_columns
from clickspark.functions.times import click_date
from clickspark.schema import VISITOR
from clickspark.sources.literals import literal_table

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def channel_audience(clicks_df: DataFrame) -> DataFrame:
    """Count clicks and estimate distinct IPs and visitors per channel, by date and overall.

    The overall period, `all`, merges the daily HyperLogLog sketches to avoid a second scan.
    """
    visitor_hash = when(all_not_null(VISITOR), xxhash64(*VISITOR))
    daily_df = (
        clicks_df.filter(all_not_null(["channel", "click_time"]))
        .groupBy("channel", click_date())
        .agg(
            count("*").alias("n_clicks"),
            hll_sketch_agg("ip", _HLL_BITS).alias("ips"),
            hll_sketch_agg(visitor_hash, _HLL_BITS).alias("visitors"),
        )
    )
    periods = array(col("click_date").cast("string"), lit("all"))
    return (
        daily_df.withColumn("period", explode(periods))
        .groupBy("channel", "period")
        .agg(
            *sum_columns("n_clicks"),
            hll_sketch_estimate(hll_union_agg("ips")).alias("approx_ips"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_visitors"),
        )
    )


def heavy_hitters(clicks_df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values that make up at least `min_support` of the column's non-null rows.

    A frequent-items sketch finds a small candidate set with no false negatives. Only the candidates
    are then counted, which avoids shuffling or keeping state for every distinct value.
    """
    non_null_df = clicks_df.select(column).dropna()
    (frequent_items,) = non_null_df.freqItems([column], min_support / 2).first()
    # The sketch returns at most 2 / min_support values. All others are grouped under a null key.
    candidates_df = literal_table(
        clicks_df.sparkSession, zip(frequent_items), non_null_df.schema
    ).toDF("candidate")
    return (
        non_null_df.join(
            broadcast(candidates_df), col(column) == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias(column))
        .agg(count("*").alias("approx_clicks"))
        .withColumn("total_clicks", expr("sum(approx_clicks) OVER ()"))
        .filter(
            isnotnull(column) & (expr("approx_clicks / total_clicks") >= min_support)
        )
    )


def bin_edges(
    df: DataFrame,
    features: Sequence[str],
    n_bins: int = 100,
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate the edges between `n_bins` quantile bins for each feature with non-null values."""
    quantiles = array_literal([i / n_bins for i in range(1, n_bins)], "double")
    summaries_df = df.agg(
        array(
            *(
                struct(
                    lit(feature).alias("feature"),
                    percentile_approx(
                        col(feature).cast("double"), quantiles, int(1 / relative_error)
                    ).alias("edges"),
                    count(feature).alias("n_values"),
                )
                for feature in features
            )
        ).alias("summaries")
    )
    return (
        summaries_df.select(inline("summaries"))
        .select("feature", posexplode("edges").alias("edge_no", "edge"), "n_values")
        .withColumn("edge_no", col("edge_no") + 1)
    )
