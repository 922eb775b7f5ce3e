"""Attribution rates: target-encode each value of a column as its click conversion rate.

Rates are not smoothed, and rows with unresolved labels count towards the denominator. Null values
and values unseen in training get the fallback rate: the unweighted mean of the column's per-value
rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from clickspark.functions.labels import label_counts, count_attributed
from clickspark.functions.times import click_date
from clickspark.operators.lookups import unpivot_features, join_feature_lookups
from clickspark.operators.splits import POOLED_ORDER
from clickspark.schema import CATEGORIES, LABEL, LABELLED
from clickspark.sources.scratch import materialize


def value_rates(train_df: DataFrame, features: Sequence[str] = CATEGORIES) -> DataFrame:
    """Compute `n_rows`, `n_attributed` and `rate` for every non-null value of each feature."""
    return (
        unpivot_features(train_df, features, LABEL)
        .filter("feature_value IS NOT NULL")
        .groupBy("feature", "feature_value")
        .agg(count("*").alias("n_rows"), count_attributed())
        .withColumn("rate", expr("n_attributed / n_rows"))
    )


def with_fallback_rate(rates_df: DataFrame) -> DataFrame:
    """Add each feature's `fallback_rate`. The input is read twice."""
    fallback_df = rates_df.groupBy("feature").agg(
        avg(_to_decimal(col("rate"))).cast("double").alias("fallback_rate")
    )
    # Safe to broadcast: there is only one row per feature.
    return rates_df.join(broadcast(fallback_df), "feature")


def fit_rates(train_df: DataFrame, features: Sequence[str] = CATEGORIES) -> DataFrame:
    """Build the lookup table for `with_rates`.

    Materialize the result before use, as it is read once per feature.
    """
    return with_fallback_rate(materialize(value_rates(train_df, features)))


def with_rates(
    df: DataFrame,
    rates_df: DataFrame,
    id_columns: Sequence[str],
    features: Sequence[str] = CATEGORIES,
    with_support: bool = False,
) -> DataFrame:
    """Add `<feature>_rate` and, if `with_support` is set, its training row count `<feature>_rows`.

    Applying rates to the rows they were fitted on causes target leakage, because each rate includes
    the row's own label. Use `with_historical_rates` to avoid this.
    """
    fallback_rates = dict(
        rates_df.groupBy("feature").agg(F.max("fallback_rate")).collect()
    )
    lookup_df = rates_df.selectExpr(
        "feature", "feature_value", "rate", "n_rows AS rows"
    )
    defaults = {f"{feature}_rate": fallback_rates.get(feature) for feature in features}
    if with_support:
        defaults |= {f"{feature}_rows": 0 for feature in features}
    else:
        lookup_df = lookup_df.drop("rows")
    return join_feature_lookups(df, lookup_df, features, id_columns).withColumns(
        {column: coalesce(column, lit(value)) for column, value in defaults.items()}
    )


def daily_rates(
    clicks_df: DataFrame, is_train: Column, features: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute a `rate` per feature value (including null) and click date, fitted on earlier dates.

    Only rows matching `is_train` are used for fitting; all others must have a null label. `n_rows`,
    `n_positive` and `n_negative` count training rows on the date itself, and `n_train` counts all
    training rows before it. The log is scanned once regardless of the number of dates, and the
    windows run over daily aggregates.
    """
    dated_df = clicks_df.filter("click_time IS NOT NULL").select(
        "*", click_date(), is_train.alias("trains")
    )
    counts_df = (
        unpivot_features(dated_df, features, "click_date", "trains", LABEL)
        .groupBy("feature", "feature_value", "click_date")
        .agg(count_if("trains").alias("n_rows"), *label_counts())
    )

    def cumulative_rate(frame_end: int) -> Column:
        frame = (
            Window.partitionBy("feature", "feature_value")
            .orderBy("click_date")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        rate = try_divide(F.sum("n_positive").over(frame), F.sum("n_rows").over(frame))
        return when(col("feature_value").isNotNull(), rate)

    rates_df = materialize(
        counts_df.withColumns(
            {"before": cumulative_rate(-1), "after": cumulative_rate(0)}
        )
    )

    # A date's fallback rate also averages over values with no clicks on that date. A cumulative sum
    # of daily deltas computes it without a cross join of values and dates.
    def decimal_or_zero(rate_column: str) -> Column:
        return _to_decimal(coalesce(rate_column, lit(0.0)))

    deltas_df = rates_df.groupBy("feature", "click_date").agg(
        F.sum(decimal_or_zero("after") - decimal_or_zero("before")).alias(
            "rate_change"
        ),
        (count("after") - count("before")).alias("new_values"),
        F.sum("n_rows").alias("new_rows"),
    )
    prior_dates = (
        Window.partitionBy("feature")
        .orderBy("click_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean_rate = try_divide(
        F.sum("rate_change").over(prior_dates), F.sum("new_values").over(prior_dates)
    )
    fallback_df = deltas_df.select(
        "feature",
        "click_date",
        mean_rate.cast("double").alias("fallback_rate"),
        coalesce(F.sum("new_rows").over(prior_dates), lit(0)).alias("n_train"),
    )
    return rates_df.join(fallback_df, ["feature", "click_date"]).select(
        *counts_df.columns, "n_train", coalesce("before", "fallback_rate").alias("rate")
    )


def with_historical_rates(
    pooled_df: DataFrame, features: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Add `<feature>_rate`, fitted on labelled rows from strictly earlier dates."""
    rates_df = daily_rates(pooled_df, col("source") == LABELLED, features)
    lookup_df = materialize(
        rates_df.select("feature", "feature_value", "click_date", "rate")
    )
    dated_df = pooled_df.select("*", click_date())
    joined_df = join_feature_lookups(
        dated_df, lookup_df, features, POOLED_ORDER, also_on=["click_date"]
    )
    return joined_df.drop("click_date")


def _to_decimal(rate: Column) -> Column:
    # Decimal sums do not depend on the order of addition, so equal rates stay tied in an AUC.
    return rate.cast("decimal(26, 25)")
