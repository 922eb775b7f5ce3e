"""Feature reports: summary statistics, univariate AUC and data leakage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from clickspark.functions.labels import is_negative, is_positive, is_label_known
from clickspark.operators.lookups import unpivot_features
from clickspark.operators.ranking import auc_from_counts, roc_auc
from clickspark.operators.rates import daily_rates, with_fallback_rate
from clickspark.operators.splits import in_split
from clickspark.operators.windows import Gaps, WindowFeature
from clickspark.plans.pooled import FEATURE_COLUMNS, FEATURES, with_pooled_features
from clickspark.schema import CATEGORIES, LABEL, LABELLED, TRAIN, VALID
from clickspark.sources.literals import fill_missing_rows
from clickspark.sources.scratch import materialize


def feature_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the mean, min, max and null fraction of each numeric feature."""

    def build_profile(feature: str) -> Column:
        value = col(feature).cast("double")
        return struct(
            lit(feature).alias("feature"),
            avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value.isNull().cast("int")).alias("null_share"),
        )

    return df.agg(array(*map(build_profile, features)).alias("profiles")).select(
        inline("profiles")
    )


def feature_auc(
    df: DataFrame, features: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Compute each feature's univariate AUC over rows with a known label and a non-null value.

    An AUC far below 0.5 is as useful to a tree as one far above. See `roc_auc` for `n_rows`.
    """
    values_df = unpivot_features(df.filter(is_label_known()), features, LABEL).dropna()
    n_values = len(features) * (df.count() if n_rows is None else n_rows)
    report_df = roc_auc(values_df, "feature_value", ["feature"], n_values).selectExpr(
        "feature", "n_positive + n_negative AS n_rows", "auc"
    )
    return fill_missing_rows(report_df, feature=features).fillna(0, ["n_rows"])


def rate_auc(splits_df: DataFrame, features: Sequence[str] = CATEGORIES) -> DataFrame:
    """Compute each attribution rate's train and validation AUC; the gap indicates overfitting.

    Clicks with the same feature value share a score, so rates are never joined back to the clicks.
    """
    counts_by_split = {
        split: struct(
            count_if(in_split(split) & is_positive()).alias("n_positive"),
            count_if(in_split(split) & is_negative()).alias("n_negative"),
        )
        for split in (TRAIN, VALID)
    }
    train_rate = try_divide(
        counts_by_split[TRAIN]["n_positive"], count_if(in_split(TRAIN))
    )
    rates_df = (
        unpivot_features(
            splits_df.filter(in_split(*counts_by_split)), features, "split", LABEL
        )
        .groupBy("feature", "feature_value")
        .agg(
            when(col("feature_value").isNotNull(), train_rate).alias("rate"),
            *(counts.alias(split) for split, counts in counts_by_split.items()),
        )
    )
    scored_df = (
        with_fallback_rate(materialize(rates_df))
        .withColumn("rate", coalesce("rate", "fallback_rate"))
        .unpivot(["feature", "rate"], list(counts_by_split), "split", "labels")
        .select("feature", "split", "rate", "labels.*")
    )
    report_df = auc_from_counts(scored_df, "rate", ["feature", "split"])
    return fill_missing_rows(
        report_df, feature=features, split=list(counts_by_split)
    ).fillna(0, ["n_positive", "n_negative"])


def daily_rate_auc(
    log_df: DataFrame, features: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute daily AUC per attribution rate, fitted on prior dates. The first date is omitted."""
    rates_df = daily_rates(log_df, lit(True), features).filter("n_train > 0")
    return auc_from_counts(
        rates_df, "rate", ["click_date", "feature", "n_train"]
    ).selectExpr(
        "click_date", "feature", "n_train", "n_positive + n_negative AS n_valid", "auc"
    )


def pooling_leakage(pooled_df: DataFrame) -> DataFrame:
    """Count, per pooled feature, the labelled rows whose value the scoring log changes or fills.

    Adding `source` to a feature's partition keys is equivalent to computing it on the labelled
    log alone, so both versions share a single shuffle.
    """
    features_df = with_pooled_features(
        pooled_df, [*FEATURES, *map(_to_per_source_feature, FEATURES)]
    )

    def count_differences(column: str) -> Column:
        pooled_value = col(column)
        unpooled_value = col(_unpooled_column_name(column))
        return struct(
            lit(column).alias("feature"),
            count_if(~pooled_value.eqNullSafe(unpooled_value)).alias("n_changed"),
            count_if(pooled_value.isNotNull() & unpooled_value.isNull()).alias(
                "n_filled"
            ),
        )

    return (
        features_df.filter(col("source") == LABELLED)
        .agg(array(*map(count_differences, FEATURE_COLUMNS)).alias("differences"))
        .select(inline("differences"))
    )


def _unpooled_column_name(column: str) -> str:
    return f"{column}_alone"


def _to_per_source_feature(feature: WindowFeature) -> WindowFeature:
    unpooled = replace(
        feature,
        name=_unpooled_column_name(feature.name),
        keys=(*feature.keys, "source"),
    )
    if isinstance(unpooled, Gaps):
        return replace(
            unpooled,
            previous=_unpooled_column_name(unpooled.previous),
            following=_unpooled_column_name(unpooled.following),
        )
    return unpooled
