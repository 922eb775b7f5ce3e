"""Data quality checks for the logs and their splits. Review these before relying on features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    try_divide,
    when,
)

from clickspark.functions.columns import all_not_null
from clickspark.functions.labels import label_counts
from clickspark.functions.times import epoch_micros, to_seconds
from clickspark.operators.lookups import unpivot_features
from clickspark.operators.slicing import Slices
from clickspark.operators.splits import (
    date_split,
    in_split,
    extend_with_test_split,
    pool_logs,
    position_split,
)
from clickspark.operators.windows import RunningTotal, with_features
from clickspark.schema import (
    CATEGORIES,
    CLICK_COLUMNS,
    CODES,
    LABEL,
    LABELLED,
    SOURCES,
    SPLITS,
    TEST,
    TRAIN,
    VALID,
)
from clickspark.sources.literals import fill_missing_rows

DRIFT_FEATURES = ("ip", *CATEGORIES)
DROPPED = "dropped"


def log_quality(pooled_df: DataFrame) -> DataFrame:
    """Count rows with nulls, duplicate rows and late-arriving rows in each log."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    counts_df = (
        pooled_df.groupBy("source", *CLICK_COLUMNS, LABEL)
        .count()
        .groupBy("source")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(~all_not_null(CODES)).alias("n_null_code"),
            count_rows_where(isnull("click_time")).alias("n_null_time"),
            count_rows_where(isnull(LABEL) & (col("source") == LABELLED)).alias(
                "n_null_label"
            ),
            (F.sum("count") - count("*")).alias("n_repeats"),
        )
    )
    event_times_df = pooled_df.select("source", "id", epoch_micros().alias("time"))
    running_max_time = RunningTotal("latest", ("source",), "time", F.max)
    lateness_df = (
        with_features(
            event_times_df,
            [running_max_time],
            Slices.of(event_times_df, ["source"], ["id"]),
        )
        .groupBy("source")
        .agg(
            expr("count_if(time < latest)").alias("n_late"),
            to_seconds(expr("max(latest - time)")).alias("max_late_sec"),
        )
    )
    return fill_missing_rows(
        counts_df.join(lateness_df, "source"), source=SOURCES
    ).fillna(0)


def split_sizes(labelled_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Return each split's size, class balance and time range for the staged and pooled plans."""
    split_by_scheme = {
        "staged": extend_with_test_split(
            coalesce(date_split(scoring_df), lit(DROPPED))
        ),
        "pooled": extend_with_test_split(position_split(labelled_df, id_column="id")),
    }
    sizes_df = (
        pool_logs(labelled_df, scoring_df)
        .withColumns(split_by_scheme)
        .unpivot(["click_time", LABEL], list(split_by_scheme), "scheme", "split")
        .groupBy("scheme", "split")
        .agg(
            count("*").alias("n_rows"),
            *label_counts(),
            F.min("click_time").alias("first_click"),
            F.max("click_time").alias("last_click"),
        )
    )
    return (
        fill_missing_rows(
            sizes_df, scheme=list(split_by_scheme), split=(*SPLITS, DROPPED)
        )
        .filter((col("scheme") == "staged") | ~in_split(DROPPED))
        .fillna(0)
    )


def unseen_values(
    splits_df: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Count, per feature, the validation and test rows whose value is null or unseen in train."""
    is_unseen = "feature_value IS NOT NULL AND n_train = 0 AND n_here > 0"
    report_df = (
        _value_counts_vs_train(splits_df, features)
        .groupBy("split", "feature")
        .agg(
            F.sum("n_here").alias("n_rows"),
            expr("sum(n_here) FILTER (WHERE feature_value IS NULL)").alias("n_null"),
            expr(f"sum(n_here) FILTER (WHERE {is_unseen})").alias("n_unseen_rows"),
            expr(f"count_if({is_unseen})").alias("n_unseen_values"),
        )
    )
    return fill_missing_rows(report_df, split=(VALID, TEST), feature=features).fillna(0)


def split_drift(
    splits_df: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Measure each feature's drift from train in the validation and test splits.

    Reports the total variation distance and the largest change in a value's relative frequency.
    """
    sizes = dict.fromkeys(SPLITS, 0) | dict(
        splits_df.groupBy("split").count().collect()
    )
    split_size = when(in_split(VALID), sizes[VALID]).otherwise(sizes[TEST])
    shift = F.abs(
        try_divide("n_train", lit(sizes[TRAIN])) - try_divide("n_here", split_size)
    )
    total_variation = F.sum(shift) / 2
    report_df = (
        _value_counts_vs_train(splits_df, features)
        .groupBy("split", "feature")
        .agg(
            when(total_variation > 1, 1.0).otherwise(total_variation).alias("distance"),
            F.max(shift).alias("max_shift"),
        )
    )
    return fill_missing_rows(report_df, split=(VALID, TEST), feature=features)


def _value_counts_vs_train(splits_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each value, including null, in validation and test (`n_here`) alongside train."""
    return (
        unpivot_features(splits_df, features, "split")
        .groupBy("feature", "feature_value")
        .agg(
            count_if(in_split(TRAIN)).alias("n_train"),
            *(count_if(in_split(split)).alias(split) for split in (VALID, TEST)),
        )
        .unpivot(
            ["feature", "feature_value", "n_train"], [VALID, TEST], "split", "n_here"
        )
    )
