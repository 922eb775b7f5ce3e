"""Ranking metrics for click attribution scores: AUC, the ROC curve and lift.

All three need running counts in score order, and none sorts all scores in one task. For the AUC,
rows are first aggregated by score, which removes ties. Each group's scores are then split into
slices, and running counts are computed within each slice and across the slice totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, try_divide

from clickspark.functions.columns import sum_columns
from clickspark.functions.labels import (
    is_label_known,
    label_counts,
    count_attributed,
    sigmoid,
)
from clickspark.operators.positions import with_row_number
from clickspark.operators.slicing import (
    SLICE,
    Slices,
    repartition_by_row_count,
    session_for_row_count,
)
from clickspark.operators.windows import RunningTotal, with_features
from clickspark.schema import LABEL
from clickspark.session import bind_to_session, session_with_conf
from clickspark.sources.logs import with_small_scans
from clickspark.sources.scratch import materialize

_COUNT_COLUMNS = ("n_positive", "n_negative")
# The pair count would overflow BIGINT on a large log. As a double it is exact to 15 digits.
_PAIR_COUNT_EXPR = "double(n_positive) * n_negative"
# Limit AQE partition coalescing: counts take about ten times their shuffle size in a hash table.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

# Number of histogram buckets per factor of e for the approximate AUC.
_BANDS = 256


def score_counts(
    rows: DataFrame, score: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `n_positive` and `n_negative` per distinct `score`, for rows with a known label."""
    return (
        rows.filter(is_label_known())
        .groupBy(*group_cols, col(score).alias("score"))
        .agg(*label_counts())
    )


def roc_auc(
    rows: DataFrame,
    score: str,
    group_cols: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact `auc` for each group.

    The AUC is the probability that a positive scores higher than a negative, with ties counting
    half. It is null unless both labels occur and no score is null. `n_rows` is only used to size
    partitions; pass it if the rows are expensive to count.
    """
    return _auc(_materialize_score_counts(rows, score, group_cols, n_rows), group_cols)


def auc_from_counts(
    counts: DataFrame, score: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `roc_auc` from pre-aggregated `n_positive` and `n_negative` counts."""
    totals_df = counts.groupBy(*group_cols, col(score).alias("score")).agg(
        *sum_columns(*_COUNT_COLUMNS)
    )
    return _auc(materialize(totals_df), group_cols)


def approx_roc_auc(
    rows: DataFrame,
    score: str,
    group_cols: Sequence[str] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate `roc_auc` within `tolerance`, shuffling a histogram instead of distinct scores.

    Clicks in the same bucket are treated as tied, and the histogram bounds the resulting error. In
    the rare case that the bound exceeds `tolerance`, this falls back to the exact AUC.
    """
    histogram_df = (
        rows.filter(is_label_known())
        .groupBy(*group_cols, _score_band(score).alias("band"))
        .agg(*label_counts(), (F.min(score) < F.max(score)).alias("is_mixed"))
    )
    histogram_df = materialize(histogram_df)
    error_bound_df = histogram_df.groupBy(*group_cols).agg(
        expr(f"sum({_PAIR_COUNT_EXPR} / 2) FILTER (WHERE is_mixed) AS doubtful_wins"),
        *sum_columns(*_COUNT_COLUMNS),
    )
    if not error_bound_df.filter(
        col("doubtful_wins") > expr(_PAIR_COUNT_EXPR) * tolerance
    ).isEmpty():
        return roc_auc(rows, score, group_cols)
    return _finalize_auc(
        _merge_score_runs(_with_tie_wins(histogram_df, "band"), group_cols, "band"),
        group_cols,
    )


def roc_curve(rows: DataFrame, score: str) -> DataFrame:
    """Return one ROC point per distinct score, used as an inclusive threshold, highest first."""
    points_df = _materialize_score_counts(rows, score).withColumn(
        "descending", -col("score")
    )
    n_positive, n_negative = points_df.agg(*sum_columns(*_COUNT_COLUMNS)).first()
    running_totals = [
        RunningTotal("point_no", (), "1"),
        RunningTotal("true_positives", (), "n_positive"),
        RunningTotal("false_positives", (), "n_negative"),
    ]
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return with_features(
        points_df, running_totals, Slices.of(points_df, (), ["descending"])
    ).select(
        "point_no",
        col("score").alias(score),
        true_positives,
        false_positives,
        try_divide(true_positives, lit(n_positive or 0)).alias("true_positive_rate"),
        try_divide(false_positives, lit(n_negative or 0)).alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("precision_share"),
    )


def lift_by_decile(rows: DataFrame, margin: str, id_column: str) -> DataFrame:
    """Compute the attribution rate, mean score and lift per decile, highest margins first."""
    labelled_df = materialize(
        rows.filter(is_label_known()).select(
            (-col(margin)).alias("descending"), id_column, LABEL
        )
    )
    n_rows, n_positive = labelled_df.agg(count("*"), count_attributed()).first()
    overall_rate = n_positive / n_rows if n_rows else 0.0
    return (
        with_row_number(labelled_df, ["descending", id_column])
        .groupBy(
            expr(f"int(10 * row_position div {max(n_rows, 1)} + 1)").alias("decile")
        )
        .agg(
            count("*").alias("n_clicks"),
            count_attributed(),
            avg(LABEL).alias("attribution_rate"),
            avg(sigmoid(-col("descending"))).alias("mean_score"),
        )
        .withColumn("lift", try_divide("attribution_rate", lit(overall_rate)))
    )


def _materialize_score_counts(
    rows: DataFrame,
    score: str,
    group_cols: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Materialize `score_counts`, keeping partitions small even if every score is distinct."""
    spark = rows.sparkSession
    n_rows = rows.count() if n_rows is None else n_rows
    tuned_spark = session_with_conf(
        session_for_row_count(with_small_scans(spark), n_rows), _SMALL_PARTITION_CONF
    )
    return bind_to_session(
        spark,
        materialize(
            bind_to_session(tuned_spark, score_counts(rows, score, group_cols))
        ),
    )


def _auc(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    slices = Slices.of(counts, group_cols, ["score"])
    scores_df = _with_tie_wins(
        repartition_by_row_count(
            slices.assign(counts), slices.n_rows, SLICE, *group_cols
        ),
        "score",
    )
    return _finalize_auc(
        _merge_score_runs(
            _merge_score_runs(scores_df, [SLICE, *group_cols], "score"),
            group_cols,
            SLICE,
        ),
        group_cols,
    )


def _score_band(score: str) -> Column:
    # Log-scale buckets suit rates, margins and seconds alike, and need no scan of the data.
    return expr(f"floor(signum(`{score}`) * log1p(abs(`{score}`) * 1e9) * {_BANDS})")


def _with_tie_wins(counts: DataFrame, score: str) -> DataFrame:
    """Add `wins`, counting each tied positive-negative pair as half, and flag null scores."""
    return counts.selectExpr(
        "*", f"{_PAIR_COUNT_EXPR} / 2 AS wins", f"`{score}` IS NULL AS unscored"
    )


def _merge_score_runs(
    runs_df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Merge each group's score ranges, ranking positives above all negatives in lower ranges."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn("beaten", F.sum("n_negative").over(preceding_window))
        .groupBy(*group_cols)
        .agg(
            *sum_columns(*_COUNT_COLUMNS),
            expr("sum(wins + double(n_positive) * coalesce(beaten, 0)) AS wins"),
            expr("bool_or(unscored) AS unscored"),
        )
    )


def _finalize_auc(totals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return totals_df.select(
        *group_cols,
        *(expr(f"coalesce({column}, 0) AS {column}") for column in _COUNT_COLUMNS),
        expr(f"if(unscored, NULL, try_divide(wins, {_PAIR_COUNT_EXPR})) AS auc"),
    )
