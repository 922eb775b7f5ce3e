"""Jobs that score with the model in `model_nodes` and evaluate it on the labelled log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickspark.functions.labels import is_label_known, sigmoid
from clickspark.functions.times import with_time_parts
from clickspark.models import imported
from clickspark.models.explanation import with_odds_factors
from clickspark.models.trees import Trees
from clickspark.operators import ranking
from clickspark.operators.slicing import repartition_small_scan
from clickspark.operators.splits import in_split, position_split
from clickspark.schema import CODES, LABEL, TRAIN, VALID
from clickspark.sources.literals import literal_table, fill_missing_rows
from clickspark.sources.logs import read_input
from clickspark.sources.submission import check_submission, write_submission
from clickspark.sources.tables import Workspace

_COUNT_COLUMNS = ["n_positive", "n_negative"]


def imported_model_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the scoring log, write the submission, and check that it has one score per click."""
    workspace = Workspace(spark, work_dir)
    clicks = read_input(spark, data_dir, "scoring_log")
    scores = workspace.table("scores").replace(
        _compute_scores(clicks, _trees(spark, data_dir))
    )
    check_submission(write_submission(scores, workspace), clicks)
    return scores


def explain_click_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's multiplicative contribution to the odds of every scoring click."""
    trees = _trees(spark, data_dir)
    features = (*CODES, "hour", "minute")
    clicks = with_time_parts(
        repartition_small_scan(read_input(spark, data_dir, "scoring_log"), "click_id")
    )
    background = with_time_parts(
        repartition_small_scan(read_input(spark, data_dir, "labelled_log"), "row_id")
    )
    return with_odds_factors(clicks, trees, background, features).select(
        "click_id",
        sigmoid(trees.margin()).alias("score"),
        "base_odds",
        *(f"{feature}_factor" for feature in features),
    )


def imported_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact training and validation AUC and log loss after each boosting iteration."""
    trees = _trees(spark, data_dir)
    keys = [
        (iteration, split)
        for iteration in range(1, len(trees) + 1)
        for split in (TRAIN, VALID)
    ]
    history = imported.iteration_history(_read_labelled_splits(spark, data_dir), trees)
    expected = literal_table(spark, keys, "iteration int, split string")
    return expected.join(history, expected.columns, "left")


def imported_model_early_stop(
    spark: SparkSession, data_dir: str, patience: int = 5
) -> DataFrame:
    """Score with the best iteration found by early stopping on validation AUC."""
    trees = _trees(spark, data_dir)
    validation_df = _read_labelled_splits(spark, data_dir).filter(in_split(VALID))
    best_iteration, auc = imported.find_best_iteration(validation_df, trees, patience)
    return _compute_scores(
        read_input(spark, data_dir, "scoring_log"), trees.first(best_iteration)
    ).select(
        "click_id",
        lit(best_iteration).alias("best_iteration"),
        lit(auc).cast("double").alias("valid_auc"),
        LABEL,
    )


def imported_model_feature_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's split nodes, their visits by scoring clicks, and visits with nulls."""
    clicks = repartition_small_scan(
        read_input(spark, data_dir, "scoring_log"), "click_id"
    )
    return imported.feature_usage(clicks, _trees(spark, data_dir))


def imported_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC on the training and validation splits."""
    report = ranking.roc_auc(
        _compute_split_margins(spark, data_dir), "margin", ["split"]
    )
    return fill_missing_rows(report, split=(TRAIN, VALID)).fillna(0, _COUNT_COLUMNS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate training and validation AUC to within 0.005 from a histogram of the margins."""
    report = ranking.approx_roc_auc(
        _compute_split_margins(spark, data_dir), "margin", ["split"]
    )
    return (
        fill_missing_rows(report, split=(TRAIN, VALID))
        .fillna(0, _COUNT_COLUMNS)
        .withColumnRenamed("auc", "approx_auc")
    )


def imported_model_auc_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per channel to find traffic that the model ranks poorly."""
    clicks = _compute_labelled_margins(spark, data_dir).filter("channel IS NOT NULL")
    return ranking.roc_auc(clicks, "margin", ["channel"])


def imported_model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report true positives, false positives and precision per margin, for threshold selection."""
    return ranking.roc_curve(_compute_labelled_margins(spark, data_dir), "margin")


def imported_model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with observed attribution by score decile, highest first."""
    return ranking.lift_by_decile(
        _compute_labelled_margins(spark, data_dir), "margin", "row_id"
    )


def _trees(spark: SparkSession, data_dir: str) -> Trees:
    return Trees.from_table(read_input(spark, data_dir, "model_nodes"))


def _compute_scores(clicks: DataFrame, trees: Trees) -> DataFrame:
    margins = imported.with_margin(repartition_small_scan(clicks, "click_id"), trees)
    return margins.select("click_id", sigmoid(col("margin")).alias(LABEL))


def _compute_labelled_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    log = repartition_small_scan(
        read_input(spark, data_dir, "labelled_log").filter(is_label_known()), "row_id"
    )
    return imported.with_margin(log, _trees(spark, data_dir))


def _read_labelled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_input(spark, data_dir, "labelled_log")
    return repartition_small_scan(
        log.withColumn("split", position_split(log)).filter(is_label_known()), "row_id"
    )


def _compute_split_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return imported.with_margin(
        _read_labelled_splits(spark, data_dir), _trees(spark, data_dir)
    )
