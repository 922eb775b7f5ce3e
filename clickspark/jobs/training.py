"""Jobs for model training, scoring and comparison."""

from __future__ import annotations

import functools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from clickspark.functions.labels import POSITIVE_WEIGHT, sigmoid
from clickspark.functions.times import with_time_parts
from clickspark.incremental.updates import CorrectedLog
from clickspark.models import boosting, logistic, selection
from clickspark.models.calibration import fit_calibration
from clickspark.models.metrics import WEIGHTED_LOG_LOSS, Metric
from clickspark.models.settings import BoostingSettings, Predictors
from clickspark.models.stored import StoredModel
from clickspark.models.trees import Trees
from clickspark.operators.behaviour import CLICK_GAPS, DISTINCT_COUNTS
from clickspark.operators.rates import fit_rates, with_rates
from clickspark.operators.slicing import repartition_small_scan
from clickspark.operators.splits import (
    SPLIT_ROW_KEY,
    SplitDates,
    in_split,
    split_by_date,
    split_by_position,
)
from clickspark.plans.prediction import (
    Logs,
    PooledRecipe,
    Recipe,
    StagedRecipe,
    as_scoring_log,
    click_scores,
    predict,
    build_recipe,
    submit_deliveries,
    submit_lines,
    train,
)
from clickspark.plans.promotion import challenge, current_model
from clickspark.plans.staged import RATE_COLUMNS
from clickspark.plans.stages import run_stage
from clickspark.schema import CATEGORIES, LABEL, TEST, TRAIN, VALID
from clickspark.session import map_concurrently
from clickspark.sources.csv_records import LoadedClicks
from clickspark.sources.logs import input_tag, read_input, read_logs
from clickspark.sources.submission import write_submission
from clickspark.sources.tables import Workspace

PREDICTOR_GROUPS = {
    "codes": ("app", "device", "os", "channel"),
    "hour": ("hour",),
    "gaps": CLICK_GAPS.columns,
    "distinct_counts": tuple(feature.name for feature in DISTINCT_COUNTS),
}

# Shallow trees and a high learning rate for fast training.
QUICK_SETTINGS = BoostingSettings(
    learning_rate=0.2,
    max_depth=4,
    min_leaf_rows=100,
    column_share=1.0,
    positive_weight=POSITIVE_WEIGHT,
    patience=5,
)

# Test whether attribution rates alone are sufficient, and what predicts an unattributed click.
EXPERIMENTS = {
    "rates": {
        "scheme": "staged",
        "predictors": RATE_COLUMNS,
        "overrides": {"max_depth": 6},
    },
    "unattributed": {
        "scheme": "pooled",
        "label": "not_attributed",
        "valid_share": 0.2,
        "overrides": {"positive_weight": 1.0},
    },
}


def staged_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **choices: Any
) -> DataFrame:
    """Train on the staged features, score, and write the submission.

    Early stopping uses the validation date.
    `choices` accepts `label`, `predictors`, `categorical` and `overrides`; see `build_recipe`.
    """
    return _run_training(
        Workspace(spark, work_dir), data_dir, "staged", **choices
    ).drop(LABEL)


def pooled_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **choices: Any
) -> DataFrame:
    """Train on the pooled features, score, and write the submission.

    Early stopping uses the last 10% of labelled rows by default. `choices` accepts the options of
    `staged_predictions`, plus `skip_rows`, `max_rows` and `valid_share`.
    """
    return _run_training(
        Workspace(spark, work_dir), data_dir, "pooled", **choices
    ).drop(LABEL)


def all_feature_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **choices: Any
) -> DataFrame:
    """Train on the date splits with the features of both plans, score, and write the submission."""
    return _run_training(Workspace(spark, work_dir), data_dir, "all", **choices).drop(
        LABEL
    )


def configured_training_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    runs: Mapping[str, Mapping[str, Any]] = EXPERIMENTS,
) -> DataFrame:
    """Train and score several runs concurrently, using defaults for any unspecified options.

    Each run specifies a `scheme` and any of that scheme's `choices`. Its features, model, report
    and submission are written to a directory named after it. The `runs` table combines the reports.
    """
    workspace = Workspace(spark, work_dir)

    def run_experiment(name: str) -> list[DataFrame]:
        scores_df = _run_training(workspace.child(name), data_dir, **runs[name])
        report_df = workspace.child(name).child("model").table("report").read()
        return [
            df.select(lit(name).alias("run_name"), "*") for df in (scores_df, report_df)
        ]

    results = zip(*map_concurrently(spark, run_experiment, runs), strict=True)
    scores_df, reports_df = (functools.reduce(DataFrame.union, dfs) for dfs in results)
    workspace.table("runs").replace(reports_df)
    return scores_df.withColumnRenamed(LABEL, "label")


def csv_to_submission(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    iso_times: bool = False,
) -> DataFrame:
    """Run the resumable CSV-to-submission pipeline with the pooled model."""
    scores_df = _create_submission(
        PooledRecipe(snapshots=True), Workspace(spark, work_dir), data_dir, iso_times
    )
    return scores_df.filter(in_split(TEST)).selectExpr(
        "line_id", "click_id", f"score AS {LABEL}"
    )


def staged_csv_to_submission(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    iso_times: bool = False,
) -> DataFrame:
    """Run the resumable CSV-to-submission pipeline with the staged model."""
    return _create_submission(
        StagedRecipe(), Workspace(spark, work_dir), data_dir, iso_times
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain on the corrected log, and publish the better of the new and stored models."""
    workspace = Workspace(spark, work_dir)
    recipe = PooledRecipe()
    champion = StoredModel.from_tables(spark, data_dir, recipe.scheme)
    log = CorrectedLog.of(workspace, data_dir)
    corrected_table = run_stage(workspace.table("corrected_log"), log.tag, log.read)
    logs = corrected_table.read(), read_input(spark, data_dir, "scoring_log")
    tag = f"{corrected_table.write_id} {input_tag(spark, data_dir, 'scoring_log')}"
    required_predictors = sorted(
        {*champion.model.predictors.names, *recipe.predictors.names}
    )
    splits_df = build_recipe(recipe.scheme, required_predictors).features(
        logs, workspace, tag
    )
    return challenge(champion, recipe, splits_df, workspace)


def score_clicks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scheme: str | None = None,
) -> DataFrame:
    """Score the scoring log with a stored model and its calibration, without training.

    Uses the model saved in `work_dir` by a training job. If there is none, or if `scheme` is given,
    loads that scheme's model (pooled by default) from the input tables.
    """
    return click_scores(_score_with_model(Workspace(spark, work_dir), data_dir, scheme))


def score_later_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scheme: str | None = "staged",
) -> DataFrame:
    """Load a later CSV delivery, score it with a stored model, and write the submission.

    ISO timestamps are also accepted. The model is selected as in `score_clicks`.
    """
    workspace = Workspace(spark, work_dir)
    delivery = LoadedClicks.scoring(workspace.child("later"), iso_times=True)
    delivery = _load_delivery(delivery, data_dir, "later_csv")
    scores_df = submit_lines(
        _score_with_model(workspace, data_dir, scheme, delivery), delivery, workspace
    )
    return scores_df.selectExpr("line_id", "click_id", f"score AS {LABEL}")


def blended_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the staged and pooled models and submit the mean of their scores."""
    workspace = Workspace(spark, work_dir)
    logs = read_logs(spark, data_dir)
    tag = input_tag(spark, data_dir)
    recipes = {"staged_score": StagedRecipe(), "pooled_score": PooledRecipe()}

    def train_and_score(name: str) -> DataFrame:
        return click_scores(
            predict(recipes[name], logs, workspace.child(name), tag), name
        )

    staged_df, pooled_df = map_concurrently(spark, train_and_score, recipes)
    mean_score = expr("(staged_score + pooled_score) / 2")
    joined_df = staged_df.join(pooled_df, "click_id")
    blended_df = workspace.table("blend").replace(
        joined_df.withColumn(LABEL, mean_score)
    )
    write_submission(blended_df, workspace)
    return blended_df


def calibrated_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Calibrate the pooled model on the validation split, and save it with its calibration."""
    workspace = Workspace(spark, work_dir)
    scores_df = predict(
        PooledRecipe(),
        read_logs(spark, data_dir),
        workspace,
        input_tag(spark, data_dir),
    )
    calibration = fit_calibration(scores_df.filter(in_split(VALID)))
    model_dir = workspace.child("model")
    replace(StoredModel.load(model_dir), calibration=calibration).save(model_dir)
    return calibration.apply(scores_df).selectExpr(
        *SPLIT_ROW_KEY, "score AS raw_score", "probability"
    )


def continue_boosting(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Boost the imported model further on pooled features until validation AUC stops improving."""
    workspace = Workspace(spark, work_dir)
    recipe = PooledRecipe()
    base_model = Trees.from_table(read_input(spark, data_dir, "model_nodes"))
    splits_df = _build_features(recipe, workspace, data_dir)
    settings = replace(recipe.settings, max_iterations=300)
    fit = boosting.fit_boosted_trees(
        splits_df, recipe.predictors, settings, record=[VALID], base=base_model
    )
    fit.save(workspace.child("model"), scheme=recipe.scheme)
    return fit.model.score(splits_df.filter(in_split(VALID, TEST))).select(
        *SPLIT_ROW_KEY,
        sigmoid(base_model.margin()).alias("base_score"),
        "score",
        lit(fit.best_iteration).alias("added_trees"),
    )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    predictors: Sequence[str] = (*CATEGORIES, "ip", "minute"),
    categorical: Collection[str] | None = None,
    label: str = LABEL,
    overrides: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fit a model on the given predictors, save it, and return its tree nodes.

    Predictors may be any columns of the pooled feature table and default to per-click attributes.
    Each entry in `overrides` replaces one field of `QUICK_SETTINGS`.
    """
    workspace = Workspace(spark, work_dir)
    settings = replace(QUICK_SETTINGS, **(overrides or {}))
    recipe = replace(
        build_recipe("pooled", predictors, categorical), settings=settings, label=label
    )
    splits_df = with_time_parts(split_by_position(*read_logs(spark, data_dir, label)))
    if not set(predictors) <= set(splits_df.columns):
        splits_df = _build_features(recipe, workspace, data_dir)
    train(recipe, splits_df, workspace)
    return workspace.child("model").table("trees").read()


def metric_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the pooled model's training and validation AUC per iteration, flagging the best."""
    recipe = PooledRecipe()
    splits_df = _build_features(recipe, Workspace(spark, work_dir), data_dir)
    return boosting.fit_boosted_trees(
        splits_df, recipe.predictors, recipe.settings
    ).history_table()


def custom_metric_stopping(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    metric: Metric = WEIGHTED_LOG_LOSS,
) -> DataFrame:
    """Train the pooled model with early stopping on `metric`, and return the metric history."""
    recipe = PooledRecipe()
    splits_df = _build_features(recipe, Workspace(spark, work_dir), data_dir)
    fit = boosting.fit_boosted_trees(
        splits_df, recipe.predictors, recipe.settings, metric
    )
    return fit.history_table().withColumnRenamed(metric.name, "metric_value")


def feature_importance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the staged model and save each predictor's split-count importance."""
    workspace = Workspace(spark, work_dir)
    recipe = StagedRecipe()
    splits_df = _build_features(recipe, workspace, data_dir)
    fit = boosting.fit_boosted_trees(
        splits_df, recipe.predictors, recipe.settings, record=[VALID]
    )
    importance_df = fit.model.importance().withColumn(
        "best_iteration", lit(fit.best_iteration)
    )
    return workspace.table("importance").replace(importance_df)


def tune_boosting(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid-search tree depth (4, 8) and column sampling rate (70%, 89%) on the pooled features."""
    recipe = PooledRecipe()
    splits_df = _build_features(recipe, Workspace(spark, work_dir), data_dir)
    settings = replace(recipe.settings, max_iterations=300)
    return selection.tune(splits_df, recipe.predictors, settings, (4, 8), (70, 89))


def predictor_ablation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain the pooled model without each predictor group to measure its contribution."""
    recipe = PooledRecipe()
    splits_df = _build_features(recipe, Workspace(spark, work_dir), data_dir)
    return selection.ablate(
        splits_df, recipe.predictors, recipe.settings, PREDICTOR_GROUPS
    )


def daily_model_backtest(
    spark: SparkSession, data_dir: str, n_trees: int = 15
) -> DataFrame:
    """Run a walk-forward backtest over the training and validation dates.

    Each date is scored by a model fitted on earlier dates, using the categorical codes and hour.
    """
    split_dates = SplitDates.of(spark)
    dates = [*split_dates.train, split_dates.valid]
    settings = replace(
        PooledRecipe.settings,
        max_leaves=16,
        row_share=1,
        column_share=1,
        max_iterations=n_trees,
    )
    labelled_df = read_input(spark, data_dir, "labelled_log")
    return selection.walk_forward(labelled_df, dates, Predictors(CATEGORIES), settings)


def logistic_rate_blend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score validation and test rows with a logistic regression baseline on the five rates."""
    splits_df = with_time_parts(split_by_date(*read_logs(spark, data_dir)))
    lookup = Workspace(spark, work_dir).table("rate_lookup")
    features_df = with_rates(
        splits_df,
        lookup.replace(fit_rates(splits_df.filter(in_split(TRAIN)))),
        SPLIT_ROW_KEY,
    )
    score = logistic.fit_logistic_score(
        features_df.filter(in_split(TRAIN)), RATE_COLUMNS
    )
    return features_df.filter(in_split(VALID, TEST)).select(
        *SPLIT_ROW_KEY, score.alias("score")
    )


def category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main effect of each app, device, os, channel and hour on attribution."""
    return logistic.category_effects(
        with_time_parts(read_input(spark, data_dir, "labelled_log"))
    )


def _read_inputs(
    recipe: Recipe, spark: SparkSession, data_dir: str
) -> tuple[Logs, str]:
    tag = input_tag(spark, data_dir) + (
        "" if recipe.label == LABEL else f" {recipe.label}"
    )
    return read_logs(spark, data_dir, recipe.label), tag


def _build_features(recipe: Recipe, workspace: Workspace, data_dir: str) -> DataFrame:
    logs, tag = _read_inputs(recipe, workspace.spark, data_dir)
    return recipe.features(logs, workspace, tag)


def _run_training(
    workspace: Workspace, data_dir: str, scheme: str, **choices: Any
) -> DataFrame:
    recipe = build_recipe(scheme, **choices)
    logs, tag = _read_inputs(recipe, workspace.spark, data_dir)
    scores_df = predict(recipe, logs, workspace, tag)
    write_submission(click_scores(scores_df), workspace)
    return scores_df


def _load_delivery(target: LoadedClicks, data_dir: str, table: str) -> LoadedClicks:
    spark = target.table.spark
    tag = input_tag(spark, data_dir, table)
    return target.load(
        repartition_small_scan(read_input(spark, data_dir, table), "line_id"), tag
    )


def _create_submission(
    recipe: Recipe, workspace: Workspace, data_dir: str, iso_times: bool
) -> DataFrame:
    labelled = _load_delivery(
        LoadedClicks.labelled(workspace, iso_times), data_dir, "labelled_csv"
    )
    scoring = _load_delivery(
        LoadedClicks.scoring(workspace, iso_times), data_dir, "scoring_csv"
    )
    return submit_deliveries(recipe, labelled, scoring, workspace)


def _score_with_model(
    workspace: Workspace,
    data_dir: str,
    scheme: str | None,
    delivery: LoadedClicks | None = None,
) -> DataFrame:
    """Score the scoring log or `delivery`, returning the calibrated probability as `score`."""
    stored_model = None if scheme else current_model(workspace)
    stored_model = stored_model or StoredModel.from_tables(
        workspace.spark, data_dir, scheme or "pooled"
    )
    recipe = build_recipe(
        stored_model.scheme,
        stored_model.model.predictors.names,
        label=stored_model.label,
    )
    (labelled_df, scoring_df), tag = _read_inputs(recipe, workspace.spark, data_dir)
    if delivery:
        scoring_df = as_scoring_log(delivery)
        tag = f"{tag} {delivery.table.write_id}"
    test_df = recipe.features((labelled_df, scoring_df), workspace, tag).filter(
        in_split(TEST)
    )
    return stored_model.score(repartition_small_scan(test_df, "id")).selectExpr(
        *SPLIT_ROW_KEY, "probability AS score"
    )
