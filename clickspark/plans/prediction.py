"""Train a model on a feature table and write the model, scores and submission."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from clickspark.functions.labels import POSITIVE_WEIGHT
from clickspark.models.boosting import FitResult, fit_boosted_trees
from clickspark.models.settings import BoostingSettings, Predictors
from clickspark.operators.behaviour import (
    CLICK_GAPS,
    DISTINCT_COUNTS,
    SPLIT_HOUR_COUNT,
    SPLIT_QUARTER_COUNTS,
)
from clickspark.operators.positions import rows_between
from clickspark.operators.splits import (
    SPLIT_ROW_KEY,
    VALID_FRACTION,
    date_split,
    in_split,
    extend_with_test_split,
    pool_logs,
)
from clickspark.plans import staged
from clickspark.plans.pooled import FEATURES, run_pooled_plan, with_pooled_features
from clickspark.plans.stages import split_sizes
from clickspark.schema import CATEGORIES, LABEL, LABELLED, SCORING, TEST, VALID
from clickspark.sources.csv_records import LoadedClicks
from clickspark.sources.literals import literal_table
from clickspark.sources.logs import with_label
from clickspark.sources.submission import write_submission
from clickspark.sources.tables import Workspace

Logs = tuple[DataFrame, DataFrame]

_BEHAVIOUR_FEATURES = (CLICK_GAPS, *DISTINCT_COUNTS)
_BEHAVIOUR_COLUMNS = tuple(
    column for feature in _BEHAVIOUR_FEATURES for column in feature.columns
)

_STAGE_COLUMNS = {
    staged.QUARTER_COUNTS: SPLIT_QUARTER_COUNTS.columns,
    staged.HOUR_COUNTS: SPLIT_HOUR_COUNT.columns,
    staged.RATES: staged.RATE_COLUMNS,
}
_REPORT_SCHEMA = (
    "scheme string, recipe string, n_train bigint, n_valid bigint, n_test bigint, "
    "best_iteration int, valid_auc double"
)

# Hyperparameters shared by the staged and pooled models.
_CLICK_SETTINGS = BoostingSettings(
    learning_rate=0.2,
    min_leaf_rows=100,
    min_leaf_curvature=0.0,
    max_bins=100,
    row_share=0.7,
    positive_weight=POSITIVE_WEIGHT,
)


@dataclass(frozen=True)
class StagedRecipe:
    """Deep trees trained on the staged plan's ID codes, time of day and quarter-hour counts."""

    scheme: ClassVar[str] = "staged"
    predictors: Predictors = Predictors(
        (*CATEGORIES, "minute", "quarter"), ("ip", *SPLIT_QUARTER_COUNTS.columns)
    )
    settings: BoostingSettings = replace(
        _CLICK_SETTINGS,
        max_depth=8,
        max_leaves=198,
        column_share=0.7,
        max_iterations=300,
        patience=10,
    )
    label: str = LABEL

    def features(
        self, logs: Logs, workspace: Workspace, input_tag: str | None = None
    ) -> DataFrame:
        """Run only the stages the predictors require and return the stored feature table."""
        required_columns = set(self.predictors.names)
        stages = [staged.SPLIT, staged.TIME]
        stages += [
            stage
            for stage, columns in _STAGE_COLUMNS.items()
            if required_columns & set(columns)
        ]
        return staged.StagedPlan(workspace.child("staged")).run(stages, logs, input_tag)


@dataclass(frozen=True)
class PooledRecipe:
    """Shallow trees trained on the pooled plan's ID codes, hour, click gaps and distinct counts.

    `skip_rows` and `max_rows` select a row range of the labelled log (all rows by default). The
    last `valid_share` of that range is the validation split.
    """

    scheme: ClassVar[str] = "pooled"
    predictors: Predictors = Predictors(CATEGORIES, _BEHAVIOUR_COLUMNS)
    settings: BoostingSettings = replace(
        _CLICK_SETTINGS,
        max_depth=4,
        max_leaves=13,
        column_share=0.89,
        max_iterations=1000,
        patience=5,
    )
    label: str = LABEL
    snapshots: bool = False
    skip_rows: int = 0
    max_rows: int | None = None
    valid_share: Fraction | float = VALID_FRACTION

    def features(
        self, logs: Logs, workspace: Workspace, input_tag: str | None = None
    ) -> DataFrame:
        """Compute the predictors for all splits and return the stored feature table."""
        required_columns = set(self.predictors.names)
        required_features = [
            feature
            for feature in FEATURES
            if required_columns.intersection(feature.columns)
        ]
        logs, tag = _select_labelled_range(
            logs, input_tag, self.skip_rows, self.max_rows
        )
        valid_fraction = Fraction(self.valid_share).limit_denominator()
        return run_pooled_plan(
            *logs,
            workspace.child("pooled"),
            required_features,
            self.snapshots,
            tag,
            valid_fraction,
        )


@dataclass(frozen=True)
class AllFeaturesRecipe:
    """Features from both plans, using the staged splits and the pooled model's hyperparameters."""

    scheme: ClassVar[str] = "all"
    predictors: Predictors = Predictors(
        CATEGORIES,
        (
            *SPLIT_QUARTER_COUNTS.columns,
            *SPLIT_HOUR_COUNT.columns,
            *staged.RATE_COLUMNS,
            *_BEHAVIOUR_COLUMNS,
        ),
    )
    settings: BoostingSettings = PooledRecipe.settings
    label: str = LABEL

    def features(
        self, logs: Logs, workspace: Workspace, input_tag: str | None = None
    ) -> DataFrame:
        """Join the staged and pooled features and return the stored feature table."""
        splits_df = staged.StagedPlan(workspace.child("staged")).run(
            staged.STAGES, logs, input_tag
        )
        behaviour_df = with_pooled_features(pool_logs(*logs), _BEHAVIOUR_FEATURES)
        # Features are computed over all clicks, but only clicks in a split can match in the join.
        behaviour_df = behaviour_df.filter(
            extend_with_test_split(date_split(logs[1])).isNotNull()
        )
        source = when(in_split(TEST), SCORING).otherwise(LABELLED)
        joined_df = splits_df.withColumn("source", source).join(
            behaviour_df.select("source", "id", *_BEHAVIOUR_COLUMNS), ["source", "id"]
        )
        return workspace.table("all_features", "split").replace(
            joined_df.drop("source")
        )


Recipe = StagedRecipe | PooledRecipe | AllFeaturesRecipe
RECIPES = {
    recipe.scheme: recipe for recipe in (StagedRecipe, PooledRecipe, AllFeaturesRecipe)
}


def build_recipe(
    scheme: str,
    predictors: Sequence[str] | None = None,
    categorical: Collection[str] | None = None,
    overrides: Mapping[str, Any] | None = None,
    **fields: Any,
) -> Recipe:
    """Return the scheme's default recipe with the given overrides applied.

    `predictors` are columns of the scheme's feature table. `categorical` lists the categorical
    ones and defaults to those of the scheme; the rest are numeric. `overrides` replaces individual
    `BoostingSettings` values, and `fields` sets other recipe fields, such as `label`.
    """
    if scheme not in RECIPES:
        raise ValueError(
            f"The scheme must be one of {', '.join(RECIPES)}, not {scheme}"
        )
    default_recipe = RECIPES[scheme]()
    names = default_recipe.predictors.names if predictors is None else predictors
    if categorical is None:
        categorical = default_recipe.predictors.categorical
    elif not set(categorical) <= set(names):
        raise ValueError(f"Not all of {categorical} are among the predictors")
    selected_predictors = Predictors(
        tuple(name for name in names if name in categorical),
        tuple(name for name in names if name not in categorical),
    )
    settings = replace(default_recipe.settings, **(overrides or {}))
    return replace(
        default_recipe, predictors=selected_predictors, settings=settings, **fields
    )


def train(recipe: Recipe, splits_df: DataFrame, workspace: Workspace) -> FitResult:
    """Fit the model and save it under `model` with its training history and feature importance.

    The `report` table holds the recipe as JSON, the split sizes, the best iteration and its AUC.
    """
    fit = fit_boosted_trees(splits_df, recipe.predictors, recipe.settings)
    model_workspace = workspace.child("model")
    fit.save(model_workspace, scheme=recipe.scheme, label=recipe.label)
    recipe_metadata = recipe.scheme, json.dumps(asdict(recipe), default=float)
    report_row = (
        *recipe_metadata,
        *split_sizes(splits_df).values(),
        fit.best_iteration,
        fit.best_value,
    )
    model_workspace.table("report").replace(
        literal_table(workspace.spark, [report_row], _REPORT_SCHEMA)
    )
    return fit


def predict(
    recipe: Recipe, logs: Logs, workspace: Workspace, input_tag: str | None = None
) -> DataFrame:
    """Build features, train, and return the stored validation and test labels and scores."""
    splits_df = recipe.features(logs, workspace, input_tag)
    scored_df = train(recipe, splits_df, workspace).model.score(
        splits_df.filter(in_split(VALID, TEST))
    )
    return workspace.table("scores", "split").replace(
        scored_df.select(*SPLIT_ROW_KEY, LABEL, "score")
    )


def click_scores(scores_df: DataFrame, output_column: str = LABEL) -> DataFrame:
    """Return `click_id` and the score, aliased as `output_column`, for `predict`'s test rows."""
    return scores_df.filter(in_split(TEST)).selectExpr(
        "id AS click_id", f"score AS `{output_column}`"
    )


def submit_deliveries(
    recipe: Recipe,
    labelled: LoadedClicks,
    scoring: LoadedClicks,
    workspace: Workspace,
    skip_rows: int = 0,
    max_rows: int | None = None,
) -> DataFrame:
    """Score the ingested CSV records and write the submission in input line order.

    Returns `split`, `line_id`, `click_id` and `score` for the validation and test records. Rows
    are keyed by `line_id` because the source `click_id` may contain duplicates. `skip_rows` and
    `max_rows` select the range of labelled records to train on.
    """
    labelled_df = with_label(
        labelled.clicks().withColumnRenamed("line_id", "row_id"), recipe.label
    )
    tag = f"{labelled.table.write_id} {scoring.table.write_id} {recipe.label}"
    logs, tag = _select_labelled_range(
        (labelled_df, as_scoring_log(scoring)), tag, skip_rows, max_rows
    )
    return submit_lines(predict(recipe, logs, workspace, tag), scoring, workspace)


def as_scoring_log(scoring: LoadedClicks) -> DataFrame:
    """Return the ingested clicks with `click_id` set to `line_id`."""
    return scoring.clicks().withColumn("click_id", col("line_id"))


def submit_lines(
    scores_df: DataFrame, scoring: LoadedClicks, workspace: Workspace
) -> DataFrame:
    """Store per-line scores with the source `click_id` and write the test split's submission."""
    ids_df = scoring.clicks().select(lit(TEST).alias("split"), "line_id", "click_id")
    line_scores_df = scores_df.selectExpr("split", "id AS line_id", "score")
    joined_df = line_scores_df.join(ids_df, ["split", "line_id"], "left").select(
        *ids_df.columns, "score"
    )
    stored_df = workspace.table("line_scores", "split").replace(joined_df)
    test_df = stored_df.filter(in_split(TEST)).withColumnRenamed("score", LABEL)
    write_submission(test_df, workspace, order="line_id")
    return stored_df


def _select_labelled_range(
    logs: Logs, tag: str | None, skip_rows: int, max_rows: int | None
) -> tuple[Logs, str | None]:
    labelled_df, scoring_df = logs
    if skip_rows or max_rows is not None:
        labelled_df = rows_between(labelled_df, skip_rows, max_rows)
    return (labelled_df, scoring_df), tag and f"{tag} {skip_rows} {max_rows}"
