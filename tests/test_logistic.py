"""Tests for the logistic regression models against a dense fit of the same objective."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from clickspark.jobs import training
from clickspark.models.logistic import category_effects, fit_logistic_score
from clickspark.plans.staged import RATE_COLUMNS
from tests.helpers import labelled_log, collect_rows, run_reference_sql


def fit_dense_logistic_regression(columns, labels, weights, ridge):
    """Return the intercept and coefficients minimising summed weighted log loss + ridge / 2 * ||coef||^2."""
    design = np.column_stack([np.ones(len(labels)), columns]).astype(float)
    penalty = np.diag([0.0] + [ridge] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (weights * (probability - labels)) + penalty @ coefficients
        )
        hessian = (
            design.T * (weights * probability * (1 - probability)) @ design + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-9
    return coefficients


@pytest.fixture(scope="module")
def exact_effects(odd_dir):
    long_pdf = (
        run_reference_sql(odd_dir, "category_values")
        .to_pandas()
        .dropna(subset="is_attributed")
    )
    labels = long_pdf.groupby("id").is_attributed.first()
    non_null_pdf = long_pdf.dropna(subset="feature_value")
    one_hot = pd.crosstab(
        non_null_pdf.id, [non_null_pdf.feature, non_null_pdf.feature_value]
    )
    one_hot = one_hot.reindex(labels.index, fill_value=0)
    effects = fit_dense_logistic_regression(
        one_hot.to_numpy(), labels.to_numpy(), 1.0, ridge=1.0
    )[1:]
    return {
        (*category, one_hot[category].sum(), one_hot[category] @ labels): np.exp(effect)
        for category, effect in zip(one_hot.columns, effects, strict=True)
    }


def collect_odds_ratios(effects_df):
    return {row[:-1]: row.odds_ratio for row in effects_df.collect()}


def test_category_effects_converge_to_optimum(spark, odd_dir, exact_effects):
    actual = collect_odds_ratios(training.category_effects(spark, odd_dir))
    assert actual == pytest.approx(exact_effects, rel=1e-8)


def test_gradient_converges_to_zero_with_high_cardinality_features(spark):
    clicks_df = spark.range(40_000).selectExpr(
        "int(id % 5000) AS app",
        "int(sqrt(pmod(hash(id), 90000))) AS channel",
        "int(pmod(hash(id, 1), 40) < app % 7 + channel % 3) AS is_attributed",
    )
    effects_pdf = category_effects(clicks_df, ["app", "channel"]).toArrow().to_pandas()
    coefficients = np.log(
        effects_pdf.set_index(["feature", "feature_value"]).odds_ratio
    )
    clicks_pdf = clicks_df.toArrow().to_pandas()
    intercept = -2.0
    margin = clicks_pdf.app.map(coefficients["app"]) + clicks_pdf.channel.map(
        coefficients["channel"]
    )
    for _ in range(20):
        probability = 1 / (1 + np.exp(-intercept - margin))
        intercept -= (probability - clicks_pdf.is_attributed).sum() / (
            probability * (1 - probability)
        ).sum()

    assert len(coefficients) > 5000
    for feature in ("app", "channel"):
        gradient = (probability - clicks_pdf.is_attributed).groupby(
            clicks_pdf[feature]
        ).sum() + coefficients[feature]
        assert gradient.abs().max() < 1e-8


def test_single_class_input_gives_null_estimates(spark):
    clicks_df = labelled_log(spark, [{}, {}, {"is_attributed": None}])
    assert collect_rows(category_effects(clicks_df, ["app"])) == [
        ("app", 1, 2, 0, None)
    ]
    assert clicks_df.select(fit_logistic_score(clicks_df, ["app"])).first()[0] is None
