"""L2-regularized logistic regression, solved to its unique optimum.

These models serve as reproducible baselines and interpretable estimates, so they should not depend
on where an optimizer happened to stop. Newton's method converges in about ten aggregations, whereas
L-BFGS needs hundreds. Each step is solved by conjugate gradients on the sparse Hessian, so the
method and its stopping criterion are the same for any number of coefficients.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, get, lit, zeroifnull

from clickspark.functions.columns import array_literal, sum_columns
from clickspark.functions.labels import (
    POSITIVE_WEIGHT,
    is_label_known,
    label_counts,
    sigmoid,
    total_log_loss,
)
from clickspark.operators.lookups import unpivot_features, join_feature_lookups
from clickspark.operators.positions import with_row_number
from clickspark.operators.slicing import repartition_small_scan
from clickspark.schema import CATEGORIES
from clickspark.sources.scratch import materialize, materialized, scratch_tables

# The Hessian has one entry per pair of co-occurring values. Exceeding this limit raises an error.
MAX_MATRIX_ENTRIES = 10_000_000

_MAX_NEWTON_STEPS = 100
# Convergence is quadratic near the optimum, so a step this small leaves an error of about 1e-10.
_STEP_TOLERANCE = 1e-5
# Residual tolerance for the conjugate gradient solver, relative to the gradient.
_RESIDUAL_TOLERANCE = 1e-10

# SQL expressions for (coefficient index, feature value). A null index contributes nothing.
Term = tuple[str, str]
_INTERCEPT: Term = ("0", "1")
# A symmetric matrix in COO format (rows, columns, values), storing each off-diagonal pair once.
Matrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_logistic_score(
    train_df: DataFrame,
    columns: Sequence[str],
    penalty: float = 1e-4,
    positive_weight: float = POSITIVE_WEIGHT,
) -> Column:
    """Fit a logistic regression on the unscaled columns and return its predicted probability.

    The fit minimizes the weighted mean log loss plus `penalty` times the squared coefficients.
    The score is null unless both labels occur among the training rows with no missing values.
    """
    counts_df = (
        train_df.filter(is_label_known())
        .dropna(subset=columns)
        .groupBy(*columns)
        .agg(*label_counts())
    )
    weighted_df = counts_df.withColumn(
        "n_positive", col("n_positive") * positive_weight
    )
    with materialized(weighted_df) as grouped_df:
        totals = _class_totals(grouped_df)
        if not all(totals):
            return lit(None).cast("double")
        terms = [
            _INTERCEPT,
            *((str(k), f"`{column}`") for k, column in enumerate(columns, 1)),
        ]
        l2 = 2 * penalty * sum(totals)
        coefficients = _minimize_newton(
            repartition_small_scan(grouped_df, *columns),
            terms,
            len(columns),
            l2,
            totals,
        )
    return sigmoid(_margin(terms, coefficients))


def category_effects(
    clicks_df: DataFrame, features: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Estimate each category's `odds_ratio` for attribution, controlling for the other features.

    A raw rate is confounded by co-occurring feature values. Here all effects are fitted jointly,
    each shrunk towards zero by an L2 penalty of half its square.
    """
    with scratch_tables(clicks_df.sparkSession) as store:
        counts_df = store(
            clicks_df.filter(is_label_known()).groupBy(*features).agg(*label_counts())
        )
        values_df = store(
            unpivot_features(counts_df, features, "n_positive", "n_negative")
            .dropna()
            .groupBy("feature", "feature_value")
            .agg(
                expr("sum(n_positive + n_negative)").alias("n_rows"),
                F.sum("n_positive").alias("n_attributed"),
            )
        )
        totals = _class_totals(counts_df)
        if not all(totals):
            return materialize(
                values_df.withColumn("odds_ratio", lit(None).cast("double"))
            )
        values_df = materialize(
            with_row_number(values_df, ["feature", "feature_value"], "index", 1)
        )
        lookup_df = values_df.select("feature", "feature_value", "index")
        counts_df = join_feature_lookups(
            repartition_small_scan(counts_df, *features),
            lookup_df,
            features,
            identity=features,
        )
        terms = [_INTERCEPT, *((f"`{feature}_index`", "1") for feature in features)]
        coefficients = _minimize_newton(
            counts_df, terms, values_df.count(), 1.0, totals
        )
    effect = get(
        array_literal(coefficients.tolist(), "double"), col("index").cast("int")
    )
    return values_df.withColumn("odds_ratio", exp(effect)).drop("index")


def _class_totals(counts_df: DataFrame) -> tuple[float, float]:
    return tuple(counts_df.agg(*sum_columns("n_positive", "n_negative")).first())


def _margin(terms: Sequence[Term], coefficients: np.ndarray) -> Column:
    coef_col = array_literal(coefficients.tolist(), "double")
    products = (
        get(coef_col, expr(f"int({index})")) * expr(value) for index, value in terms
    )
    return functools.reduce(operator.add, map(zeroifnull, products))


def _minimize_newton(
    counts_df: DataFrame,
    terms: Sequence[Term],
    n_features: int,
    l2: float,
    totals: tuple[float, float],
) -> np.ndarray:
    """Minimize the total loss plus `l2` / 2 times the squared non-intercept coefficients."""
    penalties = np.r_[0.0, np.full(n_features, float(l2))]
    coefficients = np.r_[np.log(totals[0] / totals[1]), np.zeros(n_features)]
    step = np.zeros(n_features + 1)
    best_loss = np.inf
    # Materialize the terms as columns so that every step reuses the same generated code.
    columns = [f"int({i}) AS i{k}" for k, (i, _) in enumerate(terms)]
    columns += [f"double({x}) AS x{k}" for k, (_, x) in enumerate(terms)]
    design_df = counts_df.selectExpr("n_positive", "n_negative", *columns)
    with materialized(design_df) as design_df:
        compute_derivatives = _build_derivatives_fn(design_df, len(terms))
        for _ in range(_MAX_NEWTON_STEPS):
            candidate = coefficients + step
            loss, gradient, hessian = compute_derivatives(candidate)
            loss += penalties @ candidate**2 / 2
            # Backtrack if the loss rose by more than the accumulated rounding error.
            if loss > best_loss * (1 + 1e-10):
                step /= 2
                continue
            coefficients, best_loss = candidate, loss
            step = -_solve_conjugate_gradient(
                hessian, penalties, gradient + penalties * candidate
            )
            if np.abs(step).max() < _STEP_TOLERANCE:
                return coefficients + step
    raise RuntimeError(
        f"The logistic fit did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _build_derivatives_fn(
    design_df: DataFrame, n_terms: int
) -> Callable[[np.ndarray], tuple]:
    """Build a function that computes the loss, gradient and Hessian in one aggregation."""
    row_exprs = {
        "loss": total_log_loss(col("margin"), col("n_positive"), col("n_negative")),
        "slope": expr("(n_positive + n_negative) / (1 + exp(-margin)) - n_positive"),
        "curvature": expr("(n_positive + n_negative) / (2 + 2 * cosh(margin))"),
    }
    # Each row contributes to one Hessian entry per pair of its few terms. The intercept's row of
    # the matrix also carries the gradient, and its first entry carries the loss.
    entries = ", ".join(
        f"struct(i{a} AS i, i{b} AS j, x{a} * x{b} AS x)"
        for a, b in itertools.combinations_with_replacement(range(n_terms), 2)
    )
    terms = [(f"i{k}", f"x{k}") for k in range(n_terms)]

    def compute_derivatives(
        coefficients: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        totals_df = (
            design_df.withColumn("margin", _margin(terms, coefficients))
            .withColumns(row_exprs)
            .selectExpr(*row_exprs, f"inline(array({entries}))")
            .filter("i IS NOT NULL AND j IS NOT NULL")
            .groupBy("i", "j")
            .agg(F.sum("loss"), expr("sum(slope * x)"), expr("sum(curvature * x)"))
        )
        table = totals_df.limit(MAX_MATRIX_ENTRIES + 1).toArrow()
        if table.num_rows > MAX_MATRIX_ENTRIES:
            raise ValueError(
                f"More than {MAX_MATRIX_ENTRIES} pairs of values occur together"
            )
        i, j, losses, grad_sums, hess_sums = (
            column.to_numpy() for column in table.columns
        )
        gradient = np.bincount(j[i == 0], grad_sums[i == 0], len(coefficients))
        return losses[j == 0].sum(), gradient, (i, j, hess_sums)

    return compute_derivatives


def _solve_conjugate_gradient(
    matrix: Matrix, penalties: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve (matrix + diag(penalties)) x = rhs by Jacobi-preconditioned conjugate gradients."""
    (i, j, values), size = matrix, len(rhs)
    diagonal = penalties + np.bincount(i[i == j], values[i == j], size)
    i, j, values = i[i != j], j[i != j], values[i != j]
    solution = np.zeros(size)
    residual = rhs
    direction = np.zeros(size)
    prev_sq_norm = np.inf
    threshold = _RESIDUAL_TOLERANCE**2 * (rhs @ (rhs / diagonal))
    for _ in range(10 * size + 100):
        if (sq_norm := residual @ (residual / diagonal)) <= threshold:
            return solution
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
        prev_sq_norm = sq_norm
        matvec = diagonal * direction + np.bincount(i, values * direction[j], size)
        matvec += np.bincount(j, values * direction[i], size)
        step_size = sq_norm / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
    raise RuntimeError("A step of the logistic fit did not converge")
