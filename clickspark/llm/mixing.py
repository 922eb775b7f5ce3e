"""Sample a corpus to match target token shares across several dimensions, using only Spark SQL.

A *cell* is a combination of levels, such as a source, a language and a topic. Iterative
proportional fitting, or raking (Deming and Stephan, 1940), scales the cells to match each
dimension's targets in turn until all are met. Each document is then sampled with its cell's scale
factor as its probability. Sampling is hash-based, so it is deterministic across task retries.

Sampling is without replacement: probabilities are capped at 1. A level with fewer tokens than its
target is included in full, and the remaining budget goes to the other levels. If the targets of
different dimensions conflict, the last dimension takes precedence; `mixture_report` shows the
resulting mixture.

- Null is treated as a regular level. Levels with no weight are not sampled.
- Null or blank texts have no tokens and are sampled like the rest of their cell. Cells with no
  tokens are not sampled.
- Texts are counted in full, without truncation.
- The sampling hash covers both id and text, so rows with null or duplicate ids are sampled
  independently. Rows with the same id and text are sampled together.
- Empty input gives empty output.
- Other columns pass through, unless an added column of the same name replaces them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from clickspark.llm.documents import unpack_rows
from clickspark.operators.lookups import join_lookup
from clickspark.session import MAX_BROADCAST_ROWS, get_setting
from clickspark.sources.scratch import MaterializeFn, materialize, scratch_tables

logger = logging.getLogger(__name__)

WORD_COUNT = r"regexp_count(text, '\\S+')"

_SWEEPS_PER_JOB = 6
# Cap the scale factor, which would grow without bound for a cell with too few tokens.
_MAX_FACTOR = 1e12


def lexical_topic(n_topics: int = 8) -> str:
    """Return a SQL expression assigning a topic from 0 to `n_topics - 1`, for unlabelled corpora.

    The topic is derived from the minimum hash of the text's long words, so texts that share more
    vocabulary are more likely to share a topic. Texts without long words get a null topic.
    """
    long_words = r"regexp_extract_all(text, '\\p{L}{8,}', 0)"
    return f"int(pmod(array_min(transform({long_words}, word -> xxhash64(word))), {n_topics}))"


@dataclass(frozen=True)
class Marginal:
    """Target token shares for one dimension: the SQL `expression` if set, else the column `name`.

    `weights` gives each level's relative share. If omitted, a level's weight is its token count
    raised to `exponent`: 1 preserves the corpus distribution, and 0 weights all levels equally.
    """

    name: str
    weights: Mapping[object, float] | None = None
    exponent: float = 0.7
    expression: str | None = None

    def level(self) -> Column:
        """Return the expression for a document's level in this dimension."""
        return expr(self.expression or f"`{self.name}`")

    def weight(self, level: Column, token_count: Column) -> Column:
        """Return the relative weight of a level with the given token count."""
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        weight_cases = (
            when(level.eqNullSafe(value), float(w)) for value, w in self.weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Target marginals for a sample containing `token_share` of all tokens.

    `tokens` is a SQL expression for a document's size, such as a column of tokenizer counts. Raking
    converges when every level's relative error is within `tolerance`. It stops with a warning if
    it stalls before reaching the targets, or after `max_sweeps`.
    """

    marginals: Sequence[Marginal]
    token_share: float = 0.6
    tokens: str = WORD_COUNT
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 300

    def __post_init__(self) -> None:
        if not self.marginals or not 0 < self.token_share <= 1:
            raise ValueError(
                "A mixture needs a marginal, and a token share above 0 and at most 1"
            )

    @property
    def dimensions(self) -> dict[str, Marginal]:
        """The marginals, keyed by internal column names to avoid name collisions."""
        return {f"level{i}": marginal for i, marginal in enumerate(self.marginals)}


def calibrate(docs_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the levels, `n_tokens`, sampling `probability` and `selected` flag to every row."""
    level_cols = {
        marginal.name.lower(): col(key) for key, marginal in mixture.dimensions.items()
    }
    sampling_cols = {
        name: col(name) for name in ("n_tokens", "probability", "selected")
    }
    return unpack_rows(_draw_sample(docs_df, mixture), **level_cols, **sampling_cols)


def sample_mixture(docs_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampled rows with only their original columns."""
    return unpack_rows(_draw_sample(docs_df, mixture).filter("selected"))


def mixture_report(calibrated_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return available, expected and selected token counts per `dimension` and `level`."""
    level_cols = [
        col(marginal.name).cast("string").alias(marginal.name)
        for marginal in mixture.marginals
    ]
    return (
        calibrated_df.unpivot(
            ["n_tokens", "probability", "selected"], level_cols, "dimension", "level"
        )
        .groupBy("dimension", "level")
        .agg(
            expr("sum(n_tokens) AS available_tokens"),
            expr("sum(n_tokens * probability) AS expected_tokens"),
            expr("sum(if(selected, n_tokens, 0)) AS selected_tokens"),
        )
    )


def _draw_sample(docs_df: DataFrame, mixture: Mixture) -> DataFrame:
    keys = list(mixture.dimensions)
    rows_df = docs_df.select(
        struct("*").alias("row"),
        *(marginal.level().alias(key) for key, marginal in mixture.dimensions.items()),
        expr(f"bigint(greatest({mixture.tokens}, 0)) AS n_tokens"),
        expr(f"(xxhash64({mixture.seed}, doc_id, text) >>> 11) / pow(2, 53) AS draw"),
    )
    with scratch_tables(docs_df.sparkSession) as store:
        cells_df = rows_df.groupBy(*keys).agg(
            F.sum("n_tokens").cast("double").alias("tokens")
        )
        raked_df = _rake(store(cells_df.filter("tokens > 0")), mixture, store)
        # Round off floating-point noise that depends on summation order.
        probabilities_df = materialize(
            raked_df.selectExpr(*keys, "round(least(factor, 1), 12) AS probability")
        )
    return (
        join_lookup(rows_df, probabilities_df, keys, ["draw"])
        .fillna({"probability": 0.0})
        .withColumn("selected", expr("draw < probability"))
    )


def _rake(cells_df: DataFrame, mixture: Mixture, store: MaterializeFn) -> DataFrame:
    """Fit each cell's scale `factor` by iterative proportional fitting."""
    is_small = cells_df.count() <= get_setting(
        cells_df.sparkSession, MAX_BROADCAST_ROWS
    )

    def repartition_if_small(df: DataFrame) -> DataFrame:
        # Use a single partition for a table known to be small, to avoid a shuffle per dimension.
        return df.repartition(1) if is_small else df

    cells_df = with_targets_df = repartition_if_small(cells_df).withColumn(
        "factor", lit(float(mixture.token_share))
    )
    for key, marginal in mixture.dimensions.items():
        targets_df = _allocate_token_budget(
            cells_df, marginal, key, mixture.token_share
        )
        with_targets_df = with_targets_df.join(
            targets_df, expr(f"{key} <=> level")
        ).drop("level")
    cells_df = store(with_targets_df)

    expected_tokens = expr("tokens * least(factor, 1)")
    max_error = float("nan")
    for _ in range(0, mixture.max_sweeps, _SWEEPS_PER_JOB):
        cells_df = repartition_if_small(cells_df).withColumn("before", col("factor"))
        for _ in range(_SWEEPS_PER_JOB):
            for key in mixture.dimensions:
                level_total = F.sum(expected_tokens).over(Window.partitionBy(key))
                scaled_factor = coalesce(
                    try_divide(f"{key}_target", level_total) * cells_df.factor, lit(0)
                )
                cells_df = cells_df.withColumn(
                    "factor", least(scaled_factor, lit(_MAX_FACTOR))
                )
        cells_df = store(cells_df)
        max_error, change_per_sweep = _measure_convergence(cells_df, mixture)
        if max_error is None or max_error <= mixture.tolerance:
            return cells_df
        if change_per_sweep * mixture.max_sweeps <= mixture.tolerance:
            break
    logger.warning("Raking ends with a level %.3g%% off its target", 100 * max_error)
    return cells_df


def _measure_convergence(cells_df: DataFrame, mixture: Mixture) -> Row:
    """Return the maximum relative error and maximum relative change per sweep over all levels.

    A decreasing factor above 1 counts as progress: it does not affect the expected token count
    yet, but will once it drops below 1.
    """
    level_structs = ", ".join(
        f"(xxhash64('{key}', {key}) AS level, {key}_target AS target)"
        for key in mixture.dimensions
    )
    error_expr = "abs(sum(tokens * least(factor, 1)) / target - 1) AS gap"
    token_change_expr = (
        "sum(tokens * abs(least(factor, 1) - least(before, 1))) / target AS moved"
    )
    factor_decrease_expr = "max(if(before > 1, 1 - factor / before, 0)) AS fallen"
    return (
        cells_df.selectExpr(
            "tokens", "factor", "before", f"inline(array({level_structs}))"
        )
        .groupBy("level", "target")
        .agg(*map(expr, (error_expr, token_change_expr, factor_decrease_expr)))
        .agg(F.max("gap"), F.max(greatest("moved", "fallen")) / _SWEEPS_PER_JOB)
        .first()
    )


def _allocate_token_budget(
    cells_df: DataFrame, marginal: Marginal, key: str, token_share: float
) -> DataFrame:
    """Allocate the token budget to levels by weight, capping each at its available tokens.

    With levels sorted by tokens per unit weight, those before a cutoff are used in full and the
    rest share a common rate. Any other cutoff would give a lower rate, so the maximum is correct.
    """
    running_window = "ORDER BY tokens / weight, level ROWS UNBOUNDED PRECEDING"
    remaining_budget = f"budget - sum(tokens) OVER ({running_window}) + tokens"
    remaining_weight = (
        f"sum(weight) OVER () - sum(weight) OVER ({running_window}) + weight"
    )
    return (
        cells_df.groupBy(col(key).alias("level"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", marginal.weight(col("level"), col("tokens")))
        .withColumn("budget", expr("sum(tokens) OVER ()") * token_share)
        .filter("weight > 0")
        .withColumn("rate", expr(f"try_divide({remaining_budget}, {remaining_weight})"))
        .selectExpr(
            "level", f"least(tokens, weight * max(rate) OVER ()) AS {key}_target"
        )
    )
