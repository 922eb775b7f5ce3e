"""Column expressions for the attribution label and model margins (predicted log-odds)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, exp, expr, log1p, when

from clickspark.schema import LABEL

# Training weight of the positive class. About 1% of clicks are attributed.
POSITIVE_WEIGHT = 99.0


def is_positive() -> Column:
    """Return a predicate for clicks labelled as attributed."""
    return expr(f"{LABEL} = 1")


def is_negative() -> Column:
    """Return a predicate for clicks labelled as not attributed."""
    return expr(f"{LABEL} = 0")


def is_label_known() -> Column:
    """Return a predicate for clicks with a known label (0 or 1)."""
    return expr(f"{LABEL} IN (0, 1)")


def count_attributed() -> Column:
    """Return an aggregate that counts attributed clicks."""
    return count_if(is_positive()).alias("n_attributed")


def label_counts() -> tuple[Column, Column]:
    """Return the `n_positive` and `n_negative` count aggregates."""
    return (
        count_if(is_positive()).alias("n_positive"),
        count_if(is_negative()).alias("n_negative"),
    )


def class_weight(positive_weight: float = POSITIVE_WEIGHT) -> Column:
    """Return each row's training weight, or null if its label is unknown."""
    return when(is_positive(), float(positive_weight)).when(is_negative(), 1.0)


def sigmoid(margin: Column) -> Column:
    """Convert a margin to a probability."""
    return 1 / (1 + exp(-margin))


def total_log_loss(margin: Column, n_positive: Column, n_negative: Column) -> Column:
    """Compute the total log loss (base e) of clicks with the same margin, avoiding overflow."""
    n_misclassified = when(margin > 0, n_negative).otherwise(n_positive)
    abs_margin = F.abs(margin)
    return n_misclassified * abs_margin + (n_positive + n_negative) * log1p(
        exp(-abs_margin)
    )
