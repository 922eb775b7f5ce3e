"""Feature columns and hyperparameters for gradient-boosted tree models."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

# Node numbers double with each level and are stored as INT; a bin is stored as one byte.
MAX_DEPTH = 30
MAX_BINS = 256


@dataclass(frozen=True)
class Predictors:
    """Model input columns. Categorical columns hold unordered codes."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.names or len(set(self.names)) < len(self.names):
            raise ValueError(
                f"A model needs one or more distinct predictors, not {self.names}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """All predictor names, categorical first."""
        return (*self.categorical, *self.numeric)

    def without(self, excluded: Collection[str]) -> Predictors:
        """Return a copy without the given predictors."""
        return Predictors(
            tuple(name for name in self.categorical if name not in excluded),
            tuple(name for name in self.numeric if name not in excluded),
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults are slow and conservative; the plans override them."""

    learning_rate: float = 0.01
    max_leaves: int = 31
    max_depth: int = MAX_DEPTH
    min_leaf_rows: int = 20
    # Minimum sum of Hessians in a leaf.
    min_leaf_curvature: float = 5.0
    min_gain: float = 0.0
    # L1 and L2 regularization on leaf values.
    l1: float = 0.0
    l2: float = 0.0
    # Clips a leaf's value, before the learning rate, where the model is confidently wrong.
    max_step: float = 10.0
    max_bins: int = 255
    # High-cardinality splits overfit easily. Categories with fewer rows in a leaf are grouped with
    # unseen values; the rest are ranked and scored with the smoothing added to their Hessian sum.
    min_category_rows: int = 10
    category_smoothing: float = 10.0
    # Row and column subsampling fractions. Both are resampled for each tree.
    row_share: float = 1.0
    column_share: float = 0.3
    positive_weight: float = 1.0
    max_iterations: int = 3000
    # Stop after this many iterations without validation improvement. None disables early stopping.
    patience: int | None = 20
    seed: int = 0

    def __post_init__(self) -> None:
        checks = {
            "learning_rate": self.learning_rate > 0,
            "max_leaves": self.max_leaves >= 2,
            "max_depth": 1 <= self.max_depth <= MAX_DEPTH,
            "min_leaf_rows": self.min_leaf_rows >= 1,
            "min_leaf_curvature": self.min_leaf_curvature >= 0,
            "min_gain": self.min_gain >= 0,
            "l1": self.l1 >= 0,
            "l2": self.l2 >= 0,
            "max_step": self.max_step > 0,
            "max_bins": 3 <= self.max_bins <= MAX_BINS,
            "min_category_rows": self.min_category_rows >= 1,
            "category_smoothing": self.category_smoothing >= 0,
            "row_share": 0 < self.row_share <= 1,
            "column_share": 0 < self.column_share <= 1,
            "positive_weight": self.positive_weight > 0,
            "max_iterations": self.max_iterations >= 1,
            "patience": self.patience is None or self.patience >= 1,
        }
        invalid = [
            f"{name}={getattr(self, name)}"
            for name, passed in checks.items()
            if not passed
        ]
        if invalid:
            raise ValueError(f"Settings out of range: {', '.join(invalid)}")
