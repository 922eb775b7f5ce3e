"""Union the labelled and scoring logs and split them into train, validation and test sets."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clickspark.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    timestamp_from_date,
    micros_of_day,
)
from clickspark.operators.positions import IdPositionIndex
from clickspark.schema import (
    CLICK_COLUMNS,
    LABEL,
    LABELLED,
    LABELLED_LOG,
    SCORING,
    SCORING_LOG,
    TEST,
    TRAIN,
    VALID,
    enforce_schema,
)
from clickspark.session import TRAIN_DATES, VALID_DATE, get_setting

# Unique key of a pooled row. Sorting by it puts the labelled log before the scoring log.
POOLED_ORDER = ("source", "id")
# Unique key of a row across the splits.
SPLIT_ROW_KEY = ("split", "id")

VALID_FRACTION = Fraction(1, 10)

_ALL_DAY = (-1, DAY_SECONDS * MICROS_PER_SECOND)


@dataclass(frozen=True)
class SplitDates:
    """The training dates and the later validation date."""

    train: tuple[dt.date, ...]
    valid: dt.date

    @classmethod
    def of(cls, spark: SparkSession) -> SplitDates:
        """Read the default split dates from the session configuration."""
        train_dates = (
            date.strip() for date in get_setting(spark, TRAIN_DATES).split(",")
        )
        valid_date = dt.date.fromisoformat(get_setting(spark, VALID_DATE))
        return cls(tuple(map(dt.date.fromisoformat, train_dates)), valid_date)

    def __post_init__(self) -> None:
        if self.valid in self.train:
            raise ValueError(
                f"{self.valid} cannot be both a train date and the valid date"
            )


def pool_logs(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union both logs into one table keyed by `source` and `id`. Scoring rows have a null label."""
    labelled_df = enforce_schema(labelled, LABELLED_LOG, "labelled log").select(
        lit(LABELLED).alias("source"), col("row_id").alias("id"), *CLICK_COLUMNS, LABEL
    )
    scoring_df = enforce_schema(scoring, SCORING_LOG, "scoring log").select(
        lit(SCORING).alias("source"), col("click_id").alias("id"), *CLICK_COLUMNS
    )
    return labelled_df.unionByName(scoring_df, allowMissingColumns=True)


def time_of_day_bounds(scoring: DataFrame) -> DataFrame:
    """Return one row with the first and last click times and their times of day in microseconds."""
    return scoring.agg(
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    ).withColumns(
        {"lower": micros_of_day("first_click"), "upper": micros_of_day("last_click")}
    )


def within_scoring_hours(scoring: DataFrame) -> Column:
    """Return a predicate for clicks strictly within the scoring log's time-of-day bounds.

    No rows match if that log has no timestamps, or ends at an earlier time of day than it starts.
    """
    lower, upper = _get_scoring_hours(scoring)
    return (micros_of_day() > lower) & (micros_of_day() < upper)


def on_dates(
    dates: Iterable[dt.date], time_bounds: tuple[int, int] = _ALL_DAY
) -> Column:
    """Return a predicate for clicks on any of `dates` and strictly within `time_bounds`.

    The bounds are times of day in microseconds. Filtering on ranges of the raw timestamp allows
    predicate pushdown, so a scan can skip the other days and hours.
    """
    click_time = col("click_time")
    predicate = lit(False)
    for date in dates:
        lower, upper = (timestamp_from_date(date, micros) for micros in time_bounds)
        predicate |= (click_time > lower) & (click_time < upper)
    return predicate


def date_split(scoring: DataFrame, dates: SplitDates | None = None) -> Column:
    """Return a labelled click's split by date, or null outside the split dates or scoring hours."""
    is_train, is_valid = _date_predicates(scoring, dates)
    return when(is_train, TRAIN).when(is_valid, VALID)


def position_split(
    labelled: DataFrame,
    valid_share: Fraction = VALID_FRACTION,
    id_column: str = "row_id",
) -> Column:
    """Return a labelled click's split by position, using the last `valid_share` for validation."""
    if not 0 <= valid_share <= 1:
        raise ValueError(f"valid_share must lie between 0 and 1, not {valid_share}")
    position_index = IdPositionIndex(
        labelled.select(col("row_id").alias(id_column)), id_column
    )
    n_train = position_index.n_rows - math.floor(position_index.n_rows * valid_share)
    return when(position_index.is_before(n_train), TRAIN).otherwise(VALID)


def extend_with_test_split(labelled_split: Column) -> Column:
    """Extend a split of the labelled log to pooled rows by assigning all scoring rows to test."""
    return when(col("source") == SCORING, TEST).otherwise(labelled_split)


def split_by_date(
    labelled: DataFrame, scoring: DataFrame, dates: SplitDates | None = None
) -> DataFrame:
    """Return all three splits, with train and validation filtered to the scoring hours."""
    is_train, is_valid = _date_predicates(scoring, dates)
    split = extend_with_test_split(when(is_valid, VALID).otherwise(TRAIN))
    return (
        pool_logs(labelled, scoring)
        .filter((col("source") == SCORING) | is_train | is_valid)
        .select(split.alias("split"), "id", *CLICK_COLUMNS, LABEL)
    )


def split_by_position(
    labelled: DataFrame, scoring: DataFrame, valid_share: Fraction = VALID_FRACTION
) -> DataFrame:
    """Return all pooled rows with a `split` column assigned by position."""
    pooled_df = pool_logs(labelled, scoring)
    return pooled_df.select(
        extend_with_test_split(position_split(labelled, valid_share, "id")).alias(
            "split"
        ),
        "*",
    )


def in_split(*splits: str) -> Column:
    """Return a predicate for rows in any of the given splits."""
    return col("split").isin(*splits)


def _get_scoring_hours(scoring: DataFrame) -> tuple[int, int]:
    lower, upper = time_of_day_bounds(scoring).select("lower", "upper").first()
    return lower or 0, upper or 0


def _date_predicates(
    scoring: DataFrame, dates: SplitDates | None
) -> tuple[Column, Column]:
    dates = dates or SplitDates.of(scoring.sparkSession)
    time_bounds = _get_scoring_hours(scoring)
    return on_dates(dates.train, time_bounds), on_dates([dates.valid], time_bounds)
