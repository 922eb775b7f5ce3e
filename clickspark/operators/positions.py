"""Row positions in a log whose ids increase in arrival order but are not consecutive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from clickspark.operators.slicing import Slices
from clickspark.operators.windows import RunningTotal, with_features

# Each pass of `IdPositionIndex.id_at` narrows the search to one of about 2**12 id ranges.
_HISTOGRAM_BITS = 12


class IdPositionIndex:
    """Finds the id at a position without sorting or shuffling the log.

    A filter by position then becomes an id predicate that can be pushed down to the scan.
    """

    def __init__(self, rows: DataFrame, id_column: str = "row_id") -> None:
        self._id = col(id_column)
        self._ids = rows.select(id_column)
        self.n_rows, self._lowest, self._highest = self._ids.agg(
            *self._summary()
        ).first()

    def id_at(self, position: int) -> int:
        """Return the id at zero-based `position`, using at most six scans of the id column."""
        if not 0 <= position < self.n_rows:
            raise IndexError(
                f"position {position} is outside a log of {self.n_rows} rows"
            )
        count = self.n_rows
        low = self._lowest
        high = self._highest
        while count > 1 << _HISTOGRAM_BITS and low < high:
            shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
            histogram_df = (
                self._ids.filter(self._id.between(low, high))
                .groupBy(shiftright(self._id, shift))
                .agg(*self._summary())
            )
            for _, count, low, high in sorted(histogram_df.collect()):
                if position < count:
                    break
                position -= count
        if low == high:
            return low
        return sorted(self._ids.filter(self._id.between(low, high)).collect())[
            position
        ][0]

    def is_before(self, position: int) -> Column:
        """Return a predicate that matches the first `position` rows."""
        if position <= 0 or position >= self.n_rows:
            return lit(position > 0)
        return self._id < self.id_at(position)

    def _summary(self) -> list[Column]:
        return [F.count(self._id), F.min(self._id), F.max(self._id)]


def first_rows(rows: DataFrame, n: int, id_column: str = "row_id") -> DataFrame:
    """Return the `n` rows with the smallest ids, avoiding `limit`'s single-partition shuffle."""
    return rows.filter(IdPositionIndex(rows, id_column).is_before(n))


def rows_between(
    rows: DataFrame, offset: int, n: int | None, id_column: str = "row_id"
) -> DataFrame:
    """Skip `offset` rows in id order and return the next `n`, or all the rest if `n` is None."""
    index = IdPositionIndex(rows, id_column)
    end = index.n_rows if n is None else offset + n
    return rows.filter(~index.is_before(offset) & index.is_before(end))


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str = "row_position", start: int = 0
) -> DataFrame:
    """Add consecutive row numbers. The `order_by` columns must uniquely identify a row."""
    numbered_df = with_features(
        rows, [RunningTotal(name, (), "1")], Slices.of(rows, (), order_by)
    )
    return numbered_df.withColumn(name, col(name) + (start - 1))
