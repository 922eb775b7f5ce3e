"""Small DataFrames built from in-memory values, such as a model or a report's row labels."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def fill_missing_rows(report: DataFrame, **labels: Sequence[str]) -> DataFrame:
    """Return one report row per label combination, with null values for missing combinations."""
    schema = ", ".join(f"`{column}` string" for column in labels)
    combinations = literal_table(
        report.sparkSession, itertools.product(*labels.values()), schema
    )
    return combinations.join(report, list(labels), "left")
