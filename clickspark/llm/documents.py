"""Build document keys and efficiently join narrow results back to their documents.

A document table has the columns `doc_id` and `text`, plus any others. Operators work on narrow
tables keyed by `doc` and pack the input row into a single `row` struct, so that input column names
cannot collide with internal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, struct, xxhash64

from clickspark.operators.lookups import split_by_bloom_filter


def row_key(id_col: str, content_col: str) -> Column:
    """Build a sortable row key from the id (nulls last) and a content hash.

    Rows with the same id get distinct keys unless their content is also equal.
    """
    return struct(
        isnull(id_col).alias("no_id"),
        col(id_col).alias("id"),
        xxhash64(content_col).alias("content"),
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the `doc` key and the `text` cast to UTF-8 bytes."""
    return docs_df.select(
        row_key("doc_id", "text").alias("doc"), col("text").cast("binary")
    )


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select the `doc` key and a `row` struct of all input columns."""
    return docs_df.select(
        row_key("doc_id", "text").alias("doc"), struct("*").alias("row")
    )


def column_ddl(rows: DataFrame, col_name: str) -> str:
    """Return a column's name and type as DDL, for passing it through in an output schema."""
    return f"{col_name} {rows.schema[col_name].dataType.simpleString()}"


def unpack_rows(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the `row` struct. The given columns replace same-named fields or are appended."""
    row_cols = [
        columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_cols, *(column.alias(name) for name, column in columns.items())
    )


def with_text(rows: DataFrame, **columns: Column) -> DataFrame:
    """Apply `unpack_rows` with the `text` column as the new text, updating `n_chars` if present."""
    if "n_chars" in rows.schema["row"].dataType.names:
        columns["n_chars"] = length("text").cast("long")
    return unpack_rows(rows, text=col("text"), **columns)


def sql_let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `body` with `name` bound to `value`.

    An intermediate column is not enough: a later filter makes Spark inline it, and a lambda
    function would then recompute it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def attach(rows: DataFrame, results_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join materialized results to wide rows, shuffling only the rows that may match."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, results_df, join_key)
    joined_df = candidates_df.join(results_df.hint("shuffle_hash"), join_key, "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def fetch_rows_by_key(rows: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Join the materialized `keys_df` to the wide rows, deduplicating those on the join key."""
    candidates_df, _ = split_by_bloom_filter(rows, keys_df, join_key)
    return candidates_df.dropDuplicates([join_key]).join(
        keys_df.hint("shuffle_hash"), join_key
    )
