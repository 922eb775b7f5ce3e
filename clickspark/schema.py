"""Column names and schemas for the click tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

CODES = ("ip", "app", "device", "os", "channel")
CLICK_COLUMNS = (*CODES, "click_time")
LABEL = "is_attributed"

# Composite keys: a visitor is a device and OS at one IP address; a user is a visitor-app pair.
VISITOR = ("ip", "device", "os")
USER = ("ip", "app", "device", "os")

# Low-cardinality columns, used for attribution rates and categorical bins.
CATEGORIES = ("app", "device", "os", "channel", "hour")

TRAIN, VALID, TEST = SPLITS = ("train", "valid", "test")

# Names of the two logs. Their sort order matches the order in which the logs are pooled.
LABELLED, SCORING = SOURCES = ("labelled", "scoring")

CLICK: Schema = {
    "ip": "bigint",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "int",
    "click_time": "timestamp_ntz",
}
LABELLED_LOG: Schema = {"row_id": "bigint", **CLICK, LABEL: "int"}
SCORING_LOG: Schema = {"click_id": "bigint", **CLICK}
LABELLED_UPDATES: Schema = {
    "update_id": "bigint",
    "sent_at": "timestamp_ntz",
    **LABELLED_LOG,
}
CSV_LINES: Schema = {"line_id": "bigint", "file_id": "bigint", "line_text": "string"}
MODEL_NODES: Schema = {
    "tree_no": "int",
    "node_no": "int",
    "kind": "string",
    "feature": "string",
    "threshold": "double",
    "left_values": "array<int>",
    "null_left": "boolean",
    "leaf_value": "double",
}
STORED_MODELS: Schema = {
    "model_id": "bigint",
    "scheme": "string",
    "best_iteration": "int",
    "map_edges": "array<double>",
    "map_values": "array<double>",
}
STORED_BINS: Schema = {
    "model_id": "bigint",
    "feature": "string",
    "kind": "string",
    "points": "array<double>",
}
STORED_NODES: Schema = {
    "model_id": "bigint",
    "tree_no": "int",
    "node_no": "int",
    "feature": "string",
    "left_bins": "array<int>",
    "leaf_value": "double",
}

# SQL expressions for alternative training targets to `LABEL` that are not stored in the log.
DERIVED_LABELS = {"not_attributed": f"1 - {LABEL}"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the schema's columns, raising `SchemaError` on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*schema)
