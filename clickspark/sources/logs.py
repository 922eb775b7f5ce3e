"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from clickspark import schema
from clickspark.session import bind_to_session, session_with_conf
from clickspark.sources.files import fingerprint, last_modified_micros, modified_after

INPUT_TABLES = {
    "labelled_log": schema.LABELLED_LOG,
    "scoring_log": schema.SCORING_LOG,
    "labelled_updates": schema.LABELLED_UPDATES,
    "labelled_csv": schema.CSV_LINES,
    "scoring_csv": schema.CSV_LINES,
    "later_csv": schema.CSV_LINES,
    "model_nodes": schema.MODEL_NODES,
    "stored_models": schema.STORED_MODELS,
    "stored_bins": schema.STORED_BINS,
    "stored_nodes": schema.STORED_NODES,
}
LOG_TABLES = ("labelled_log", "scoring_log")

_MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
# A click takes about 8 bytes on disk, but 20x that in memory during a shuffle sort.
_MAX_SCAN_BYTES = 16 << 20


def input_path(data_dir: str, table: str) -> str:
    """Return the path to the table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return schema.enforce_schema(
        _scan(spark, input_path(data_dir, table)), INPUT_TABLES[table], table
    )


def read_logs(
    spark: SparkSession, data_dir: str, label: str = schema.LABEL
) -> tuple[DataFrame, DataFrame]:
    """Read the labelled and scoring logs, applying `with_label` to the labelled log."""
    labelled = with_label(_scan(spark, input_path(data_dir, "labelled_log")), label)
    labelled = schema.enforce_schema(labelled, schema.LABELLED_LOG, "labelled_log")
    return labelled, read_input(spark, data_dir, "scoring_log")


def with_label(labelled: DataFrame, label: str) -> DataFrame:
    """Replace `is_attributed` with the named 0/1 column, falling back to a derived label."""
    if label == schema.LABEL:
        return labelled
    if label not in (*labelled.columns, *schema.DERIVED_LABELS):
        raise schema.SchemaError(f"The labelled log has no label {label}")
    label_col = expr(
        f"`{label}`" if label in labelled.columns else schema.DERIVED_LABELS[label]
    )
    return labelled.withColumn(schema.LABEL, label_col.cast("int"))


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and newly arriving files, oldest first."""
    read_input(spark, data_dir, table)
    reader = spark.readStream.schema(schema.to_ddl(INPUT_TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts directories and globs. This glob also matches a single file.
    return reader.parquet(input_path(data_dir, "{" + table + "}"))


def input_tag(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Fingerprint the tables (both logs by default) so plans can detect changes when resuming."""
    return fingerprint(
        spark, *(input_path(data_dir, table) for table in tables or LOG_TABLES)
    )


class InputSnapshot:
    """A point-in-time view of an input table that ignores files arriving while a job runs."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str) -> None:
        self._spark = spark
        self._table = table
        self._path = input_path(data_dir, table)
        self.tag = fingerprint(spark, self._path)

    def rows(self) -> DataFrame:
        """Return all rows in the snapshot."""
        return self._of_files(lit(True))

    def added_since(self, tag: str) -> DataFrame | None:
        """Return the rows added since `tag`, or None unless the only changes are newer files."""
        cutoff = last_modified_micros(tag)
        is_append_only = fingerprint(self._spark, self._path, until=cutoff) == tag
        return self._of_files(modified_after(cutoff)) if is_append_only else None

    def _of_files(self, file_filter: Column) -> DataFrame:
        in_snapshot = ~modified_after(last_modified_micros(self.tag))
        df = _scan(self._spark, self._path, file_filter & in_snapshot)
        return schema.enforce_schema(df, INPUT_TABLES[self._table], self._table)


def logs_added_since(
    spark: SparkSession, data_dir: str, tag: str
) -> tuple[DataFrame, DataFrame] | None:
    """Return the rows appended to the labelled and scoring logs since the given `input_tag`.

    Return None if the logs changed other than by adding newer files, as any row may then differ.
    """
    paths = [input_path(data_dir, table) for table in LOG_TABLES]
    cutoff = last_modified_micros(tag)
    if fingerprint(spark, *paths, until=cutoff) != tag:
        return None
    labelled, scoring = (_scan(spark, path, modified_after(cutoff)) for path in paths)
    return labelled, scoring


def with_small_scans(spark: SparkSession) -> SparkSession:
    """Return a session that caps input partition size so decompressed rows fit in memory."""
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES).lower()
    ).groups()
    max_bytes = int(size) * 1024 ** "bkmgtp".index(unit or "b")
    return session_with_conf(
        spark, {_MAX_PARTITION_BYTES: str(min(max_bytes, _MAX_SCAN_BYTES))}
    )


def _scan(spark: SparkSession, path: str, of_files: Column | None = None) -> DataFrame:
    """Read a Parquet table in small partitions, optionally filtering its files with `of_files`."""
    df = with_small_scans(spark).read.parquet(path)
    return bind_to_session(spark, df if of_files is None else df.filter(of_files))
