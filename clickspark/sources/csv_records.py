"""Parse raw CSV files into typed click records.

Spark's CSV reader assumes one column order for all files and does not report why it rejected a
line. The source files vary in column order and contain malformed lines, so they are read as a
table of lines (`line_id`, `file_id`, `line_text`) and parsed with column expressions. A large file
is partitioned across tasks like any other table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftleft,
    split,
    transform,
    trim,
    when,
)

from clickspark.functions.columns import all_not_null
from clickspark.operators.lookups import filter_by_keys, join_lookup
from clickspark.operators.positions import with_row_number
from clickspark.schema import CLICK, CLICK_COLUMNS, CSV_LINES, LABEL, to_ddl
from clickspark.sources.files import fingerprint
from clickspark.sources.scratch import MaterializeFn, materialize, scratch_tables
from clickspark.sources.tables import StoredTable, Workspace

LABELLED_FIELDS = (*CLICK_COLUMNS, LABEL)
SCORING_FIELDS = ("click_id", *CLICK_COLUMNS)

# Maximum value of each numeric field: IDs are unsigned 32-bit, codes unsigned 16-bit.
FIELD_MAX_VALUES = {
    "ip": 4_294_967_295,
    "app": 65_535,
    "device": 65_535,
    "os": 65_535,
    "channel": 65_535,
    LABEL: 1,
    "click_id": 4_294_967_295,
}

ACCEPTED = "accepted"
BLANK = "blank"
HEADER = "header"
MISSING_COLUMN, MALFORMED, BAD_VALUE = REJECTIONS = (
    "missing_column",
    "malformed",
    "bad_value",
)

_TYPES = {**CLICK, LABEL: "int", "click_id": "bigint"}

# A quoted or unquoted field. Possessive quantifiers keep matching linear and avoid stack overflow.
_FIELD_PATTERN = r'(?: *+"(?:[^"]++|"")*+" *+|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_PLAIN_TIME_PATTERN = rf"\A{_DATE} {_CLOCK}\z"
_ISO_TIME_PATTERN = rf"\A{_DATE}[ T]{_CLOCK}(?:\.[0-9]{{1,6}})?\z"


@contextmanager
def lines_of_files(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield text files as a DataFrame of lines, with `line_id` ordered by path and position."""
    # Each task reads its file splits sequentially; the low 33 bits of this ID are the row index.
    row_in_task = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    raw_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        row_in_task.alias("row_in_task"),
        col("value").alias("line_text"),
    )
    block_keys = ["path", "offset"]
    # File splits can differ between jobs, so read the files once and materialize the result.
    with scratch_tables(spark) as store:
        lines_df = store(raw_df)
        blocks_df = with_row_number(
            store(lines_df.select(*block_keys).distinct()), block_keys, "block_no"
        )
        blocks_df = blocks_df.withColumn(
            "file_id", F.min("block_no").over(Window.partitionBy("path"))
        )
        yield join_lookup(
            lines_df, store(blocks_df), block_keys, ["row_in_task"]
        ).select(
            (shiftleft("block_no", 33) + col("row_in_task")).alias("line_id"),
            "file_id",
            "line_text",
        )


def is_blank() -> Column:
    """Return whether the line is null, empty or contains only spaces."""
    return coalesce(trim("line_text") == "", lit(True))


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes and padding. Return null for malformed quoting."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )


def parse_time(text: Column, iso_times: bool = False) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as `timestamp_ntz`, returning null for invalid values.

    `iso_times` also accepts a `T` separator and up to six digits of fractional seconds.
    """
    is_valid = text.rlike(_ISO_TIME_PATTERN if iso_times else _PLAIN_TIME_PATTERN)
    return when(is_valid, text.try_cast("timestamp_ntz"))


def parse_number(text: Column, field: str) -> Column:
    """Parse ASCII digits as the field's type, returning null if invalid or out of range."""
    number = text.try_cast("bigint")
    is_valid = text.rlike(r"\A[0-9]++\z") & (number <= FIELD_MAX_VALUES[field])
    return when(is_valid, number).cast(_TYPES[field])


def extract_fields(
    lines_df: DataFrame, fields: Sequence[str], store: MaterializeFn = materialize
) -> DataFrame:
    """Add a string column for each field, using its position in the source file's header.

    `outcome` is null for a well-formed record. Otherwise it marks the line as blank, a header,
    missing a required column or malformed.
    """
    outcome = (
        when(is_blank(), BLANK)
        .when(col("line_id") == col("header_id"), HEADER)
        .when(array_contains("places", 0), MISSING_COLUMN)
        .when(~array_size("cells").eqNullSafe(col("width")), MALFORMED)
    )
    values = [
        _trim_and_unquote(get("cells", col("places")[index] - 1)).alias(field)
        for index, field in enumerate(fields)
    ]
    headers_df = store(
        _parse_headers(_first_lines(lines_df.filter(~is_blank()), store), fields)
    )
    return (
        join_lookup(lines_df, headers_df, ["file_id"], ["line_id"])
        .withColumn("cells", split_fields(col("line_text")))
        .select(*lines_df.columns, outcome.alias("outcome"), *values)
    )


def parse_lines(
    lines_df: DataFrame,
    fields: Sequence[str],
    iso_times: bool = False,
    store: MaterializeFn = materialize,
) -> DataFrame:
    """Return every line with its `outcome` and typed fields, which are null if unparseable."""
    typed_columns = {
        field: parse_number(col(field), field)
        for field in fields
        if field in FIELD_MAX_VALUES
    }
    typed_columns["click_time"] = parse_time(col("click_time"), iso_times)
    validation_outcome = when(all_not_null(fields), ACCEPTED).otherwise(BAD_VALUE)
    return (
        extract_fields(lines_df, fields, store)
        .withColumns(typed_columns)
        .withColumn("outcome", coalesce("outcome", validation_outcome))
    )


def outcomes_by_file(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count total, blank and accepted lines per file, along with rejected lines by reason."""
    counts = [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in (BLANK, *REJECTIONS, ACCEPTED)
    ]
    return (
        parse_lines(lines_df, fields)
        .groupBy("file_id")
        .agg(count("*").alias("n_lines"), *counts)
    )


@dataclass(frozen=True)
class LoadedClicks:
    """Typed clicks and quarantined lines ingested from the labelled or scoring files.

    Both are stored in one table, with an `outcome=accepted` partition and one partition per
    rejection reason. Lines are therefore parsed once, and the clicks and the quarantine always
    reflect the same input. See `parse_time` for the extra formats that `iso_times` accepts.
    """

    table: StoredTable
    fields: tuple[str, ...]
    iso_times: bool = False

    @classmethod
    def labelled(cls, workspace: Workspace, iso_times: bool = False) -> LoadedClicks:
        """Return an instance backed by the workspace's `labelled_clicks` table."""
        return cls(
            workspace.table("labelled_clicks", "outcome"), LABELLED_FIELDS, iso_times
        )

    @classmethod
    def scoring(cls, workspace: Workspace, iso_times: bool = False) -> LoadedClicks:
        """Return an instance backed by the workspace's `scoring_clicks` table."""
        return cls(
            workspace.table("scoring_clicks", "outcome"), SCORING_FIELDS, iso_times
        )

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return to_ddl(
            {**CSV_LINES, "outcome": "string", **{f: _TYPES[f] for f in self.fields}}
        )

    def load(self, lines_df: DataFrame, input_tag: str | None = None) -> LoadedClicks:
        """Overwrite the table, unless it was loaded with the same input tag and `iso_times`."""
        if input_tag is None or self.table.notes != self._notes(input_tag):
            with scratch_tables(self.table.spark) as store:
                self.table.replace(
                    self.rows_to_store(lines_df, store), **self._notes(input_tag)
                )
        return self

    def load_files(self, path: str) -> LoadedClicks:
        """Load the CSV files at `path`, unless they are unchanged since the last load."""
        spark = self.table.spark
        input_tag = fingerprint(spark, path)
        if self.table.notes != self._notes(input_tag):
            with lines_of_files(spark, path) as lines_df:
                self.load(lines_df, input_tag)
        return self

    def rows_to_store(self, lines_df: DataFrame, store: MaterializeFn) -> DataFrame:
        """Parse the lines, retaining the raw text only for headers and rejected lines."""
        raw_text = when(col("outcome").isin(HEADER, *REJECTIONS), col("line_text"))
        return parse_lines(lines_df, self.fields, self.iso_times, store).withColumn(
            "line_text", raw_text
        )

    def clicks(self) -> DataFrame:
        """Return the accepted records."""
        return self.table.read([ACCEPTED]).select("line_id", *self.fields)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection `reason`."""
        return self.table.read(REJECTIONS).select(
            "line_id", "file_id", col("outcome").alias("reason"), "line_text"
        )

    def _notes(self, input_tag: str | None) -> dict:
        return {"input": input_tag, "iso_times": self.iso_times}


def _first_lines(lines_df: DataFrame, store: MaterializeFn) -> DataFrame:
    """Return each file's first line. Find the IDs first, as aggregating strings forces a sort."""
    first_ids_df = store(
        lines_df.groupBy("file_id").agg(F.min("line_id").alias("line_id"))
    )
    return filter_by_keys(lines_df, first_ids_df, "line_id", keep=True)


def _parse_headers(non_blank_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each file's header line ID, column count and 1-based field positions (0 if absent)."""
    names = transform(split_fields(col("header")), _unquote)
    positions = [coalesce(array_position("names", field), lit(0)) for field in fields]
    return (
        non_blank_df.groupBy("file_id")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line_text", "line_id").alias("header"),
        )
        .withColumn("names", names)
        .select(
            "file_id",
            "header_id",
            array_size("names").alias("width"),
            array(*positions).cast("array<int>").alias("places"),
        )
    )


def _unquote(cell: Column) -> Column:
    return when(cell.startswith('"'), cell.substr(lit(2), length(cell) - 2)).otherwise(
        cell
    )


def _trim_and_unquote(cell: Column) -> Column:
    return trim(_unquote(trim(cell)))
