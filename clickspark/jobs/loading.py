"""Jobs that ingest CSV data and select rows by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickspark.operators.positions import first_rows, with_row_number, rows_between
from clickspark.operators.slicing import repartition_small_scan
from clickspark.operators.splits import POOLED_ORDER, split_by_position
from clickspark.schema import CLICK_COLUMNS, LABEL, LABELLED, SCORING
from clickspark.sources.csv_records import (
    LABELLED_FIELDS,
    LoadedClicks,
    outcomes_by_file,
)
from clickspark.sources.logs import read_input, read_logs
from clickspark.sources.tables import Workspace

# Row counts for a trial run and a full training set.
TRIAL_ROWS = 10_000
TRAINING_ROWS = 40_000_000


def load_labelled_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the labelled CSV data into a typed table and quarantine invalid lines."""
    lines = repartition_small_scan(
        read_input(spark, data_dir, "labelled_csv"), "line_id"
    )
    return LoadedClicks.labelled(Workspace(spark, work_dir)).load(lines).clicks()


def load_scoring_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the scoring CSV data into a typed table and quarantine invalid lines."""
    lines = repartition_small_scan(
        read_input(spark, data_dir, "scoring_csv"), "line_id"
    )
    return LoadedClicks.scoring(Workspace(spark, work_dir)).load(lines).clicks()


def load_labelled_files(
    spark: SparkSession, path: str, work_dir: str | None = None, iso_times: bool = False
) -> DataFrame:
    """Load a directory of labelled CSV files, numbering clicks in file name and line order."""
    loaded = LoadedClicks.labelled(Workspace(spark, work_dir), iso_times).load_files(
        path
    )
    return with_row_number(loaded.clicks(), ["line_id"]).select(
        "row_position", *LABELLED_FIELDS
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, and rejected lines by reason, for each labelled CSV file."""
    lines = repartition_small_scan(
        read_input(spark, data_dir, "labelled_csv"), "line_id"
    )
    return outcomes_by_file(lines, LABELLED_FIELDS)


def first_n_rows(spark: SparkSession, data_dir: str, n: int = TRIAL_ROWS) -> DataFrame:
    """Return the first `n` labelled rows by arrival, for a trial run or a bounded training set."""
    return first_rows(read_input(spark, data_dir, "labelled_log"), n)


def row_range(
    spark: SparkSession, data_dir: str, skip: int | None = None, n: int = TRAINING_ROWS
) -> DataFrame:
    """Skip the oldest labelled rows (7/9 of the log by default) and return the next `n`."""
    log = read_input(spark, data_dir, "labelled_log")
    if skip is None:
        skip = 7 * log.count() // 9
    numbered = with_row_number(rows_between(log, skip, n), ["row_id"], start=skip)
    return numbered.select("row_id", "row_position", *CLICK_COLUMNS, LABEL)


def number_pooled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scoring log to the labelled log, number the rows from 0 and split by position."""
    source = col("source")
    return with_row_number(
        split_by_position(*read_logs(spark, data_dir)), POOLED_ORDER
    ).select(
        "row_position",
        "split",
        when(source == LABELLED, col("id")).alias("row_id"),
        when(source == SCORING, col("id")).alias("click_id"),
        *CLICK_COLUMNS,
        LABEL,
    )
