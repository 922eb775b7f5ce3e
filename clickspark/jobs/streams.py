"""Streaming jobs that process all available input files and then stop.

When rerun with the same `work_dir`, a job processes only files added since the last run.
`files_per_batch` limits the micro-batch size. Two jobs read all pending files in one batch by
default, because they reject batches that arrive out of `line_id` or `row_id` order. To run
continuously, build the job from `clickspark.streaming` and call `start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.models.trees import Trees
from clickspark.sources.csv_records import LoadedClicks
from clickspark.sources.logs import read_input, stream_input
from clickspark.sources.tables import Workspace
from clickspark.streaming import features, ingest


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each incoming scoring CSV file exactly once and quarantine invalid lines."""
    workspace = Workspace(spark, work_dir)
    lines_df = stream_input(spark, data_dir, "scoring_csv", files_per_batch)
    return ingest.csv_ingest(
        lines_df, LoadedClicks.scoring(workspace), workspace
    ).catch_up()


def stream_click_gaps(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute each new click's previous-click gap and update its predecessor's next-click gap."""
    clicks_df = stream_input(spark, data_dir, "labelled_log", files_per_batch)
    return features.click_gaps(clicks_df, Workspace(spark, work_dir)).catch_up()


def stream_split_router(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Add time parts to new labelled clicks and route them to the train and validation splits."""
    clicks_df = stream_input(spark, data_dir, "labelled_log", files_per_batch)
    scoring_df = read_input(spark, data_dir, "scoring_log")
    return ingest.split_router(
        clicks_df, scoring_df, Workspace(spark, work_dir)
    ).catch_up()


def stream_quarter_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Maintain per-user click counts for each quarter hour and the two preceding it."""
    clicks_df = stream_input(spark, data_dir, "labelled_log", files_per_batch)
    return features.quarter_counts(clicks_df, Workspace(spark, work_dir)).catch_up()


def stream_hourly_distincts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Maintain distinct app and channel counts per visitor and hour."""
    clicks_df = stream_input(spark, data_dir, "labelled_log", files_per_batch)
    return features.hourly_distincts(clicks_df, Workspace(spark, work_dir)).catch_up()


def stream_channel_rates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Maintain click counts and attribution rates per channel and hour."""
    clicks_df = stream_input(spark, data_dir, "labelled_log", files_per_batch)
    return features.channel_rates(clicks_df, Workspace(spark, work_dir)).catch_up()


def stream_rate_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Enrich incoming scoring clicks with attribution rates from the full labelled log."""
    clicks_df = stream_input(spark, data_dir, "scoring_log", files_per_batch)
    labelled_df = read_input(spark, data_dir, "labelled_log")
    enriched_df = ingest.rate_enrichment(
        clicks_df, labelled_df, Workspace(spark, work_dir)
    ).catch_up()
    return enriched_df.select(
        "click_id", *enriched_df.columns[len(clicks_df.columns) :]
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Store the imported model's score for each new click and aggregate by channel and hour."""
    clicks_df = stream_input(spark, data_dir, "scoring_log", files_per_batch)
    trees = Trees.from_table(read_input(spark, data_dir, "model_nodes"))
    return ingest.model_scoring(clicks_df, trees, Workspace(spark, work_dir)).catch_up()


def stream_label_updates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Keep each corrected click's latest version, handling duplicate and out-of-order updates."""
    updates_df = stream_input(spark, data_dir, "labelled_updates", files_per_batch)
    return ingest.label_updates(updates_df, Workspace(spark, work_dir)).catch_up()
