"""Streaming jobs for CSV ingestion, split routing, enrichment, scoring and label updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickspark.functions.columns import all_not_null, sum_columns
from clickspark.functions.labels import sigmoid
from clickspark.functions.times import TIME_PARTS, hour_start, with_time_parts
from clickspark.incremental.updates import newest_versions
from clickspark.models.imported import with_margin
from clickspark.models.trees import Trees
from clickspark.operators.rates import fit_rates, with_rates
from clickspark.operators.splits import SplitDates, date_split
from clickspark.schema import CATEGORIES, CODES, CSV_LINES, LABEL, SCORING_LOG, to_ddl
from clickspark.sources.csv_records import HEADER, LoadedClicks, is_blank
from clickspark.sources.scratch import scratch_tables
from clickspark.sources.tables import Workspace
from clickspark.streaming.sinks import StreamJob, make_append_sink, is_new_batch


def csv_ingest(
    lines: DataFrame, target: LoadedClicks, workspace: Workspace
) -> StreamJob:
    """Parse incoming CSV lines, append them as typed clicks and quarantine malformed lines.

    A file may span multiple batches; later batches are parsed using its stored header. A batch
    fails if it contains a line that precedes that header.
    """
    table = target.table.create_if_missing(target.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(batch_id, table):
            return
        with scratch_tables(workspace.spark) as materialize_fn:
            incoming = batch.withColumn("is_new", lit(True))
            if table.folders([HEADER]):
                offsets = (
                    batch.filter(~is_blank()).groupBy("file_id").agg(F.min("line_id"))
                )
                headers = materialize_fn(
                    table.read([HEADER]).join(
                        offsets.toDF("file_id", "start"), "file_id"
                    )
                )
                if late := headers.filter("start <= line_id").first():
                    raise ValueError(
                        f"File {late.file_id} arrived before its line {late.start}"
                    )
                incoming = incoming.union(headers.select(*CSV_LINES, lit(False)))
            new_rows = (
                target.rows_to_store(incoming, materialize_fn)
                .filter("is_new")
                .drop("is_new")
            )
            table.append(new_rows, batch_id=batch_id)

    return StreamJob(lines, workspace, write_batch, target.clicks)


def split_router(
    labelled: DataFrame,
    scoring: DataFrame,
    workspace: Workspace,
    dates: SplitDates | None = None,
) -> StreamJob:
    """Add time parts to incoming labelled clicks and append them to the train or validation split.

    `scoring` is a static DataFrame that determines the eligible hours. Other clicks are dropped.
    """
    routed = (
        with_time_parts(labelled)
        .select(
            "row_id",
            date_split(scoring, dates).alias("split"),
            *CODES,
            LABEL,
            *TIME_PARTS,
        )
        .filter("split IS NOT NULL")
    )
    table = workspace.table("splits", "split").create_if_missing(routed.schema)
    return StreamJob(routed, workspace, make_append_sink(table), table.read)


def rate_enrichment(
    scoring: DataFrame, labelled: DataFrame, workspace: Workspace
) -> StreamJob:
    """Append incoming scoring clicks enriched with attribution rates from the static labelled log.

    The rates are fitted and persisted on the first run, then reused after a restart.
    """
    lookup = workspace.table("rate_lookup")
    if not lookup.exists():
        lookup.replace(fit_rates(with_time_parts(labelled)))
    schema = {**SCORING_LOG, **{f"{feature}_rate": "double" for feature in CATEGORIES}}
    table = workspace.table("enriched_clicks").create_if_missing(to_ddl(schema))

    def enrich(batch: DataFrame) -> DataFrame:
        return with_rates(with_time_parts(batch), lookup.read(), ["click_id"]).select(
            *schema
        )

    return StreamJob(scoring, workspace, make_append_sink(table, enrich), table.read)


def model_scoring(scoring: DataFrame, trees: Trees, workspace: Workspace) -> StreamJob:
    """Append each incoming click's `score` and maintain the mean and max per channel and hour."""
    scored = with_margin(scoring, trees).select(
        "click_id", "channel", hour_start(), sigmoid(col("margin")).alias("score")
    )
    scores_table = workspace.table("scores").create_if_missing(scored.schema)
    hourly_table = workspace.table("hourly_scores").create_if_missing(
        "channel int, hour_start timestamp_ntz, n_clicks bigint, total double, max_score double"
    )
    group_keys = ["channel", "hour_start"]

    def aggregate_scores(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*group_keys).agg(
            *sum_columns("n_clicks", "total"), F.max("max_score").alias("max_score")
        )

    def merge_aggregates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return aggregate_scores(existing.unionByName(incoming))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        make_append_sink(scores_table)(batch, batch_id)
        if is_new_batch(batch_id, hourly_table):
            clicks = scores_table.read_last_write().filter(all_not_null(group_keys))
            partials = clicks.selectExpr(
                "*", "1 AS n_clicks", "score AS total", "score AS max_score"
            )
            hourly_table.merge(
                aggregate_scores(partials),
                group_keys,
                merge_aggregates,
                batch_id=batch_id,
            )

    def read_result() -> DataFrame:
        mean_expr = "total / n_clicks AS mean_score"
        return hourly_table.read().selectExpr(
            *group_keys, "n_clicks", mean_expr, "max_score"
        )

    return StreamJob(scored, workspace, write_batch, read_result)


def label_updates(updates: DataFrame, workspace: Workspace) -> StreamJob:
    """Maintain the latest update for each row and its distinct update count, `n_versions`."""
    table = workspace.table("newest_updates").create_if_missing(updates.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, table):
            table.accumulate(batch, lambda df: df.distinct(), batch_id=batch_id)

    def read_result() -> DataFrame:
        return newest_versions(table.read().distinct(), count("*").alias("n_versions"))

    return StreamJob(updates, workspace, write_batch, read_result)
