"""The staged plan: split by date, then add features to each split in checkpointed stages.

Features are computed within each split, except for the rates, which are fitted on train. The
validation score is therefore a fair estimate of performance on the scoring log.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from clickspark.functions.times import with_time_parts
from clickspark.operators.behaviour import (
    SPLIT_HOUR_COUNT,
    SPLIT_QUARTER_COUNTS,
    with_imputed_counts,
)
from clickspark.operators.rates import fit_rates, with_rates
from clickspark.operators.splits import (
    SPLIT_ROW_KEY,
    SplitDates,
    in_split,
    split_by_date,
)
from clickspark.plans.stages import is_current, run_stage
from clickspark.schema import CATEGORIES, TRAIN
from clickspark.sources.tables import MissingTableError, StoredTable, Workspace

STAGES = ("split", "time", "quarter_counts", "hour_counts", "rates")
SPLIT, TIME, QUARTER_COUNTS, HOUR_COUNTS, RATES = STAGES

RATE_COLUMNS = tuple(f"{feature}_rate" for feature in CATEGORIES)


class StagedPlan:
    """A feature pipeline that writes one workspace table per stage, partitioned by split."""

    def __init__(self, workspace: Workspace, dates: SplitDates | None = None) -> None:
        self._workspace = workspace
        self._dates = dates or SplitDates.of(workspace.spark)

    def table(self, stage: str) -> StoredTable:
        """Return the stage's output table, which holds all three splits."""
        return self._workspace.table(stage, partition_by="split")

    def run(
        self,
        stages: Collection[str] = STAGES,
        logs: tuple[DataFrame, DataFrame] | None = None,
        input_tag: str | None = None,
    ) -> DataFrame:
        """Run the selected stages in pipeline order and return the last stage's stored output.

        The split stage requires `logs` as (labelled, scoring). Each later stage builds on upstream
        output from this or a previous run, and fails unless the split and time stages before it
        have completed. Stages already completed for the same input are skipped; for the split
        stage, this requires an `input_tag` that changes whenever the logs do.
        """
        if not stages or not set(stages) <= set(STAGES):
            raise ValueError(f"Choose one or more of the stages {STAGES}, not {stages}")
        current_table = self.table(SPLIT)
        if SPLIT in stages:
            if logs is None:
                raise ValueError("The split stage needs the two logs")
            tag = input_tag and f"{input_tag} {self._dates}"
            run_stage(current_table, tag, partial(split_by_date, *logs, self._dates))
        for stage in STAGES[1 : max(map(STAGES.index, stages)) + 1]:
            table = self.table(stage)
            if stage in stages:
                compute = partial(self._add_features, stage, current_table.read())
                current_table = run_stage(table, current_table.write_id, compute)
            elif is_current(table, current_table.write_id):
                current_table = table
            elif stage == TIME:
                raise MissingTableError(
                    f"{table.path} was not finished from the stored splits"
                )
        return current_table.read()

    def _add_features(self, stage: str, splits_df: DataFrame) -> DataFrame:
        if stage == TIME:
            return with_time_parts(splits_df).drop("click_time")
        if stage == QUARTER_COUNTS:
            return with_imputed_counts(splits_df, SPLIT_QUARTER_COUNTS)
        if stage == HOUR_COUNTS:
            return with_imputed_counts(splits_df, SPLIT_HOUR_COUNT)
        lookup_table = self._workspace.table("rate_lookup")
        rates_df = lookup_table.replace(fit_rates(splits_df.filter(in_split(TRAIN))))
        return with_rates(splits_df, rates_df, SPLIT_ROW_KEY)
