"""Exactly-once streaming sinks for stored tables.

After an interruption, Spark replays the last micro-batch with the same batch ID. Each table commits
the batch ID atomically with the data, which makes replays idempotent.

These jobs do not use watermarks because every click must be counted, however late it arrives.
Small state lives in Spark's state store, while state that grows with the log lives in the stored
table. Each batch appends only its delta; deltas are merged on read and compacted periodically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickspark.sources.tables import StoredTable, Workspace


@dataclass(frozen=True)
class StreamJob:
    """A stream with its `foreachBatch` handler (`absorb`) and stored result reader (`read`)."""

    stream: DataFrame
    workspace: Workspace
    absorb: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch at the given interval."""
        return self._writer().trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data available since the last run, then stop and return the stored result."""
        query = self._writer().trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.workspace.path}/checkpoint")
            .foreachBatch(self.absorb)
        )


def is_new_batch(batch_id: int, table: StoredTable) -> bool:
    """Return whether the batch is not yet committed. Its write must record `batch_id` in `notes`."""
    return batch_id > table.notes.get("batch_id", -1)


def make_append_sink(
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` handler that appends each transformed batch exactly once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, table):
            table.append(transform(batch), batch_id=batch_id)

    return write_batch
