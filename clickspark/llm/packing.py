"""Pack documents into fixed-length token windows that each match the target source mixture.

Each source is a token queue holding its documents in id order. Each window is one round of deficit
round-robin (Shreedhar and Varghese, 1995). A queue is credited its share of the remaining capacity,
emits as many whole tokens as its credit covers, and carries the remainder into the next window as
its deficit. Documents are split wherever a turn ends, so only the final window is padded. Once a
queue is exhausted, its capacity is redistributed to the others in proportion to their weights.

A queue's deficit is its total credit minus the tokens it has emitted, and both can be computed from
the window index. Each task can therefore resume the schedule at any document with the correct
deficits, and the result does not depend on partitioning.

Scheduling has two levels, so that no task needs the totals of all sources. Explicitly weighted or
most frequent sources get their own queues. All others share one queue, whose allocation is split
recursively between two halves of the sources by token count, down to individual sources. Each split
carries its deficit forward.

- A null or empty text encodes to just the end-of-text token. A very long text spans many windows.
- Null sources are treated as a single source in the shared queue.
- Null ids sort last, ties are broken by a hash of the text, and duplicate rows are all packed.
- Empty input gives no pieces. Columns other than `doc_id`, `text` and `source` are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
    substring,
)

from clickspark.functions.columns import array_literal
from clickspark.llm.arrays import lengths_to_offsets, split_batches
from clickspark.llm.tokens import ID_TYPE, Encoder, to_binary_array, sort_documents
from clickspark.operators.lookups import join_lookup
from clickspark.sources.scratch import materialize

# Number of most frequent sources that get their own queue when no weights are given.
DIRECT_TURNS = 64

_SHARED_QUEUE = 0
# Weights are scaled to integers with this sum, so that credits are exact and cannot overflow.
_WEIGHT_UNITS = 1 << 30
_SPLIT_BATCH_BYTES = 4 << 20
_PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, "
    "offset long, ids binary"
)


class RoundRobinSchedule:
    """Deficit round-robin schedule for queues with given token `totals` and positive `weights`."""

    def __init__(
        self,
        totals: Mapping[int, int],
        weights: Mapping[int, float],
        window_tokens: int,
    ) -> None:
        scale = _WEIGHT_UNITS / (sum(weights[queue] for queue in totals) or 1)
        int_weights = {queue: max(1, round(weights[queue] * scale)) for queue in totals}
        # Serve queues in order of exhaustion, so later ones can fill any unused capacity.
        order = sorted(
            totals,
            key=lambda queue: (Fraction(totals[queue], int_weights[queue]), queue),
        )
        self.turns = [
            (
                queue,
                totals[queue],
                Fraction(int_weights[queue], sum(map(int_weights.get, order[i:]))),
            )
            for i, queue in enumerate(order)
        ]
        self.window_tokens = window_tokens
        self.n_tokens = sum(totals.values())

    def sent_before(
        self, windows: np.ndarray, queues: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens emitted before each window by the given queue and by earlier queues."""
        total_emitted = np.minimum(windows * self.window_tokens, self.n_tokens)
        remaining = total_emitted.copy()
        queue_emitted = np.zeros_like(total_emitted)
        preceding = np.zeros_like(total_emitted)
        for queue, total, share in self.turns:
            quotient, remainder = np.divmod(remaining, share.denominator)
            credit = (
                quotient * share.numerator
                + remainder * share.numerator // share.denominator
            )
            emitted = np.minimum(credit, total)
            in_queue = queues == queue
            queue_emitted[in_queue], preceding[in_queue] = (
                emitted[in_queue],
                (total_emitted - remaining)[in_queue],
            )
            remaining -= emitted
        return queue_emitted, preceding

    def window_of(self, positions: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Find the window containing the token at each queue position, using binary search."""
        windows = np.zeros_like(positions)
        for bit in reversed(range((self.n_tokens // self.window_tokens).bit_length())):
            candidates = windows + (1 << bit)
            windows = np.where(
                self.sent_before(candidates, queues)[0] <= positions,
                candidates,
                windows,
            )
        return windows


class _SourceSchedule:
    """Per-source schedule for the documents in a batch.

    Each source belongs to nested groups of 1, 2, 4, ... sources, with token totals `group_tokens`.
    The bits of its `rank` indicate whether each group is the first or second half of its parent.
    """

    def __init__(self, schedule: RoundRobinSchedule, batch: pa.RecordBatch) -> None:
        self._schedule = schedule
        self._queues = batch["queue"].to_numpy()
        group_tokens = (
            batch["group_tokens"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        self._splits = [
            (
                batch["rank"].to_numpy() >> level & 1 == 0,
                group_tokens[level],
                group_tokens[level + 1],
            )
            for level in range(len(group_tokens) - 1)
        ]

    def sent_before(
        self, windows: np.ndarray, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count tokens emitted before each window by the document's source and by earlier ones."""
        emitted, preceding = self._schedule.sent_before(windows, self._queues[doc_idx])
        for is_first, group_tokens, parent_tokens in reversed(self._splits):
            first_emitted = _mul_div(
                emitted,
                np.where(is_first, group_tokens, parent_tokens - group_tokens)[doc_idx],
                parent_tokens[doc_idx],
            )
            preceding += np.where(is_first[doc_idx], 0, first_emitted)
            emitted = np.where(
                is_first[doc_idx], first_emitted, emitted - first_emitted
            )
        return emitted, preceding

    def window_of(self, positions: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Find the window containing the token at each position in the document's source."""
        for is_first, group_tokens, parent_tokens in self._splits:
            # Taking the bitwise complement before and after turns rounding down into rounding up.
            complement_mask = -is_first[doc_idx].astype(np.int64)
            positions = (
                _mul_div(
                    positions ^ complement_mask,
                    parent_tokens[doc_idx],
                    group_tokens[doc_idx],
                )
                ^ complement_mask
            )
        return self._schedule.window_of(positions, self._queues[doc_idx])


def pack_pieces(
    docs_df: DataFrame,
    encoder: Encoder,
    window_tokens: int = 2048,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Assign every token to a window and return one row per document piece in a window.

    A piece covers `length` of the `doc_tokens` tokens of `doc_id`, beginning at `start`. It sits at
    `offset` in window `sequence_id`, and `ids` holds its tokens as little-endian 32-bit integers.

    `weights` maps source names to target shares. The key None sets the weight of the queue shared
    by all other sources, which defaults to the smallest weight given. Without weights, the targets
    are the corpus's own token shares, the only mixture that can be sustained to the final window.
    """
    if window_tokens < 1 or (weights and min(weights.values()) <= 0):
        raise ValueError("The window length and all weights must be positive")
    source_col = col("source").cast("string")
    if weights:
        source_names = sorted(name for name in weights if name is not None)
    else:
        source_counts_df = (
            docs_df.filter(source_col.isNotNull())
            .groupBy(source_col.alias("name"))
            .count()
        )
        source_names = [
            row.name
            for row in source_counts_df.orderBy(desc("count"), "name").take(
                DIRECT_TURNS
            )
        ]
    queue_col = array_position(array_literal(source_names, "string"), source_col)
    queue_col = coalesce(queue_col, lit(_SHARED_QUEUE)).alias("queue")
    queued_df = sort_documents(docs_df, source_col, queue_col).mapInArrow(
        partial(_encode_and_enqueue, encoder),
        "doc_id long, source string, queue long, part int, place long, doc_tokens long, ids binary",
    )
    queued_df = materialize(queued_df, compression="zstd")

    running_window = Window.partitionBy("source").orderBy("part")
    partitions_df = queued_df.groupBy("queue", "source", "part").agg(
        F.sum("doc_tokens").alias("size")
    )
    partitions_df = materialize(
        partitions_df.withColumn(
            "before", F.sum("size").over(running_window) - col("size")
        )
    )
    queue_totals = queue_weights = dict(
        partitions_df.groupBy("queue").sum("size").collect()
    )
    if weights:
        queue_weights = {
            queue_id: weights[name] for queue_id, name in enumerate(source_names, 1)
        }
        queue_weights[_SHARED_QUEUE] = weights.get(None, min(weights.values()))

    positioned_df = join_lookup(
        queued_df, partitions_df.drop("queue", "size"), ["source", "part"], ["place"]
    )
    positioned_df = _with_source_groups(positioned_df, partitions_df)
    positioned_df = positioned_df.withColumn("place", col("before") + col("place"))
    schedule = RoundRobinSchedule(queue_totals, queue_weights, window_tokens)
    return positioned_df.mapInArrow(
        partial(_split_into_pieces, schedule, encoder.id_type), _PIECE_SCHEMA
    )


def assemble_windows(
    pieces_df: DataFrame, window_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return `n_tokens`, padded `ids`, `doc_ids` and `piece_lengths` for each `sequence_id`."""
    padding = lit(np.full(window_tokens, pad_id, ID_TYPE).tobytes())
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = concat(
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)), padding
    )
    return (
        pieces_df.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            substring(token_ids, 1, window_tokens * ID_TYPE.itemsize).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def _with_source_groups(df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Add the `rank` and `group_tokens` of each row's source within the shared queue."""
    shared_queue_df = partitions_df.filter(col("queue") == _SHARED_QUEUE)
    sources_df = shared_queue_df.groupBy("source").agg(F.sum("size").alias("tokens"))
    levels = range(max(0, sources_df.count() - 1).bit_length() + 1)
    defaults = {
        "rank": lit(0),
        "group_tokens": array_repeat(lit(1).cast("long"), len(levels)),
    }
    if len(levels) == 1:
        return df.withColumns(defaults)
    ranked_df = sources_df.selectExpr(
        "*", "row_number() OVER (ORDER BY tokens, source) - 1 AS rank"
    )
    group_sums = ", ".join(
        f"sum(tokens) OVER (PARTITION BY shiftright(rank, {level}))" for level in levels
    )
    groups_df = materialize(
        ranked_df.selectExpr("source", "rank", f"array({group_sums}) AS group_tokens")
    )
    df = join_lookup(df, groups_df, ["source"], ["part", "place"])
    return df.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _mul_div(
    values: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Compute `values * numerator // denominator`.

    Overflow in the intermediate products is safe because their difference is small.
    """
    estimate = (values * (numerator / denominator)).astype(np.int64)
    return estimate + (values * numerator - estimate * denominator) // denominator


def _encode_and_enqueue(
    encoder: Encoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition and add each document's per-source token offset (`place`) within it."""
    source_offsets: Counter[str | None] = Counter()
    for batch, token_ids, lengths in encoder.encode(batches):
        positions = []
        for source, length in zip(batch["source"].to_pylist(), lengths.tolist()):
            positions.append(source_offsets[source])
            source_offsets[source] += length
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "source", "queue", "part")
        }
        computed_cols = {
            "place": positions,
            "doc_tokens": lengths,
            "ids": to_binary_array(token_ids, lengths),
        }
        yield pa.record_batch(passthrough_cols | computed_cols)


def _split_into_pieces(
    schedule: RoundRobinSchedule, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids", _SPLIT_BATCH_BYTES):
        source_schedule = _SourceSchedule(schedule, batch)
        doc_starts = batch["place"].to_numpy()
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        doc_idx, windows = _find_candidate_windows(
            source_schedule, doc_starts, doc_ends
        )
        emitted, preceding = source_schedule.sent_before(windows, doc_idx)
        emitted_after, preceding_after = source_schedule.sent_before(
            windows + 1, doc_idx
        )
        piece_starts = np.maximum(emitted, doc_starts[doc_idx])
        lengths = np.minimum(emitted_after, doc_ends[doc_idx]) - piece_starts
        token_ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype(
            ID_TYPE
        )
        passthrough_cols = {
            name: batch[name].take(doc_idx)
            for name in ("doc_id", "source", "doc_tokens")
        }
        computed_cols = {
            "start": piece_starts - doc_starts[doc_idx],
            "length": lengths,
            "sequence_id": windows,
            "offset": preceding_after - preceding + piece_starts - emitted,
            "ids": to_binary_array(token_ids, lengths),
        }
        yield pa.record_batch(passthrough_cols | computed_cols).filter(lengths > 0)


def _find_candidate_windows(
    source_schedule: _SourceSchedule, doc_starts: np.ndarray, doc_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (document, window) index pairs where the window may overlap the document."""
    all_docs = np.arange(len(doc_starts))
    first_window = source_schedule.window_of(doc_starts, all_docs)
    last_window = source_schedule.window_of(doc_ends - 1, all_docs)
    n_steps = np.minimum(last_window - first_window + 1, doc_ends - doc_starts)
    doc_idx = np.repeat(all_docs, n_steps)
    step = np.arange(len(doc_idx)) - lengths_to_offsets(n_steps)[doc_idx]
    windows = first_window[doc_idx] + step
    is_sparse = (n_steps <= last_window - first_window)[doc_idx]
    # A queue credited less than one token per window skips windows, so look up each of its tokens.
    if is_sparse.any():
        sparse_docs = doc_idx[is_sparse]
        windows[is_sparse] = source_schedule.window_of(
            doc_starts[sparse_docs] + step[is_sparse], sparse_docs
        )
    is_new_pair = (step == 0) | (windows != np.roll(windows, 1))
    return doc_idx[is_new_pair], windows[is_new_pair]
