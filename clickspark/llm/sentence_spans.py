"""Corpus-wide passage deduplication by matching spans of consecutive sentences.

A sentence ends at a newline, or at a word ending in `.`, `!` or `?`, optionally followed by a
closing quote or bracket. Every span that satisfies `SpanRule` is hashed by its words, ignoring
whitespace and ASCII case. The first occurrence of a span is kept, ordered by document and then by
position. The sentences of all other occurrences are removed, preserving any trailing newline.

Unpunctuated text, such as a transcript, would form a single sentence that only matches a complete
copy. Run-on sentences are therefore split by winnowing (Schleimer, Wilkerson and Aiken, 2003),
which selects the same split points in every copy of a passage. Each piece counts as a sentence.

- Null and empty texts, and texts too short for a span, are returned unchanged.
- If all of a document's sentences are removed, its text is left blank.
- Texts are never truncated, and duplicates within a single text are also detected.
- Null ids sort last, and a hash of the text breaks ties between ids.
- Rows with the same id and text are treated as one document and get the same result.
- Empty input produces an empty result. Other columns pass through, except that `n_chars` is updated
  to match the text and `n_removed_chars` is overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)

from clickspark.llm.arrays import (
    HASH_MULTIPLIER,
    split_batches,
    sorted_distinct,
    is_run_start,
)
from clickspark.llm.documents import (
    attach,
    sql_let,
    column_ddl,
    select_keyed_rows,
    select_keyed_texts,
    split_by_bloom_filter,
    with_text,
)
from clickspark.llm.words import Words
from clickspark.sources.scratch import materialize, scratch_tables

_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))


@dataclass(frozen=True)
class SpanRule:
    """Criteria for selecting the sentence spans to compare.

    A span has `sentences` sentences. If it has fewer than `min_words` words, it is extended both
    forwards and backwards so that short phrases are not flagged as duplicates. A span with fewer
    sentences also qualifies if it has at least `long_words` words, so that duplicates made of long
    sentences are not missed.

    A sentence with more than `run_on_words` words is split at each word that has the minimum hash
    in a window of `piece_words` words. A duplicate passage within such sentences is therefore
    always detected if it has at least `long_words + 2 * piece_words` words.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25
    run_on_words: int = 40
    piece_words: int = 12

    def piece_starts(self, bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the word indices at which to split run-on sentences, given all word hashes."""
        lengths = np.diff(bounds)
        run_on_indices = np.flatnonzero(np.repeat(lengths > self.run_on_words, lengths))
        if len(run_on_indices) < self.piece_words:
            return run_on_indices[:0]
        windows = np.lib.stride_tricks.sliding_window_view(
            hashes[run_on_indices], self.piece_words
        )
        start, offset = np.nonzero(windows == windows.min(axis=1, keepdims=True))
        sentence_ids = np.searchsorted(bounds, run_on_indices, "right")
        return run_on_indices[
            (start + offset)[
                sentence_ids[start] == sentence_ids[start + self.piece_words - 1]
            ]
        ]

    def spans(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's `[start, end)` word range, given sentence boundaries as word indices."""
        indices, n = np.arange(len(bounds)), len(bounds)
        forward_ends = np.maximum(
            indices + self.sentences, np.searchsorted(bounds, bounds + self.min_words)
        )
        latest_starts = np.searchsorted(bounds, bounds - self.min_words, "right") - 1
        backward_starts = np.minimum(indices - self.sentences, latest_starts)
        pairs = [
            (indices * n + forward_ends)[forward_ends < n],
            (backward_starts * n + indices)[backward_starts >= 0],
        ]
        for length in range(1, self.sentences):
            start = np.flatnonzero(
                bounds[length:] - bounds[:-length] >= self.long_words
            )
            pairs.append(start * n + start + length)
        start, end = np.divmod(sorted_distinct(np.concatenate(pairs)), n)
        return bounds[start], bounds[end]


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from each text and add `n_removed_chars`, keeping all rows."""
    rows = attach(select_keyed_rows(docs), find_repeated_spans(docs, rule), "doc")
    retained_segments_sql = """zip_with(
        array_prepend(cuts.stop, 0), array_append(cuts.start, octet_length(bytes)),
        (start, stop) -> string(substring(bytes, start + 1, stop - start)))"""
    text_sql = sql_let(
        "bytes", "binary(row.text)", f"array_join({retained_segments_sql}, '')"
    )
    rows = rows.withColumn("text", expr(f"if(cuts IS NULL, row.text, {text_sql})"))
    n_removed = expr("if(cuts IS NULL, 0L, length(row.text) - length(text))")
    return with_text(rows, n_removed_chars=n_removed)


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return `cuts`, the sorted, disjoint byte ranges to remove, for each `doc` with duplicates."""
    texts = select_keyed_texts(docs)
    hash_cols = ["digest", "checksum"]
    schema = (
        f"{column_ddl(texts, 'doc')}, start int, stop int, digest long, checksum int"
    )
    with scratch_tables(docs.sparkSession) as store:
        spans = store(texts.mapInArrow(partial(_hash_spans, rule), schema))
        # Most spans are unique and can be ruled out by shuffling only their digest.
        dup_digests = store(
            spans.groupBy("digest").count().filter("count > 1").select("digest")
        )
        candidates = split_by_bloom_filter(spans, dup_digests, "digest")[0].join(
            dup_digests, "digest", "left_semi"
        )
        candidates = store(candidates).withColumn("place", struct("doc", "start"))
        first_spans = store(
            candidates.groupBy(*hash_cols).agg(F.min("place").alias("first"))
        )
        return materialize(
            _merge_overlapping_spans(
                candidates.join(first_spans, hash_cols).filter("place <> first")
            )
        )


def _hash_spans(
    rule: SpanRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"], lower_ascii=True)
        hashes, (starts_line, starts_sentence) = words.hashes(), _find_boundaries(words)
        starts_sentence[rule.piece_starts(np.flatnonzero(starts_sentence), hashes)] = (
            True
        )
        start, end = rule.spans(np.flatnonzero(starts_sentence))
        in_same_text = words.owner[start] == words.owner[end - 1]
        start = start[in_same_text]
        end = end[in_same_text]
        digests, checksums = _range_hashes(hashes, start, end)
        keep_idx, last_idx = _collapse_overlapping_repeats(start, end, digests)
        start = start[keep_idx]
        end = end[last_idx]
        digests = digests[keep_idx]
        checksums = checksums[keep_idx]
        stop_offsets = np.where(
            starts_line[end], words.ends[end - 1], words.starts.take(end, mode="clip")
        )
        text_offsets = words.text_bounds[words.owner[start]]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(words.owner[start]),
                "start": (words.starts[start] - text_offsets).astype(np.int32),
                "stop": (stop_offsets - text_offsets).astype(np.int32),
                "digest": digests.view(np.int64),
                "checksum": checksums.astype(np.int32),
            }
        )


def _find_boundaries(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return line-start and sentence-start masks, with an entry per word and one for the batch end."""
    starts_line = np.zeros(len(words.starts) + 1, bool)
    starts_line[0] = True
    starts_line[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    last = words.data[words.ends - 1]
    second_last = words.data[words.ends - 2]
    ends_sentence = _IS_TERMINATOR[last] | (
        _IS_CLOSING_PUNCTUATION[last] & _IS_TERMINATOR[second_last]
    )
    return starts_line, starts_line | np.append(False, ends_sentence)


def _range_hashes(
    hashes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a polynomial hash and a sum for each range of word hashes, using prefix sums."""

    def sum_ranges(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values)
        return prefix_sums[end - 1] - prefix_sums[start] + values[start]

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    shifted_hashes = sum_ranges(hashes * compute_powers(int(HASH_MULTIPLIER)))
    return shifted_hashes * compute_powers(pow(int(HASH_MULTIPLIER), -1, 1 << 64))[
        start
    ], sum_ranges(hashes)


def _collapse_overlapping_repeats(
    start: np.ndarray, end: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the spans to keep and of the last span merged into each.

    Repetitive text produces long runs of identical, overlapping spans. All but the first span of a
    run will be removed anyway, so the second is extended to cover the rest.
    """
    is_repeat = ~is_run_start(digests) & (start < np.roll(end, 1))
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))
    return np.flatnonzero(keep_mask), np.flatnonzero(np.roll(keep_mask, -1))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("cut", count_if("opens").over(doc_window))
        .groupBy("doc", "cut")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("cuts"))
    )
