"""Tokenize texts with a pretrained `tokenizers` vocabulary, in a deterministic document order."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from clickspark.llm.arrays import lengths_to_offsets, split_batches

# The dtype of token ids stored in binary columns.
ID_TYPE = np.dtype("<u4")

_ENCODE_BATCH_BYTES = 9 << 20
_REMEMBERED_BYTES = 40 << 20
_WORDS_PER_BATCH = 4096
_PROBE_TEXT = "It's a\ttest,\n\n of  2 Words . ÉTÉ!! Straße... x<|endoftext|>"
# Latin-1 letters, whose normalisation does not depend on the surrounding characters.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_WORD_PUNCT_PATTERN = f"^(?P<stem>[{_PLAIN_LETTERS}]+)(?P<tail>[[:punct:]]*)$"


class Encoder:
    """Encode texts with a tokenizer file that is read on the driver and broadcast to executors.

    Each document's token ids are followed by `end_id`; no other special token is added.

    Set `by_word` for a tokenizer that lowercases, drops whitespace, and encodes runs of letters
    and runs of punctuation independently. Each worker then encodes only the words missing from its
    LRU cache, which produces the same ids several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        local_tokenizer = _WorkerTokenizer(definition, ID_TYPE)
        probe = pa.array([_PROBE_TEXT])
        if by_word and not np.array_equal(
            local_tokenizer.by_word(probe)[0], local_tokenizer.whole(probe)[0]
        ):
            raise ValueError(f"{path} does not encode lower-cased words independently")
        max_id = max(end_id, *local_tokenizer.tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})
        self._end_id, self._by_word = end_id, by_word

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize `text` in a task, yielding each batch, its token ids and per-row token counts."""
        # Workers reuse the broadcast value across tasks, so the tokenizer cached in it persists.
        worker_state = self._per_worker.value
        if "vocabulary" not in worker_state:
            worker_state["vocabulary"] = _WorkerTokenizer(
                worker_state["definition"], self.id_type
            )
        encode = (
            worker_state["vocabulary"].by_word
            if self._by_word
            else worker_state["vocabulary"].whole
        )
        for batch in split_batches(batches, max_bytes=_ENCODE_BATCH_BYTES):
            ids, lengths = encode(batch["text"])
            yield batch, np.insert(ids, np.cumsum(lengths), self._end_id), lengths + 1


class _WorkerTokenizer:
    """Per-worker tokenizer. Its public methods return flattened token ids and per-text counts."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._spellings = {
            ord(letter): self._as_model_sees(letter) for letter in _PLAIN_LETTERS
        }
        cache_fields = {
            "word": pa.string(),
            "ids": pa.list_(pa.from_numpy_dtype(id_type)),
        }
        self._recent = pa.RecordBatch.from_pylist([], pa.schema(cache_fields))

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids(text.as_py()), self._id_type) for text in texts]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words_per_text = pc.ascii_split_whitespace(texts)
        words = words_per_text.flatten().dictionary_encode()
        encoded = self._ids_of_words(words.dictionary).take(words.indices)
        bounds = (
            encoded.offsets.take(words_per_text.offsets).to_numpy().astype(np.int64)
        )
        return encoded.values.to_numpy(), np.diff(bounds)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, splitting "Word," into "word" and "," to improve the cache hit rate."""
        matches = pc.extract_regex(words, _WORD_PUNCT_PATTERN)
        stems = pc.coalesce(pc.ascii_lower(pc.struct_field(matches, "stem")), words)
        suffixes = pc.struct_field(matches, "tail").fill_null("")
        parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        encoded = self._remembered_ids(parts.dictionary).take(interleaved_indices)
        return pa.ListArray.from_arrays(encoded.offsets.to_numpy()[::2], encoded.values)

    def _remembered_ids(self, distinct_words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._recent["word"], distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        encoded_batches = [self._recent.filter(match_indices.is_valid())]
        for i in range(0, len(miss_indices), _WORDS_PER_BATCH):
            words = distinct_words.take(miss_indices[i : i + _WORDS_PER_BATCH])
            ids = list(map(self._ids_of_word, words.to_numpy(zero_copy_only=False)))
            encoded_batches.append(pa.record_batch([words, ids], self._recent.schema))
        cache = pa.concat_batches(
            [*encoded_batches, self._recent.filter(match_indices.is_null())]
        )
        self._recent = cache[: len(cache) * _REMEMBERED_BYTES // cache.nbytes]
        return cache["ids"].take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _ids_of_word(self, word: str) -> list[int]:
        if word.strip(_PLAIN_LETTERS):
            return self._ids(word)
        # Latin-1 letters can skip normalisation and pre-tokenization, which cost more than the model.
        return [
            token.id for token in self._model.tokenize(word.translate(self._spellings))
        ]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)[0][0]
        )


def sort_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return `doc_id`, `text`, `extra_cols` and partition id `part`, globally sorted by `doc_id`.

    Null ids sort last, and a hash of the text breaks ties. Null texts become empty strings, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    text = coalesce(make_valid_utf8("text"), lit(""))
    return (
        docs.select(col("doc_id").cast("long"), "text", *extra_cols)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns({"text": text, "part": spark_partition_id()})
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Return the bytes of `values` as a binary array whose row i holds `lengths[i]` values."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )
