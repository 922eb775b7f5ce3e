"""Read and write a corpus as binary files of token ids, in ascending `doc_id` order.

Each file is a self-contained shard of complete documents. File layout (little-endian):

    "PFORTOK1" | shard rank i64 | documents i64 | tokens i64
    per document: doc_id i64 | id is null u8 | tokens u32
    per block: byte offset u32
    patched frame-of-reference blocks, see `pfor`
    CRC-32 of all the above u32 | line feed

Files are written with Spark's text writer, which copies a value's bytes and appends the line feed.
This works on any file system, and a lost executor leaves no partial or duplicate files.

- A null or empty text is encoded as just the end id. A very long text makes its shard larger.
- Null ids sort last and are read back as null. A hash of the text breaks ties between ids.
- Duplicate rows are all written.
- An empty table is read back as an empty table. Columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from clickspark.llm.arrays import lengths_to_offsets, iter_runs
from clickspark.llm.pfor import BLOCK_VALUES, decode, encode
from clickspark.llm.tokens import Encoder, to_binary_array, sort_documents
from clickspark.operators.lookups import join_lookup
from clickspark.operators.slicing import Slices
from clickspark.operators.windows import RunningTotal, with_features
from clickspark.sources.scratch import materialize, materialized

_MAGIC = b"PFORTOK1"
_HEADER_FORMAT = "<8sqqq"
_TRAILER_FORMAT = "<Ic"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_DECODE_BATCH_TOKENS = 1 << 19


class Shard:
    """A parsed token file that can decode any contiguous range of documents independently."""

    def __init__(self, content: bytes) -> None:
        body = memoryview(content)[: -struct.calcsize(_TRAILER_FORMAT)]
        trailer = struct.pack(_TRAILER_FORMAT, zlib.crc32(body), b"\n")
        if not (content.startswith(_MAGIC) and content.endswith(trailer)):
            raise ValueError("This is not a token file, or it is damaged")
        _, self.rank, n_documents, n_tokens = struct.unpack_from(_HEADER_FORMAT, body)
        offset = struct.calcsize(_HEADER_FORMAT)
        self.documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, offset)
        offset += self.documents.nbytes
        self._block_starts = np.frombuffer(
            body, "<u4", -(-n_tokens // BLOCK_VALUES), offset
        )
        self._blocks = np.frombuffer(
            body, np.uint8, offset=offset + self._block_starts.nbytes
        )
        self.bounds = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids of the documents at positions `[start, end)` in the shard."""
        return decode(
            self._blocks, self._block_starts, self.bounds[start], self.bounds[end]
        )


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    shard_tokens: int = 1 << 22,
    percentile: float = 90,
) -> None:
    """Encode all documents into shards of up to roughly `shard_tokens` tokens, in a new directory."""
    shards = sort_documents(docs).mapInArrow(
        partial(_build_shards, encoder, shard_tokens, percentile), "content binary"
    )
    shards.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and 32-bit token `ids`."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("content")
    )
    headers = files.select(
        substring("content", 1, struct.calcsize(_HEADER_FORMAT)).alias("header")
    )
    with materialized(
        headers.mapInArrow(_read_headers, "rank long, size long")
    ) as shard_sizes:
        slices = Slices.of(shard_sizes, (), ["rank"])
        running_totals = with_features(
            shard_sizes, [RunningTotal("total", (), "size")], slices
        )
        shard_offsets = materialize(
            running_totals.selectExpr("rank", "total - size AS origin")
        )
    schema = "rank long, doc_id long, start long, n_tokens long, ids binary"
    rows = join_lookup(
        files.mapInArrow(_read_shards, schema), shard_offsets, ["rank"], ["start"]
    )
    return rows.selectExpr("doc_id", "origin + start AS start", "n_tokens", "ids")


def _build_shards(
    encoder: Encoder,
    shard_tokens: int,
    percentile: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_counter = itertools.count()
    for batch, ids, lengths in encoder.encode(batches):
        documents = np.zeros(len(batch), _DOCUMENT_DTYPE)
        bounds = lengths_to_offsets(lengths)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["no_id"], documents["n_tokens"] = batch["doc_id"].is_null(), lengths
        for start, end in iter_runs(bounds[:-1] // shard_tokens):
            rank = batch["part"][0].as_py() << 32 | next(shard_counter)
            token_ids = ids[bounds[start] : bounds[end]]
            blocks, block_offsets = encode(token_ids, percentile)
            body = struct.pack(
                _HEADER_FORMAT, _MAGIC, rank, end - start, len(token_ids)
            )
            body += (
                documents[start:end].tobytes()
                + block_offsets.astype("<u4").tobytes()
                + blocks
            )
            yield pa.record_batch(
                {"content": [body + struct.pack("<I", zlib.crc32(body))]}
            )


def _read_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [
            struct.unpack(_HEADER_FORMAT, header)
            for header in batch["header"].to_pylist()
        ]
        _, ranks, _, sizes = map(list, zip(*headers))
        yield pa.record_batch({"rank": ranks, "size": sizes})


def _read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in itertools.chain.from_iterable(batch["content"] for batch in batches):
        shard = Shard(content.as_py())
        for start, end in iter_runs(shard.bounds[:-1] // _DECODE_BATCH_TOKENS):
            documents = shard.documents[start:end]
            yield pa.record_batch(
                {
                    "rank": np.full(end - start, shard.rank),
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["no_id"].copy()
                    ),
                    "start": shard.bounds[start:end],
                    "n_tokens": documents["n_tokens"].astype(np.int64),
                    "ids": to_binary_array(
                        shard.ids(start, end), documents["n_tokens"]
                    ),
                }
            )
