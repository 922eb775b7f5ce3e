"""Near-duplicate documents by min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

A document's set is its distinct shingles of `shingle_words` words, with A-Z lower-cased; a shorter
text is a single shingle. Two documents are linked if the Jaccard similarity of their sets reaches
the threshold, and a class is everything reachable by links.

Each permutation of the shingles gives two signature values, its minimum and its maximum. Either
agrees between two sets with a probability equal to their similarity, so half as many permutations
suffice, and since the two are negatively correlated the estimate varies less. Signatures are cut
into bands, and documents that share a band are compared on their full sets.

- A null, empty or blank text has no shingles and is linked with nothing.
- Texts of any length are shingled whole.
- The least id leads a class. Null ids rank last, and a hash of the text breaks ties between ids.
- Rows equal in id and text are one document, and get the same verdict.
- An empty table gives an empty result. Other columns, whatever their names, play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from clickspark.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    split_batches,
    count_pairwise_overlaps,
    random_bits,
    mix64,
    sorted_distinct,
)
from clickspark.llm.cells import (
    BLOCK_BYTES,
    group_buckets_into_cells,
    link_cells,
    text_load,
)
from clickspark.llm.components import (
    deduplicate_content,
    assign_duplicate_classes,
    find_component_roots,
)
from clickspark.llm.documents import (
    column_ddl,
    fetch_rows_by_key,
    select_keyed_rows,
    select_keyed_texts,
    split_by_bloom_filter,
    unpack_rows,
)
from clickspark.llm.words import Words
from clickspark.sources.scratch import MaterializeFn, materialize, scratch_tables


@dataclass(frozen=True)
class MinMaxHash:
    """What counts as similar, and how candidates are found.

    There are enough bands of `band_values` values that a pair right at the threshold shares none
    with probability `miss_rate`; closer pairs are missed far less often. `block_rows` bounds how
    many documents a task compares at once, and does not limit what is compared.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_values: int = 6
    miss_rate: float = 1e-5
    block_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie strictly between 0 and 1")

    @property
    def n_bands(self) -> int:
        """Even, as minima and maxima are banded apart to keep a band's values independent."""
        needed = math.log(self.miss_rate) / math.log1p(
            -(self.threshold**self.band_values)
        )
        return 2 * math.ceil(needed / 2)

    def shingle_sets(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        """Each text's set, as ascending 64-bit hashes."""
        words = Words(texts, lower_ascii=True)
        windows = words.window_hashes(words.hashes(), self.shingle_words)
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            sorted_distinct(windows[at : at + n]) for at, n in zip(words.bounds, sizes)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row per non-empty set: the minima under all permutations, then the maxima."""
        n_permutations = self.n_bands * self.band_values // 2
        draws = random_bits(n_permutations, self.seed).view(np.uint32).reshape(-1, 2)
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(_set_sizes(sets))[:-1]
        extremes = np.empty((2, n_permutations, len(sets)), np.uint32)
        for number, (factor, shift) in enumerate(draws):
            permuted = shingles * (factor | 1) + shift
            extremes[0, number] = np.minimum.reduceat(permuted, starts)
            extremes[1, number] = np.maximum.reduceat(permuted, starts)
        return extremes.reshape(-1, len(sets)).T

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """The hash of each band of each non-empty set, one set after the other."""
        buckets = np.tile(np.arange(self.n_bands, dtype=np.uint64), len(sets))
        if sets:
            for values in self.signatures(sets).reshape(-1, self.band_values).T:
                buckets = mix64(buckets * HASH_MULTIPLIER + values)
        return buckets.view(np.int64)

    def is_reached(self, shared, union):
        """Whether these set sizes, arrays or columns, reach the threshold, without rounding."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return shared * threshold.denominator >= union * threshold.numerator


def near_duplicate_classes(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """For each row: `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the id of the document that leads the class, and only that one is `kept`.
    """
    columns = (
        "doc.id AS doc_id",
        "n_shingles",
        "first.id AS component_id",
        "doc = first AS kept",
    )
    with scratch_tables(docs.sparkSession) as store:
        return materialize(_assign_classes(docs, hashing, store).selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """The leading document of each class, once, with all its columns."""
    with scratch_tables(docs.sparkSession) as store:
        verdicts = _assign_classes(docs, hashing, store).groupBy(
            "doc", expr("doc = first AS kept")
        )
        surplus = materialize(verdicts.count().filter("count > 1 OR NOT kept"))
    maybe, others = split_by_bloom_filter(select_keyed_rows(docs), surplus, "doc")
    maybe = maybe.dropDuplicates(["doc"]).join(
        surplus.hint("shuffle_hash"), "doc", "left"
    )
    return unpack_rows(
        maybe.filter("kept IS NOT FALSE").select("row").union(others.select("row"))
    )


def _assign_classes(
    docs: DataFrame, hashing: MinMaxHash, store: MaterializeFn
) -> DataFrame:
    """For each row: its `doc`, `n_shingles` and the `first` document of its class."""
    texts = select_keyed_texts(docs)
    schema = f"{column_ddl(texts, 'doc')}, n_shingles long, digest binary, buckets array<long>"
    signed = store(texts.mapInArrow(partial(_compute_signatures, hashing), schema))
    worded = signed.filter("n_shingles > 0")
    nodes = store(deduplicate_content(worded, ["digest", "buckets"], "doc"))

    members = group_buckets_into_cells(
        nodes.select(explode("buckets").alias("bucket"), "node"), store
    )
    wanted = store(
        nodes.join(members, "node", "left_semi").selectExpr("node", "first AS doc")
    )
    items = store(
        fetch_rows_by_key(texts, wanted, "doc").select(
            "node", "text", text_load(hashing.block_rows)
        )
    )
    hopeless = partial(_find_prunable_docs, hashing)
    components = link_cells(
        members, items, partial(_link_similar_docs, hashing), store, hopeless
    )

    classes = assign_duplicate_classes(nodes.drop("buckets"), components, store)
    return (
        worded.join(classes, "digest", "left")
        .selectExpr("doc", "n_shingles", "coalesce(first, doc) AS first")
        .union(signed.filter("n_shingles = 0").select("doc", "n_shingles", "doc"))
    )


def _find_prunable_docs(hashing: MinMaxHash, items: DataFrame) -> DataFrame:
    """Documents that crowd a bucket by a common passage, but have too much that no other has."""
    schema = "shingle long, uses long, node long, size long"
    return (
        items.mapInArrow(partial(_count_shingles, hashing), schema)
        .groupBy("shingle")
        .agg(
            F.sum("uses").alias("uses"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("uses = 1")
        .groupBy("node", "size")
        .count()
        .filter(~hashing.is_reached(col("size") - col("count"), col("size")))
    )


def _compute_signatures(
    hashing: MinMaxHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = hashing.shingle_sets(batch["text"])
        sizes = _set_sizes(sets)
        buckets = hashing.buckets([each for each in sets if len(each)])
        bounds = lengths_to_offsets(hashing.n_bands * (sizes > 0))
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(each.tobytes()) for each in sets],
                "buckets": pa.ListArray.from_arrays(bounds, buckets),
            }
        )


def _link_similar_docs(hashing: MinMaxHash, group: pa.RecordBatch) -> np.ndarray:
    sets = hashing.shingle_sets(group["text"])
    sizes = _set_sizes(sets)
    shared = count_pairwise_overlaps(np.concatenate(sets), sizes)
    linked = hashing.is_reached(shared, sizes[:, None] + sizes - shared)
    return find_component_roots(len(sets), *np.nonzero(linked))


def _count_shingles(
    hashing: MinMaxHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=BLOCK_BYTES):
        sets = hashing.shingle_sets(batch["text"])
        shingles, at, uses = np.unique(
            np.concatenate(sets), return_index=True, return_counts=True
        )
        owner = np.repeat(np.arange(len(sets)), _set_sizes(sets))[at]
        columns = [
            shingles.view(np.int64),
            uses,
            batch["node"].take(owner),
            _set_sizes(sets)[owner],
        ]
        yield pa.record_batch(columns, ["shingle", "uses", "node", "size"])


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(each) for each in sets])
