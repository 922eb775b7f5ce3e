"""Jobs that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from clickspark.llm.chat import audit_conversations, format_conversations
from clickspark.llm.embeddings import near_duplicate_vectors
from clickspark.llm.fuzzy_lines import drop_repeated_lines
from clickspark.llm.html_text import extract_text
from clickspark.llm.minhash import MinMaxHash, near_duplicate_classes
from clickspark.llm.mixing import Marginal, Mixture, calibrate, lexical_topic
from clickspark.llm.packing import pack_pieces
from clickspark.llm.quality import score_quality
from clickspark.llm.sentence_spans import drop_repeated_spans
from clickspark.llm.token_files import read_token_files, write_token_files
from clickspark.llm.tokens import Encoder
from clickspark.sources.logs import input_path
from clickspark.sources.scratch import temporary_path

WORD_TOKENIZER = "word_bpe_49k.json"
WINDOW_TOKENS = 2048
PART_TURNS = 256
# End-of-document token ids for packed windows and token files, respectively.
WINDOW_END_ID, FILE_END_ID = 1, 2

# Downweight large topics, languages and sources in favour of small ones.
TRAINING_MIXTURE = Mixture(
    (
        Marginal("topic", expression=lexical_topic()),
        Marginal("lang"),
        Marginal("source"),
    )
)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a full Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table))


def load_word_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the word-level BPE encoder from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return Encoder(spark, path, end_id, by_word=True)


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the spans that already occur earlier in the corpus."""
    return drop_repeated_spans(read_table(spark, data_dir).select("doc_id", "text"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    return drop_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a shingle similarity threshold of 0.85."""
    return near_duplicate_classes(
        read_table(spark, data_dir), MinMaxHash(threshold=0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate cluster at a cosine threshold of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, splitting long ones into parts, and audit the output."""
    return audit_conversations(format_conversations(turns, part_turns=PART_TURNS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and quality probability."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_docs = score_quality(read_table(spark, data_dir))
    return scored_docs.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for the training mixture."""
    weighted_docs = calibrate(read_table(spark, data_dir), TRAINING_MIXTURE)
    return weighted_docs.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed windows and its token id checksum."""
    encoder = load_word_encoder(spark, WINDOW_END_ID, tokenizer_dir)
    chunks = pack_pieces(read_table(spark, data_dir), encoder, WINDOW_TOKENS)
    metadata_cols = "doc_tokens", "sequence_id", "offset", "source"
    return chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *metadata_cols
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read them back for each document's offset and checksum.

    If `path` is omitted, the files are temporary and last only for the application's lifetime.
    """
    path = path or temporary_path(spark, "tokens")
    encoder = load_word_encoder(spark, FILE_END_ID, tokenizer_dir)
    write_token_files(read_table(spark, data_dir), encoder, path)
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
