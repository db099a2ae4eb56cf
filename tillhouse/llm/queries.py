"""Queries that apply each text operator to a full corpus table with default settings."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm import bpe, corpus, packing, sharding, simhash
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.decontamination import mark_contaminated
from tillhouse.llm.frames import Columns, with_arrow_columns
from tillhouse.llm.quality import rate_quality
from tillhouse.llm.site_templates import extract_main_text
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.session import scratch_dir

SHARDS = 40


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return token counts and digests of the ids and bytes."""
    df = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), bpe.Vocabulary.load()
    )
    df = df.select("doc_id", "token_ids", sha2("decoded", 256).alias("decoded_sha256"))
    return with_arrow_columns(
        df, col("token_ids"), _digest_ids, "ids_sha256 string"
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different values."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    df = mark_contaminated(docs, benchmark)
    return df.select(
        "doc_id", "contaminated", "item_ids", "matched_words", "reparameterised"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id among its exact and near duplicates."""
    return simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    model = corpus.fit_toxicity_model(spark, data_dir)
    return score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        corpus.held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
        "matched_clauses",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents, pack them into 2,048-token sequences and write the result."""
    vocabulary = bpe.Vocabulary.load()
    encoded_df = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    sequences = packing.pack_sequences(
        encoded_df, packing.PackingConfig(end_id=vocabulary.size)
    )
    return packing.write_packed(sequences, scratch_dir(spark, "packed"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards, write them, and return each document's shard and slot.

    Uses the ``rows`` balancing strategy: shard row counts differ by at most one. Changing the
    number of shards reassigns documents from scratch, so ``grown_shard`` is always null.
    """
    sharded_df = sharding.shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    )
    text = coalesce("text", lit(""))
    return sharding.write_shards(sharded_df, scratch_dir(spark, "shards")).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being readable, and ``keep`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = corpus.fit_quality_model(spark, data_dir)
    rated_df = rate_quality(docs, model, min_grade=corpus.READABLE)
    return rated_df.select("doc_id", "expected_grade", "tail_probability", "keep")


def _digest_ids(lists: pa.Array) -> Columns:
    """Compute the SHA-256 digest of each token id list, serialized as little-endian uint32."""
    ids = lists.values.to_numpy().astype("<u4")
    spans = pairwise(lists.offsets.to_pylist())
    return {
        "ids_sha256": [
            hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans
        ]
    }
