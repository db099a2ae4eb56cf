"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage's output is materialized as Parquet in the shared directory, so losing an executor
only reruns tasks from the current stage. The classifiers are trained on the corpus's
``labels`` table, and documents are decontaminated against its ``benchmark`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillhouse.llm import bpe, corpus
from tillhouse.llm.decontamination import mark_contaminated
from tillhouse.llm.frames import filter_by_annotations, sanitize_text
from tillhouse.llm.quality import rate_quality
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not. Null and empty texts are kept."""
    model = corpus.fit_toxicity_model(spark, sf_dir)
    return filter_by_annotations(
        docs, lambda texts_df: score_toxicity(texts_df, model), ~col("is_toxic")
    )


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely junk than readable, including null and empty texts."""
    model = corpus.fit_quality_model(spark, sf_dir)
    min_grade = corpus.READABLE
    return filter_by_annotations(
        docs, lambda texts_df: rate_quality(texts_df, model, min_grade), col("keep")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item. Null and empty texts are kept."""
    benchmark_df = corpus.read_corpus_table(spark, sf_dir, "benchmark")
    return filter_by_annotations(
        docs,
        lambda texts_df: mark_contaminated(texts_df, benchmark_df),
        ~col("contaminated"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and a flag for lossless decoding.

    Null text produces no tokens. Input columns with the same name as an output column are overwritten.
    """
    check_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "lossless": col("decoded") == sanitize_text("text").cast("binary"),
    }
    return (
        bpe.round_trip(docs, bpe.Vocabulary.load())
        .withColumns(check_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_dedup", drop_copies),
    ("decontamination", drop_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of the corpus in ``sf_dir``."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
