"""Read a corpus (a directory with one ``<name>.parquet`` per table) and train models on it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from tillhouse.llm import quality, toxicity

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Grades derived from the ``quality`` and ``toxic`` flags in the ``labels`` table.
JUNK, READABLE, READABLE_AND_CIVIL = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def held_out() -> Column:
    """Return true for a deterministic 20% of documents, held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    readable_grade = when(col("toxic") == 1, READABLE).otherwise(READABLE_AND_CIVIL)
    grade = when(col("quality") == 0, JUNK).when(col("quality") > 0, readable_grade)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out())
        .withColumn("grade", grade)
    )
    return quality.fit(read_corpus_table(spark, data_dir, "documents"), labels)
