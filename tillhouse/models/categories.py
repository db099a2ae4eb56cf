"""Product category prediction from titles and tags using multinomial naive Bayes.

The model is a table of weights per word and category, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    log,
    lower,
    nullif,
    regexp_extract_all,
    when,
)

from tillhouse.functions.compare import trim_and_lower_ascii
from tillhouse.operators.frames import join_summary, checkpoint_with_size
from tillhouse.operators.ranking import keep_first, keep_last
from tillhouse.session import checkpoint

TEST_ONE_IN = 5
SMOOTHING = 1.0

# Log weights are summed as fixed-point integers, so identical texts always get identical scores.
_WEIGHT_SCALE = 10**6


def predict_categories(snapshots: DataFrame) -> DataFrame:
    """Return each product's latest ``label``, its ``split`` and its ``predicted_category``.

    One in five labelled products is held out as a test set for measuring accuracy.
    """
    latest = keep_last(
        snapshots.select("product_id", "ingestion_date", "title", "tags", "category"),
        ["product_id"],
        ["ingestion_date"],
    )
    label = nullif(trim_and_lower_ascii("category"), lit(""))
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("product_id") % TEST_ONE_IN == 0, "test")
        .otherwise("train")
    )
    products = checkpoint(
        latest.select(
            "product_id", label.alias("label"), split.alias("split"), _tokenize()
        )
    )
    train = products.filter("split = 'train'")
    majority_class = (
        train.groupBy("label").count().agg(expr("min_by(label, struct(-count, label))"))
    )
    return products.join(_predict(products, train), "product_id", "left").select(
        "product_id",
        "label",
        "split",
        coalesce("predicted", majority_class.scalar()).alias("predicted_category"),
    )


def _tokenize() -> Column:
    text = lower(concat_ws(" ", "title", "tags"))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)).alias(
        "words"
    )


def _predict(products: DataFrame, train: DataFrame) -> DataFrame:
    """Predict each product's most likely category among those sharing a word with it, if any."""
    word_counts = checkpoint_with_size(
        train.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    vocab_size = word_counts.rows.agg(count_distinct("word")).scalar()
    class_stats = train.groupBy("label").agg(
        count("*").alias("members"), F.sum(array_size("words")).alias("uses")
    )
    class_stats = class_stats.select(
        "label",
        _scaled_log(col("members")).alias("prior"),
        _scaled_log(col("uses") / SMOOTHING + vocab_size).alias("cost_per_word"),
    )
    evidence = (
        products.select(
            "product_id",
            array_size("words").alias("length"),
            explode("words").alias("word"),
        )
        .join(word_counts.for_join, "word")
        .groupBy("product_id", "length", "label")
        .agg(F.sum(_scaled_log(col("count") / SMOOTHING + 1)).alias("evidence"))
    )
    scored = join_summary(evidence, class_stats, ["label"]).selectExpr(
        "product_id",
        "label AS predicted",
        "prior + evidence - length * cost_per_word AS score",
    )
    return keep_first(scored, ["product_id"], [desc("score"), "predicted"]).drop(
        "score"
    )


def _scaled_log(value: Column) -> Column:
    return (log(value) * _WEIGHT_SCALE).cast("bigint")
