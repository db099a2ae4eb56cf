"""Top-k selection and deduplication per group.

Spark applies these limits in every map task before the shuffle, so a group with millions of
rows shuffles only a few from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Null keys compare equal."""
    return top_per_group(df, key_cols, order_by, 1, "_place").drop("_place")


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return keep_first(df, key_cols, [desc(column) for column in order_by])
