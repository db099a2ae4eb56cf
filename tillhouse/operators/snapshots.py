"""Compare each dated snapshot with the previous one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from tillhouse.operators.frames import checkpoint_with_size


def compare_with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    series: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``ingestion_date`` and key present on that date or its ``previous_date``.

    ``before`` and ``after`` hold the ``value_cols`` on the two dates, and are null where the key is
    absent. Each ``series`` has its own list of dates, which stays small at one per day at most.
    """
    grouped_dates = df.select(*series, "ingestion_date").distinct().groupBy(*series)
    date_lists = grouped_dates.agg(
        sort_array(collect_list("ingestion_date")).alias("days")
    )
    adjacent_dates = date_lists.select(
        "*", posexplode("days").alias("place", "ingestion_date")
    ).selectExpr(
        *series,
        "ingestion_date",
        "get(days, place - 1) AS previous_date",
        "get(days, place + 1) AS next_date",
    )
    with_dates = df.join(
        checkpoint_with_size(adjacent_dates).for_join, [*series, "ingestion_date"]
    )

    join_keys = [*series, *key_cols, "ingestion_date"]
    after = with_dates.select(
        *join_keys, "previous_date", struct(*value_cols).alias("after")
    )
    before = with_dates.filter("next_date IS NOT NULL").select(
        *series,
        *key_cols,
        col("next_date").alias("ingestion_date"),
        col("ingestion_date").alias("seen_on"),
        struct(*value_cols).alias("before"),
    )
    return after.join(before, join_keys, "full_outer").select(
        *join_keys,
        coalesce("previous_date", "seen_on").alias("previous_date"),
        "before",
        "after",
    )
