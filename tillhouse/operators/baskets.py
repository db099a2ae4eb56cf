"""Basket preparation for counting item co-occurrences without a combinatorial explosion.

An *ordinary* basket has at most ``limit`` items. It is stored as a single array, and the number of
pairs per item is bounded. A *large* basket is stored as one row per item, and downstream operators
compute exact counts for it without enumerating its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.operators.frames import (
    SizedFrame,
    checkpoint_with_size,
    with_deterministic_ids,
)
from tillhouse.session import materialize, run_parallel

SMALL_BASKET_LIMIT = 256


class Baskets:
    """The distinct items of each basket. All baskets are included, regardless of size.

    ``names`` maps each item's ``name`` to an integer ID, ``item``, which is cheaper to hash and
    shuffle. ``ordinary`` holds each basket's sorted ``items``. ``large`` has ``basket``, ``size``
    and ``item`` columns, and is None if there are no large baskets.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_column: str,
        item_column: str,
        limit: int = SMALL_BASKET_LIMIT,
    ):
        rows = rows.selectExpr(f"{basket_column} AS basket", f"{item_column} AS name")
        self.limit = limit
        self.names, large_sizes = run_parallel(
            rows.sparkSession,
            lambda: checkpoint_with_size(
                with_deterministic_ids(rows.select("name").distinct(), "name", "item")
            ),
            lambda: _get_large_basket_sizes(rows, limit),
        )
        encoded = rows.join(self.names.for_join, "name").drop("name")
        self.large_count = large_sizes.count
        self.large = None
        if large_sizes.count:
            self.large = materialize(
                encoded.join(large_sizes.for_join, "basket").distinct()
            )
            encoded = encoded.join(large_sizes.for_join, "basket", "left_anti")
        item_arrays = encoded.groupBy("basket").agg(
            sort_array(collect_set("item")).alias("items")
        )
        self.ordinary = materialize(item_arrays.drop("basket"))

    def count(self) -> int:
        """Return the number of baskets."""
        return self.ordinary.count() + self.large_count

    def join_in_tiles(
        self, rows: DataFrame, other_rows: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Join within large baskets, salting on ``other`` to spread each basket across tasks."""
        max_salt = expr(f"size DIV {self.limit}")
        rows = rows.withColumn("tile", explode(sequence(lit(0), max_salt)))
        other_rows = other_rows.withColumn(
            "tile", pmod(xxhash64("other"), max_salt + 1)
        )
        return (
            rows.repartition(*join_keys, "tile")
            .join(other_rows, [*join_keys, "tile"])
            .drop("tile")
        )


def explode_next_item(rows: DataFrame, output_column: str) -> DataFrame:
    """Explode ``items`` into ``output_column``, leaving only subsequent elements in ``items``."""
    exploded = rows.select("*", posexplode("items").alias("_place", output_column))
    remaining_items = F.slice("items", col("_place") + 2, size("items"))
    return exploded.withColumn("items", remaining_items).drop("_place")


def alias_for_self_join(rows: DataFrame) -> DataFrame:
    """Rename ``item`` to ``other`` for the right side of a self-join."""
    return rows.withColumnRenamed("item", "other")


def _get_large_basket_sizes(rows: DataFrame, limit: int) -> SizedFrame:
    """Count distinct items in baskets over ``limit``, prefiltering on the cheaper row count."""
    candidates = checkpoint_with_size(
        rows.groupBy("basket").count().filter(col("count") > limit)
    )
    if not candidates.count:
        return candidates
    candidate_rows = rows.join(candidates.for_join, "basket", "left_semi")
    sizes = candidate_rows.groupBy("basket").agg(count_distinct("name").alias("size"))
    return checkpoint_with_size(sizes.filter(col("size") > limit))
