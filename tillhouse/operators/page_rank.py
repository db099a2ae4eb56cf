"""PageRank over the item co-occurrence graph, weighted by the number of shared baskets.

Only small baskets are expanded into edges. For a large basket, member scores are summed once and
redistributed to the members, which gives the same result in time linear in the basket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    broadcast,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.baskets import Baskets, alias_for_self_join, explode_next_item
from tillhouse.operators.frames import join_summary, checkpoint_with_size, union_by_name
from tillhouse.operators.sequences import with_running_totals
from tillhouse.session import checkpoint, materialize


def page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return each item's ``name``, number of ``neighbours`` and PageRank ``score``.

    Dangling nodes (items without neighbours) distribute their score evenly across all items.
    """
    pairs = explode_next_item(baskets.ordinary, "item").select(
        "item", explode("items").alias("other")
    )
    forward_edges = materialize(
        pairs.groupBy("item", "other").agg(count("*").alias("weight"))
    )
    edges = forward_edges.union(forward_edges.select("other", "item", "weight"))

    weights = [edges.drop("other")]
    if baskets.large is not None:
        weights.append(baskets.large.selectExpr("item", "size - 1 AS weight"))
    linked_items = checkpoint_with_size(
        union_by_name(weights).groupBy("item").agg(F.sum("weight").alias("strength"))
    )
    num_items = max(baskets.names.count, 1)
    num_dangling = num_items - linked_items.count
    persist_fn = checkpoint if baskets.large is None else materialize

    # Every item receives the base score in each iteration; dangling nodes receive nothing else.
    base_score = 1 / num_items
    scores = linked_items.rows.withColumn("score", lit(base_score))
    for _ in range(iterations):
        base_score = (1 - damping + damping * num_dangling * base_score) / num_items
        outgoing_scores = scores.selectExpr("item", "score / strength AS given")
        # There is always one row per linked item, so the initial size check covers every iteration.
        if linked_items.is_small:
            outgoing_scores = broadcast(outgoing_scores)
        contributions = _compute_contributions(outgoing_scores, edges, baskets.large)
        scores = persist_fn(
            contributions.groupBy("item").agg(
                F.sum("weight").alias("strength"),
                (F.sum("amount") * damping + base_score).alias("score"),
            )
        )

    return (
        baskets.names.rows.join(_count_neighbours(baskets, edges), "item", "left")
        .join(scores, "item", "left")
        .select("name", "neighbours", "score")
        .fillna({"neighbours": 0, "score": base_score})
    )


def _compute_contributions(
    outgoing_scores: DataFrame, edges: DataFrame, large_baskets: DataFrame | None
) -> DataFrame:
    """Return the ``amount`` and edge ``weight`` of each contribution an item receives."""
    edge_contributions = edges.join(outgoing_scores, "item").selectExpr(
        "other item", "weight", "weight * given amount"
    )
    if large_baskets is None:
        return edge_contributions
    members = large_baskets.join(outgoing_scores, "item")
    basket_totals = members.groupBy("basket").agg(F.sum("given").alias("pool"))
    with_totals = join_summary(members, basket_totals, ["basket"])
    return edge_contributions.union(
        with_totals.selectExpr("item", "size - 1", "pool - given")
    )


def _count_neighbours(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Count each item's distinct neighbours across small-basket ``edges`` and large baskets.

    A large basket is encoded as one bitmap per block of 32,768 items. An item's large-basket
    neighbours are the union of its baskets' bitmaps, computed once for all items with the same set
    of baskets. Item pairs from large baskets are never materialized as rows.
    """
    if baskets.large is None:
        return edges.groupBy("item").agg(count("*").alias("neighbours"))

    hashes = (bit_xor(xxhash64(lit(salt), "basket")).alias(salt) for salt in "ab")
    signatures = baskets.large.groupBy("item").agg(struct(*hashes).alias("circle"))
    # Number items with the same signature consecutively so that each basket spans few blocks.
    numbered = with_running_totals(
        signatures, [], ["circle", "item"], {"number": lit(1)}
    )
    position_exprs = [
        "bitmap_bucket_number(number) AS block",
        "bitmap_bit_position(number) AS bit",
    ]
    bit_positions = checkpoint_with_size(
        numbered.selectExpr("item", "circle", *position_exprs)
    )
    representatives = checkpoint_with_size(
        bit_positions.rows.groupBy("circle").agg(F.min("item").alias("item"))
    )

    basket_bits = baskets.large.join(bit_positions.for_join, "item")
    bitmaps = basket_bits.groupBy("basket", "block").agg(
        bitmap_construct_agg("bit").alias("members")
    )
    signature_bitmaps = join_summary(
        baskets.large.join(representatives.for_join, "item"), bitmaps, ["basket"]
    )
    bitmap_union = bitmap_or_agg("members").alias("members")
    neighbour_bitmaps = materialize(
        signature_bitmaps.groupBy("circle", "block").agg(bitmap_union)
    )
    neighbour_counts = neighbour_bitmaps.groupBy("circle").agg(
        (F.sum(bitmap_count("members")) - 1).alias("neighbours")
    )
    large_counts = join_summary(
        bit_positions.rows, neighbour_counts, ["circle"]
    ).select("item", "neighbours")

    byte_sql = "int(conv(hex(substr(members, int(bit DIV 8) + 1, 1)), 16, 10))"
    small_only_edges = (
        edges.join(bit_positions.for_join.select("item", "circle"), "item", "left")
        .join(
            alias_for_self_join(bit_positions.for_join.drop("circle")), "other", "left"
        )
        .join(neighbour_bitmaps.hint("merge"), ["circle", "block"], "left")
        .filter(f"members IS NULL OR getbit({byte_sql}, int(bit % 8)) = 0")
    )
    partial_counts = union_by_name(
        [large_counts, small_only_edges.selectExpr("item", "1L AS neighbours")]
    )
    return partial_counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))
