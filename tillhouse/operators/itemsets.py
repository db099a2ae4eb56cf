"""Exact level-wise frequent itemset mining (Agrawal and Srikant's Apriori, 1994).

Large baskets use prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins
in Data Cleaning", 2006). Two items that share ``t`` baskets must share one outside the ``t - 1``
largest of either item, so those largest baskets are only probed for candidates found elsewhere.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
)

from tillhouse.operators.baskets import Baskets, alias_for_self_join, explode_next_item
from tillhouse.operators.frames import (
    SizedFrame,
    join_summary,
    checkpoint_with_size,
    union_by_name,
)
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import checkpoint, materialize

# Caps the collected list of co-occurring items at 128 KiB per item.
LONGEST_PARTNER_LIST = 2**14


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, max_size: int
) -> dict[int, DataFrame]:
    """Return the itemsets found in at least ``min_baskets`` baskets, keyed by size from 1.

    Each row has the sorted item names in ``members`` and the support count in ``baskets``.
    """
    frequent: dict[int, SizedFrame] = {}
    large_candidates = (
        None if baskets.large is None else baskets.large.withColumnRenamed("item", "m1")
    )
    for size in range(1, max_size + 1):
        members = _member_columns(size)
        small_candidates = _generate_small_basket_candidates(baskets.ordinary, frequent)
        if large_candidates is None:
            counts = _count_candidates(small_candidates, members, frequent)
        elif size == 1:
            counts = _add_support_counts(
                _count_support(small_candidates, members), large_candidates, members
            )
        else:
            basket_itemsets = materialize(
                _among(large_candidates, frequent, members[:-1])
            )
            large_candidates, counts = _generate_large_basket_candidates(
                baskets, basket_itemsets, small_candidates, frequent, min_baskets
            )
        frequent[size] = checkpoint_with_size(
            counts.filter(col("baskets") >= min_baskets)
        )
    return {
        size: _resolve_item_names(itemsets.rows, size, baskets.names)
        for size, itemsets in frequent.items()
    }


def _generate_small_basket_candidates(
    small_baskets: DataFrame, frequent: dict[int, SizedFrame]
) -> DataFrame:
    """Extend frequent itemsets by one item, returning one row per basket and candidate."""
    *prefix, last_col = _member_columns(len(frequent) + 1)
    candidates = small_baskets
    for depth, member in enumerate(prefix, start=1):
        candidates = _among(
            explode_next_item(candidates, member), frequent, prefix[:depth]
        )
    candidates = candidates.select(*prefix, explode("items").alias(last_col))
    # Pruning on the remaining subsets only reduces counting work, so it is not worth a shuffle.
    if prefix and frequent[len(prefix)].is_small:
        for subset in combinations(prefix, len(prefix) - 1):
            candidates = _among(candidates, frequent, [*subset, last_col])
    return candidates


def _generate_large_basket_candidates(
    baskets: Baskets,
    basket_itemsets: DataFrame,
    small_candidates: DataFrame,
    frequent: dict[int, SizedFrame],
    min_baskets: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the next-level candidates per large basket and their support across all baskets.

    Both results are complete for every frequent itemset. ``small_candidates`` holds the candidates
    from small baskets, and ``basket_itemsets`` the frequent itemsets in each large basket. Two
    itemsets that differ only in their last member (``item`` and ``other``) form a candidate.
    """
    *prefix, item, other = members = _member_columns(len(small_candidates.columns))
    basket_keys = [*prefix, "basket", "size"]
    candidate_cols = [*prefix, "item", "other"]
    basket_itemsets = basket_itemsets.withColumnRenamed(item, "item")

    largest = top_per_group(
        basket_itemsets, [*prefix, "item"], [desc("size"), "basket"], min_baskets - 1
    )
    deferred = checkpoint_with_size(largest.drop("place")).for_join
    prefix_filtered = checkpoint(
        basket_itemsets.join(deferred, [*basket_keys, "item"], "left_anti")
    )
    pairs = checkpoint(
        baskets.join_in_tiles(
            prefix_filtered, alias_for_self_join(prefix_filtered), basket_keys
        ).filter("item < other")
    )

    candidates = union_by_name(
        [
            small_candidates.select(*members).toDF(*candidate_cols),
            pairs.select(*candidate_cols),
        ]
    )
    partial_counts = _count_candidates(candidates, candidate_cols, frequent)
    pruned_counts = checkpoint(
        _prune_candidates(partial_counts, basket_itemsets, prefix, min_baskets)
    )
    pruned_candidates = pruned_counts.drop("baskets")
    item_probes = pruned_candidates.join(deferred, [*prefix, "item"])
    other_probes = pruned_candidates.join(
        alias_for_self_join(deferred), [*prefix, "other"]
    )
    probes = [
        item_probes.join(
            alias_for_self_join(basket_itemsets), [*basket_keys, "other"], "left_semi"
        ),
        other_probes.join(prefix_filtered, [*basket_keys, "item"], "left_semi"),
    ]
    probe_matches = checkpoint(union_by_name(probes))
    large_candidates = union_by_name([pairs, probe_matches]).select(
        *candidate_cols, "basket", "size"
    )
    counts = _add_support_counts(pruned_counts, probe_matches, candidate_cols)
    return large_candidates.toDF(*members, "basket", "size"), counts.toDF(
        *members, "baskets"
    )


def _prune_candidates(
    partial_counts: DataFrame,
    basket_itemsets: DataFrame,
    prefix: list[str],
    min_baskets: int,
) -> DataFrame:
    """Drop candidates that cannot reach minimum support even with large baskets included.

    A candidate occurs in no more large baskets than either of its two parent itemsets. Most
    candidates are rare and are pruned here, before being checkpointed, probed and reshuffled.
    """
    large_counts = checkpoint_with_size(
        _count_support(basket_itemsets, [*prefix, "item"])
    ).for_join
    upper_bound = col("baskets") + coalesce("large", lit(0))
    for last_col in ("item", "other"):
        joined = partial_counts.join(
            large_counts.toDF(*prefix, last_col, "large"), [*prefix, last_col], "left"
        )
        partial_counts = joined.filter(upper_bound >= min_baskets).drop("large")
    return partial_counts


def _member_columns(size: int) -> list[str]:
    return [f"m{i}" for i in range(1, size + 1)]


def _count_support(rows: DataFrame, members: list[str]) -> DataFrame:
    return rows.groupBy(*members).agg(count("*").alias("baskets"))


def _count_candidates(
    rows: DataFrame, members: list[str], frequent: dict[int, SizedFrame]
) -> DataFrame:
    """Count support like ``_count_support``, but shuffle most pairs as one list per item.

    Few pairs repeat within a task, so map-side aggregation still shuffles nearly one row per pair.
    It only helps for hot items, whose co-occurrence count exceeds the number of items.
    """
    # The input is scanned up to three times, which is only cheap if it has no upstream shuffle.
    if len(members) != 2 or not frequent[1].is_small:
        return _count_support(rows, members)
    item, other = members
    max_list_length = min(frequent[1].count, LONGEST_PARTNER_LIST)
    hot_items = checkpoint_with_size(
        _count_support(rows, [item])
        .filter(col("baskets") > max_list_length)
        .select(item)
    )
    if not hot_items.count:
        return _count_in_lists(rows, item, other)
    hot_counts = _count_support(
        rows.join(hot_items.for_join, item, "left_semi"), members
    )
    remaining_counts = _count_in_lists(
        rows.join(hot_items.for_join, item, "left_anti"), item, other
    )
    return union_by_name([hot_counts, remaining_counts])


def _count_in_lists(rows: DataFrame, item: str, other: str) -> DataFrame:
    """Count pairs by run-length encoding each item's sorted list, avoiding a pair hash table."""
    cooccurrences = rows.groupBy(item).agg(
        sort_array(collect_list(other)).alias("partners")
    )
    run_ends = "filter(sequence(1, size(partners)), n -> NOT partners[n - 1] <=> get(partners, n))"
    run_lengths = "transform(ends, (n, run) -> struct(partners[n - 1], n - nvl(get(ends, run - 1), 0L)))"
    with_run_ends = cooccurrences.withColumn("ends", expr(run_ends))
    return with_run_ends.select(item, inline(expr(run_lengths)).alias(other, "baskets"))


def _add_support_counts(
    counts: DataFrame, rows: DataFrame, members: list[str]
) -> DataFrame:
    """Add the support counts of ``rows`` to ``counts``."""
    combined = counts.unionByName(_count_support(rows, members))
    return combined.groupBy(*members).agg(F.sum("baskets").alias("baskets"))


def _among(
    rows: DataFrame, frequent: dict[int, SizedFrame], members: list[str]
) -> DataFrame:
    """Keep the rows whose ``members`` columns form a frequent itemset."""
    itemsets = frequent[len(members)]
    if not itemsets.count:
        return rows.filter("false")
    lookup = itemsets.for_join.drop("baskets").toDF(*members)
    join_fn = DataFrame.join if itemsets.is_small else join_summary
    return join_fn(rows, lookup, members, "left_semi")


def _resolve_item_names(itemsets: DataFrame, size: int, names: SizedFrame) -> DataFrame:
    for member in _member_columns(size):
        lookup = names.for_join.selectExpr(
            f"item AS {member}", f"name AS {member}_name"
        )
        itemsets = itemsets.join(lookup, member)
    sorted_names = sort_array(
        array(*(f"{member}_name" for member in _member_columns(size)))
    )
    return itemsets.select(sorted_names.alias("members"), "baskets")
