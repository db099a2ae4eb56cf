"""Compare frequent itemsets and PageRank with brute force, with few, many or only large baskets."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.support.costs import measure_job_metrics
from tests.support.tables import assert_same_rows, read_rows
from tillhouse.operators import frames, itemsets
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.page_rank import page_rank
from tillhouse.reports import cross_sell, queries
from tillhouse.session import checkpoint, create_summary_df


def generate_basket_lines() -> list[tuple[str, str]]:
    rng = random.Random(5)
    items = ["", "é", "\U0001f600", "￿", *"abcdefghijklmn"]
    sizes = [1] * 5 + [2, 3, 4] * 12 + [7, 8, 9, 9, 12, 14, 18]
    lines = [
        (str(n), item)
        for n, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]
    return lines + rng.choices(lines, k=60) + [("alone", "loner")] * 30


def group_items_by_basket(lines) -> list[set[str]]:
    baskets = defaultdict(set)
    for basket, item in lines:
        baskets[basket].add(item)
    return list(baskets.values())


def reference_page_rank(lines, iterations: int, item_column: str) -> list[dict]:
    weights = {item: Counter() for _, item in lines}
    for basket in group_items_by_basket(lines):
        for item, neighbour in permutations(basket, 2):
            weights[item][neighbour] += 1
    scores = {item: 1 / len(weights) for item in weights}
    for _ in range(iterations):
        contributions = Counter()
        for item, edges in weights.items():
            targets = edges or Counter(weights.keys())
            for neighbour, weight in targets.items():
                contributions[neighbour] += scores[item] * weight / targets.total()
        scores = {
            item: 0.15 / len(weights) + 0.85 * contributions[item] for item in weights
        }
    return [
        {item_column: item, "neighbours": len(weights[item]), "score": scores[item]}
        for item in scores
    ]


@pytest.fixture(
    params=[(100, True), (13, True), (3, False)],
    ids=["none large", "two large", "many, shuffled"],
)
def baskets(request, spark, monkeypatch):
    limit, allow_broadcast = request.param
    if not allow_broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    lines_df = create_summary_df(
        spark, generate_basket_lines(), "cart string, product string"
    )
    return Baskets(lines_df, "cart", "product", limit)


def test_frequent_itemsets_match_brute_force(baskets):
    for size, itemsets_df in find_frequent_itemsets(
        baskets, min_baskets=4, max_size=4
    ).items():
        basket_items = group_items_by_basket(generate_basket_lines())
        counts = Counter(
            members
            for items in basket_items
            for members in combinations(sorted(items), size)
        )
        expected = [
            {"members": itemset, "baskets": count}
            for itemset, count in counts.items()
            if count >= 4
        ]
        assert expected
        assert_same_rows(itemsets_df, expected)


def test_prunes_pairs_that_cannot_reach_min_support_with_large_baskets(
    spark, monkeypatch
):
    """Of 3,800 pairs seen in one small basket, one is also in four large ones and one in three."""
    lines = [(product // 20, product) for product in range(400)]
    for cart in range(20, 24):
        lines += [
            (cart, product) for product in (0, 1, *range(cart * 100, cart * 100 + 20))
        ]
    lines += [(cart, product) for cart in range(20, 23) for product in (20, 21)]
    lines += [
        (-1 - product * 4 - n, product) for product in range(400) for n in range(4)
    ]
    checkpointed_dfs = []

    def record_checkpoint(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(itemsets, "checkpoint", record_checkpoint)
    baskets = Baskets(
        create_summary_df(spark, lines, "cart int, product int"), "cart", "product", 20
    )
    assert_same_rows(
        find_frequent_itemsets(baskets, 5, 2)[2], [{"members": [0, 1], "baskets": 5}]
    )
    assert max(df.count() for df in checkpointed_dfs) < 10


@pytest.mark.parametrize("limit", [2, 100])
def test_groups_null_carts_and_ignores_null_or_duplicate_products(spark, limit):
    items_by_cart = {
        None: "ab",
        "1": "aab",
        "2": "abc",
        "3": "abcc",
        "4": ["a", None],
        "5": [None],
    }
    lines = [
        (cart, product) for cart, items in items_by_cart.items() for product in items
    ]
    lines_df = create_summary_df(spark, lines, "cart string, product string")
    pairs_df = cross_sell.find_frequent_pairs(
        Baskets(lines_df, "cart", "product", limit), min_baskets=4
    )
    assert pairs_df.collect() == [("a", "b", 4, 4 / 5, 1.0, 4 * 5 / (5 * 4))]


@pytest.mark.parametrize("limit", [4, 100], ids=["some large", "none large"])
@pytest.mark.parametrize(
    "longest", [0, 12, 1000], ids=["no lists", "some lists", "all lists"]
)
def test_pair_counts_are_independent_of_partner_list_limit(
    spark, monkeypatch, longest, limit
):
    monkeypatch.setattr(itemsets, "LONGEST_PARTNER_LIST", longest)
    rng = random.Random(3)
    carts = [None, *range(1, 150)]
    lines = [
        (cart, n + rng.randrange(6)) for n, cart in enumerate(carts) for _ in range(6)
    ]
    basket_items = group_items_by_basket(lines)
    counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    expected = [{"members": pair, "baskets": n} for pair, n in counts.items() if n >= 2]
    lines_df = create_summary_df(
        spark, [*lines, (1, None), (2, None)], "cart int, product int"
    )
    assert_same_rows(
        find_frequent_itemsets(Baskets(lines_df, "cart", "product", limit), 2, 2)[2],
        expected,
    )


def test_infrequent_pairs_are_not_shuffled_as_individual_rows(spark):
    """4,000 baskets of ten products produce about 180,000 pairs, nearly all of them unique."""
    lines_df = spark.range(40_000).selectExpr(
        "id DIV 10 AS cart", "pmod(hash(id), 2000) AS product"
    )
    baskets = Baskets(lines_df, "cart", "product")
    assert (
        measure_job_metrics(
            spark, lambda: find_frequent_itemsets(baskets, 5, 2)
        ).rows_shuffled
        < 60_000
    )


def test_partner_lists_stay_within_limit_for_skewed_products(spark, monkeypatch):
    lines = [
        (cart, product) for cart in range(500) for product in (-1, -2, cart, cart + 1)
    ]
    original_count_in_lists = itemsets._count_in_lists
    list_lengths = []

    def record_list_lengths(df, item_column, partner_column):
        list_lengths.extend(
            length for _, length in df.groupBy(item_column).count().collect()
        )
        return original_count_in_lists(df, item_column, partner_column)

    monkeypatch.setattr(itemsets, "_count_in_lists", record_list_lengths)
    monkeypatch.setattr(itemsets, "LONGEST_PARTNER_LIST", 100)
    baskets = Baskets(
        create_summary_df(spark, lines, "cart int, product int"), "cart", "product"
    )
    top_pairs_df = find_frequent_itemsets(baskets, 2, 2)[2].filter("baskets > 2")
    assert_same_rows(top_pairs_df, [{"members": [-2, -1], "baskets": 500}])
    assert max(list_lengths) <= 100


def test_page_rank_matches_reference(baskets):
    assert_same_rows(
        page_rank(baskets, 3, 0.85),
        reference_page_rank(generate_basket_lines(), 3, "name"),
    )


def test_copurchase_rank_matches_reference_after_twenty_iterations(spark, data_dir):
    lines = [
        (row["order_id"], row["order_item_id"])
        for row in read_rows(data_dir, "fact_orders")
    ]
    expected = reference_page_rank(lines, 20, "product_id")
    assert_same_rows(queries.product_copurchase_rank(spark, data_dir), expected)


def test_counts_basket_with_five_billion_pairs_without_materializing_them(spark):
    size = 100_000
    large_basket_df = spark.range(size).selectExpr("-1L AS cart", "id AS product")
    small_baskets_df = spark.range(8).selectExpr(
        "id DIV 2 AS cart", "id % 2 AS product"
    )
    baskets = Baskets(large_basket_df.union(small_baskets_df), "cart", "product")

    assert_same_rows(
        find_frequent_itemsets(baskets, 5, 2)[2], [{"members": [0, 1], "baskets": 5}]
    )
    ranks_df = (
        page_rank(baskets, 1, 0.85)
        .groupBy("neighbours")
        .agg(F.sum("score").alias("score"))
    )
    assert_same_rows(ranks_df, [{"neighbours": size - 1, "score": 1.0}])


def test_counts_neighbours_in_overlapping_large_baskets_without_materializing_pairs(
    spark,
):
    """The products have over two billion neighbours in total, spanning two bitmap blocks."""
    rng, products = random.Random(8), range(50_000)
    basket_items = [rng.sample(products, 20_000) for _ in range(8)]
    basket_items += [rng.sample(products[:300], 3) for _ in range(200)]
    lines = [
        (cart, product) for cart, items in enumerate(basket_items) for product in items
    ]
    neighbour_bitmaps = defaultdict(int)
    for items in basket_items:
        bitmap = sum(1 << product for product in items)
        for product in items:
            neighbour_bitmaps[product] |= bitmap

    baskets = Baskets(
        create_summary_df(spark, lines, "cart int, product int"), "cart", "product"
    )
    neighbour_counts = dict(
        page_rank(baskets, 1, 0.85).select("name", "neighbours").collect()
    )
    assert neighbour_counts == {
        product: bitmap.bit_count() - 1 for product, bitmap in neighbour_bitmaps.items()
    }
