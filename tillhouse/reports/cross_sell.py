"""Market basket analysis. A basket contains all products in one order across all its dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, try_divide

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.page_rank import page_rank

MIN_PAIR_BASKETS = 5
MIN_ITEMSET_BASKETS = 25
MAX_ITEMSET_SIZE = 4
PAGE_RANK_ITERATIONS = 20
DAMPING = 0.85


def build_order_baskets(facts_df: DataFrame) -> Baskets:
    return Baskets(facts_df, "order_id", "order_item_id")


def find_frequent_pairs(
    baskets: Baskets, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Return frequent product pairs with their lift and confidence in both directions."""
    itemsets = find_frequent_itemsets(baskets, min_baskets, 2)
    pairs_df = itemsets[2].selectExpr(
        "members[0] AS product_a", "members[1] AS product_b", "baskets"
    )
    for side in "ab":
        item_counts_df = itemsets[1].selectExpr(
            f"members[0] AS product_{side}", f"baskets AS holding_{side}"
        )
        pairs_df = pairs_df.join(item_counts_df, f"product_{side}")
    return pairs_df.selectExpr(
        "product_a",
        "product_b",
        "baskets",
        "baskets / holding_a AS confidence_a_to_b",
        "baskets / holding_b AS confidence_b_to_a",
        f"double(baskets) * {baskets.count()} / (double(holding_a) * holding_b) AS lift",
    )


def find_frequent_bundles(
    baskets: Baskets,
    min_baskets: int = MIN_ITEMSET_BASKETS,
    max_size: int = MAX_ITEMSET_SIZE,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` products, with their support."""
    itemsets = find_frequent_itemsets(baskets, min_baskets, max_size)
    return union_by_name(itemsets[size] for size in range(2, max_size + 1)).select(
        col("members").alias("product_ids"),
        array_size("members").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(baskets.count())).alias("support"),
    )


def compute_centrality(
    baskets: Baskets, iterations: int = PAGE_RANK_ITERATIONS
) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph."""
    return page_rank(baskets, iterations, DAMPING).withColumnRenamed(
        "name", "product_id"
    )
