"""Product recommendations based on the purchases of similar customers.

Customers and products are co-clustered in alternating steps: each is assigned to the cluster where
its edge count most exceeds the expected count (Barber, "Modularity and Community Detection in
Bipartite Networks", 2007). The whole catalogue is then ranked per cluster. Every step uses all
purchases, and the cost is linear in their number because no purchase pairs are generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    zip_with,
)

from tillhouse.operators.frames import SizedFrame, max_subquery, checkpoint_with_size
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.sequences import with_running_totals
from tillhouse.reports.joins import with_calendar
from tillhouse.session import materialize

NUM_RECOMMENDATIONS = 10
HELD_OUT_DAYS = 14

NUM_CLUSTERS = 32
ITERATIONS = 5

# Weight of global sales relative to in-cluster sales. Smooths the scores of small clusters.
GLOBAL_POPULARITY_WEIGHT = 0.3

_RANK_BLOCK_SIZE = 1000


def get_training_purchases(
    facts: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Return the distinct customer-product pairs first purchased before the holdout period."""
    purchases = materialize(
        with_calendar(facts, calendar)
        .join(customers.select("customer_key", "customer_id"), "customer_key")
        .groupBy("customer_id", col("order_item_id").alias("product_id"))
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    cutoff = date_sub(max_subquery(purchases, "last_date"), held_out_days)
    return purchases.filter(col("first_date") <= cutoff).select(
        "customer_id", "product_id"
    )


def suggestions(purchases: DataFrame, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the ``top_n`` products in each customer's cluster that they have not purchased."""
    customers = cluster_customers(purchases)
    clustered_purchases = purchases.join(customers.for_join, "customer_id")
    rankings = checkpoint_with_size(
        _rank_products_by_cluster(clustered_purchases, _cluster_shares(customers))
    )
    candidates = _generate_candidate_ranks(customers.rows, top_n).join(
        rankings.for_join, ["taste", "rank"]
    )
    unpurchased = candidates.join(purchases, ["customer_id", "product_id"], "left_anti")
    recommendations = top_per_group(unpurchased, ["customer_id"], ["rank"], top_n)
    return recommendations.select("customer_id", "place", "product_id", "score")


def cluster_customers(purchases: DataFrame) -> SizedFrame:
    """Return each customer's cluster (``taste``, initialised by hash) and ``purchases`` count."""
    purchase_counts = purchases.groupBy("customer_id").agg(
        count("*").alias("purchases")
    )
    customers = checkpoint_with_size(
        purchase_counts.withColumn(
            "taste", pmod(F.hash("customer_id"), lit(NUM_CLUSTERS))
        )
    )
    for _ in range(ITERATIONS):
        products = _reassign_clusters(purchases, customers, "customer_id", "product_id")
        customers = _reassign_clusters(purchases, products, "product_id", "customer_id")
    return customers


def _reassign_clusters(
    purchases: DataFrame, source_clusters: SizedFrame, source_key: str, target_key: str
) -> SizedFrame:
    """Assign each ``target_key`` to its best cluster, holding ``source_clusters`` fixed."""
    edge_counts = (
        purchases.join(source_clusters.for_join, source_key)
        .groupBy(target_key)
        .agg(*_affinity_aggregates())
    )
    modularity_gains = zip_with(
        "ties",
        _cluster_shares(source_clusters),
        lambda n, share: n - col("purchases") * share,
    )
    best_cluster = expr("int(array_position(surplus, array_max(surplus)) - 1) AS taste")
    return checkpoint_with_size(
        edge_counts.withColumn("surplus", modularity_gains).select(
            target_key, "purchases", best_cluster
        )
    )


def _affinity_aggregates() -> list[Column]:
    counts_sql = ", ".join(
        f"count_if(taste = {cluster_id})" for cluster_id in range(NUM_CLUSTERS)
    )
    return [expr(f"array({counts_sql}) AS ties"), count("*").alias("purchases")]


def _cluster_shares(assignments: SizedFrame) -> Column:
    """Return each cluster's share of all purchases as an array literal."""
    totals = dict(assignments.rows.groupBy("taste").agg(F.sum("purchases")).collect())
    return lit(
        [
            totals.get(cluster_id, 0) / max(sum(totals.values()), 1)
            for cluster_id in range(NUM_CLUSTERS)
        ]
    )


def _rank_products_by_cluster(
    clustered_purchases: DataFrame, shares: Column
) -> DataFrame:
    """Compute every product's ``score`` and ``rank`` within each cluster."""
    expected = col("purchases") * shares[col("taste")]
    scored = (
        clustered_purchases.groupBy("product_id")
        .agg(*_affinity_aggregates())
        .select("product_id", "purchases", posexplode("ties").alias("taste", "buyers"))
        .withColumn("score", col("buyers") + GLOBAL_POPULARITY_WEIGHT * expected)
    )
    ranked = with_running_totals(
        scored, ["taste"], [desc("score"), "product_id"], {"rank": lit(1)}
    )
    return ranked.select("taste", "rank", "product_id", "score")


def _generate_candidate_ranks(customers: DataFrame, top_n: int) -> DataFrame:
    """Generate enough ranks per customer to leave ``top_n`` after excluding purchased products.

    Ranks are exploded in blocks to avoid partition skew when a customer has millions of purchases.
    """
    rank_limits = customers.withColumn("ranks", col("purchases") + top_n)
    blocks = rank_limits.selectExpr(
        "*", f"explode(sequence(1L, ranks, {_RANK_BLOCK_SIZE})) AS first"
    )
    rank_sql = f"explode(sequence(first, least(first + {_RANK_BLOCK_SIZE - 1}, ranks))) AS rank"
    return blocks.repartition("customer_id", "first").selectExpr(
        "customer_id", "taste", rank_sql
    )
