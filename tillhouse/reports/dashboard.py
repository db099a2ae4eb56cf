"""The six dashboard reports.

These reports cover all loaded dates. A cart booked on multiple dates contributes its amounts once
per date, and each customer version is counted separately. Use ``orders.latest_state`` and
``customers.lifetime_value`` for results deduplicated by cart and by customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    count_distinct,
    desc,
    lit,
)

from tillhouse.functions import money
from tillhouse.reports.joins import (
    aggregate_by_product,
    aggregate_by_customer_version,
    aggregate_facts,
    totals,
    with_calendar,
)

TOP_ROWS = 10


def revenue_overview(facts: DataFrame) -> DataFrame:
    """Return a single row of totals. For empty input, counts are 0 and amounts are null.

    Orders are counted in a separate single-column scan, because two distinct counts in one
    aggregation would make Spark expand every fact row into three.
    """
    order_count = facts.agg(count_distinct("order_id").alias("total_orders"))
    sales_metrics = aggregate_facts(facts, "customer_key").agg(
        coalesce(F.sum("lines"), lit(0)).alias("total_order_lines"),
        count("*").alias("total_customers"),
        F.sum("quantity").alias("total_units_sold"),
        money.total("net_amount").alias("total_net_revenue"),
        money.total("discount_amount").alias("total_discount_given"),
    )
    partial_metrics = order_count.unionByName(sales_metrics, allowMissingColumns=True)
    overview = partial_metrics.agg(
        *(F.max(name).alias(name) for name in partial_metrics.columns)
    )
    return overview.withColumn(
        "avg_order_value", money.divide_money("total_net_revenue", "total_orders")
    )


def revenue_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by each product's latest category. Null categories form one group."""
    return (
        aggregate_by_product(facts, products)
        .groupBy("category")
        .agg(*totals("units_sold", "net_revenue"))
        .orderBy(desc("net_revenue"))
    )


def top_products(
    facts: DataFrame, products: DataFrame, top_n: int = TOP_ROWS
) -> DataFrame:
    """Return the top products by net revenue.

    Products with the same name, category and brand are grouped together, because they are
    indistinguishable on a dashboard.
    """
    group_cols = ["product_name", "category", "brand"]
    sales = (
        aggregate_by_product(facts, products)
        .groupBy(*group_cols)
        .agg(*totals("units_sold", "net_revenue"))
    )
    return _top_by_revenue(sales, group_cols, top_n)


def customer_segments(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by the customer's segment at the time each sale was loaded."""
    return (
        _aggregate_by_customer_attribute(facts, customers, "customer_segment")
        .withColumn(
            "revenue_per_customer", money.divide_money("net_revenue", "customers")
        )
        .orderBy(desc("net_revenue"))
    )


def revenue_by_state(
    facts: DataFrame, customers: DataFrame, top_n: int = TOP_ROWS
) -> DataFrame:
    """Return the top states by net revenue. Same-named states in different countries are merged."""
    return _top_by_revenue(
        _aggregate_by_customer_attribute(facts, customers, "state"), ["state"], top_n
    )


def revenue_trend(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return net revenue and order count per date. Dates without facts are omitted."""
    return (
        with_calendar(facts, calendar)
        .groupBy("full_date")
        .agg(*totals("net_revenue"), count_distinct("order_id").alias("orders"))
        .orderBy("full_date")
    )


def _aggregate_by_customer_attribute(
    facts: DataFrame, customers: DataFrame, attribute: str
) -> DataFrame:
    """Count customer versions and sum net revenue by ``attribute``.

    Pre-aggregation leaves one row per version with sales, so no distinct count is needed.
    """
    grouped = aggregate_by_customer_version(facts, customers).groupBy(attribute)
    return grouped.agg(count("*").alias("customers"), *totals("net_revenue"))


def _top_by_revenue(df: DataFrame, tiebreak_cols: list[str], top_n: int) -> DataFrame:
    return df.orderBy(desc("net_revenue"), *map(asc_nulls_last, tiebreak_cols)).limit(
        top_n
    )
