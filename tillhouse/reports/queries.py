"""Entry points for running predefined reports against a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.baskets import Baskets
from tillhouse.reports import (
    cross_sell,
    customers,
    dashboard,
    estimates,
    orders,
    products,
    revenue,
)
from tillhouse.session import scratch_dir
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.warehouse import Warehouse

FACTS = "fact_orders"
PRODUCTS = "dim_product"
CUSTOMERS = "dim_customer"
CALENDAR = "dim_date"


def revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs: orders, customers, units, revenue and average order value."""
    return dashboard.revenue_overview(Dataset(spark, data_dir).table(FACTS))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and net revenue per category, highest revenue first."""
    return dashboard.revenue_by_category(
        *Dataset(spark, data_dir).tables(FACTS, PRODUCTS)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue."""
    return dashboard.top_products(*Dataset(spark, data_dir).tables(FACTS, PRODUCTS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue and revenue per customer for each age segment."""
    return dashboard.customer_segments(
        *Dataset(spark, data_dir).tables(FACTS, CUSTOMERS)
    )


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by net revenue, with customer counts."""
    return dashboard.revenue_by_state(
        *Dataset(spark, data_dir).tables(FACTS, CUSTOMERS)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per loaded date, oldest first."""
    return dashboard.revenue_trend(*Dataset(spark, data_dir).tables(FACTS, CALENDAR))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, category and segment, with all subtotals for drill-down."""
    return revenue.cube(
        *Dataset(spark, data_dir).tables(FACTS, PRODUCTS, CUSTOMERS, CALENDAR)
    )


def revenue_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and customer counts by country, state and city, with a grand total."""
    return revenue.geography_rollup(*Dataset(spark, data_dir).tables(FACTS, CUSTOMERS))


def revenue_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, with day-over-day change and a rolling 7-day total."""
    return revenue.day_over_day(
        *Dataset(spark, data_dir).tables(FACTS, PRODUCTS, CALENDAR)
    )


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and discount cost per category and discount band."""
    return revenue.discount_depth(*Dataset(spark, data_dir).tables(FACTS, PRODUCTS))


def orders_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's latest booking and the revenue double-counted by its earlier bookings."""
    return orders.latest_state(*Dataset(spark, data_dir).tables(FACTS, CALENDAR))


def distinct_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates that have facts, oldest first."""
    return orders.order_dates(*Dataset(spark, data_dir).tables(FACTS, CALENDAR)).sort(
        "full_date"
    )


def order_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates have facts and which still need a backfill."""
    return orders.date_coverage(*Dataset(spark, data_dir).tables(FACTS, CALENDAR))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue per category and month."""
    return products.top_per_category(
        *Dataset(spark, data_dir).tables(FACTS, PRODUCTS, CALENDAR)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue rank and ABC class: A, B, C or none."""
    return products.abc_classes(*Dataset(spark, data_dir).tables(FACTS, PRODUCTS))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of stock cover for each product in the latest snapshot."""
    dataset = Dataset(spark, data_dir)
    return products.stock_cover(*dataset.tables("silver_products", FACTS, CALENDAR))


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in each catalogue snapshot."""
    return products.snapshot_diff(Dataset(spark, data_dir).table("silver_products"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history, which the product dimension does not store."""
    return products.price_history(Dataset(spark, data_dir).table("silver_products"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value across all of their dimension versions."""
    return customers.lifetime_value(
        *Dataset(spark, data_dir).tables(FACTS, CUSTOMERS, CALENDAR)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer with orders."""
    tables = Dataset(spark, data_dir).tables(FACTS, CUSTOMERS, CALENDAR)
    return customers.rfm_scores(customers.rfm_metrics(*tables))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly customer retention, with cohorts defined by week of first purchase."""
    return customers.cohort_retention(
        *Dataset(spark, data_dir).tables(FACTS, CUSTOMERS, CALENDAR)
    )


def customer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer migration flows between states."""
    return customers.moves(Dataset(spark, data_dir).table(CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that belong to the same person or household."""
    return customers.identity_clusters(Dataset(spark, data_dir).table("silver_users"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with confidence and lift."""
    return cross_sell.find_frequent_pairs(_load_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products that co-occur in at least 25 orders."""
    return cross_sell.find_frequent_bundles(_load_baskets(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return cross_sell.compute_centrality(_load_baskets(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate each period's distinct orders and customers from them."""
    sketches = estimates.daily_sketches(
        *Dataset(spark, data_dir).tables(FACTS, PRODUCTS, CALENDAR)
    )
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    return estimates.distinct_by_period(
        warehouse.store_daily_report("daily_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order values per segment."""
    return estimates.order_value_quantiles(
        *Dataset(spark, data_dir).tables(FACTS, CUSTOMERS)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter products in each category, by share of order lines."""
    return estimates.dominant_products(
        *Dataset(spark, data_dir).tables(FACTS, PRODUCTS)
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return cross_sell.build_order_baskets(Dataset(spark, data_dir).table(FACTS))
