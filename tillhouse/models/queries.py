"""Entry points that run models on a dataset. Predictive models hold out data for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories, forecast, recommend, repeat_purchase, segments
from tillhouse.reports import customers, revenue
from tillhouse.sources.dataset import Dataset

_PURCHASE_TABLES = ("fact_orders", "dim_customer", "dim_date")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, holding out the last two weeks from training."""
    tables = Dataset(spark, data_dir).tables(*_PURCHASE_TABLES)
    return recommend.suggestions(recommend.get_training_purchases(*tables))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by their RFM metrics."""
    tables = Dataset(spark, data_dir).tables(*_PURCHASE_TABLES)
    return segments.cluster_buyers(customers.rfm_metrics(*tables))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of ordering in the last four weeks from earlier data."""
    tables = Dataset(spark, data_dir).tables(*_PURCHASE_TABLES)
    return repeat_purchase.backtest_scores(customers.aggregate_purchases(*tables))


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's revenue for the last two weeks from earlier data."""
    tables = Dataset(spark, data_dir).tables("fact_orders", "dim_product", "dim_date")
    return forecast.backtest(revenue.daily_by_category(*tables))


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, including uncategorised ones."""
    return categories.predict_categories(
        Dataset(spark, data_dir).table("silver_products")
    )
