"""Predefined warehouse maintenance queries. Writes go to a working copy of the dataset."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.clock import REPLAY_START, schedule_loads
from tillhouse.functions import money
from tillhouse.operators.frames import max_subquery, move_columns_first
from tillhouse.sources.dataset import Dataset
from tillhouse.star import dimensions
from tillhouse.storage.lake import list_ingestion_dates

ROLLBACK_DATES = (
    date(2024, 9, 21),
    date(2024, 10, 27),
    date(2024, 12, 1),
    date(2020, 1, 1),
)


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after inserting any missing silver ingestion dates."""
    dataset = Dataset(spark, data_dir)
    calendar = dataset.working_copy("dim_date").table("dim_date")
    dimensions.add_dates(calendar, list_ingestion_dates(*dataset.silver().values()))
    return calendar.read()


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after upserting all product snapshots in date order."""
    dataset = Dataset(spark, data_dir)
    dimension = dataset.working_copy("dim_product").table("dim_product")
    products = dataset.table("silver_products")
    dimensions.merge_products(
        dimension, products, schedule_loads(list_ingestion_dates(products))
    )
    return move_columns_first(dimension.read(), "product_id")


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension after merging all user snapshots."""
    dataset = Dataset(spark, data_dir)
    dimension = dataset.working_copy("dim_customer").table("dim_customer")
    users = dataset.table("silver_users")
    dimensions.merge_customers(
        dimension, users, schedule_loads(list_ingestion_dates(users))
    )
    return move_columns_first(dimension.read(), "customer_id", "valid_from")


def customer_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that are new, changed or absent in the latest user snapshot."""
    customers, users = Dataset(spark, data_dir).tables("dim_customer", "silver_users")
    latest_snapshot = users.filter(
        col("ingestion_date") == max_subquery(users, "ingestion_date")
    )
    return dimensions.detect_pending_changes(customers, latest_snapshot)
