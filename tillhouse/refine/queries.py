"""Predefined bronze-to-silver queries that process a full dataset and skip invalid records."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import REPLAY_START
from tillhouse.refine.records import parse_records
from tillhouse.refine.tables import build_silver_table
from tillhouse.schemas import CART_ITEMS, CARTS, PRODUCTS, USERS, SnapshotTable
from tillhouse.sources.dataset import Dataset


def refine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten products with sizes, concatenated tags and UTC timestamps; omit reviews and images."""
    return _refine(spark, data_dir, PRODUCTS)


def refine_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten users with address and employer; omit credentials, payment data and device IDs."""
    return _refine(spark, data_dir, USERS)


def refine_cart_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header per cart, with its user and source-provided totals."""
    return _refine(spark, data_dir, CARTS)


def refine_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one line item per cart and product, with source-provided amounts."""
    return _refine(spark, data_dir, CART_ITEMS)


def _refine(spark: SparkSession, data_dir: str, table: SnapshotTable) -> DataFrame:
    bronze_df = Dataset(spark, data_dir).bronze()[table.entity]
    return build_silver_table(
        parse_records(bronze_df, table.entity), table, REPLAY_START
    )
