"""Predefined data quality checks for a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import bronze, constraints, silver, warehouse
from tillhouse.quality.links import ForeignKeyCheck
from tillhouse.schemas import STAR_SCHEMAS
from tillhouse.session import scratch_dir
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.warehouse import Warehouse


def bronze_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that would fail bronze-to-silver validation, with the failure reason."""
    return bronze.bad_records(Dataset(spark, data_dir).bronze())


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added or removed source fields and type changes that refinement would miss."""
    return bronze.detect_schema_drift(Dataset(spark, data_dir).table("bronze_records"))


def bronze_sensitive_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where bronze retains sensitive user fields that are excluded from silver."""
    return bronze.count_sensitive_fields(Dataset(spark, data_dir).bronze()["users"])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate source keys per snapshot and how many rows deduplication drops."""
    return bronze.repeated_keys(Dataset(spark, data_dir).bronze())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in cart line items that would fail a load."""
    dataset = Dataset(spark, data_dir)
    return silver.find_missing_values(
        dataset.silver(), *dataset.tables("dim_customer", "dim_product")
    )


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver values that exceed their warehouse column limits."""
    return silver.find_limit_violations(Dataset(spark, data_dir).silver())


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each silver column by date to catch a broken feed before it is loaded."""
    return silver.profile_columns(Dataset(spark, data_dir).silver())


def reconcile_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts whose source totals differ from the sums of their line items."""
    dataset = Dataset(spark, data_dir)
    return silver.find_cart_total_mismatches(
        *dataset.tables("silver_carts", "silver_cart_items")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orphan rows to a report and return counts for each foreign key."""
    dataset = Dataset(spark, data_dir)
    check = ForeignKeyCheck(
        dataset.silver() | {name: dataset.table(name) for name in STAR_SCHEMAS}
    )
    Warehouse(spark, scratch_dir(spark, "warehouse")).store_report(
        "orphan_rows", check.orphans()
    )
    return check.summary()


def check_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows violating uniqueness, not-null or length constraints per star schema table."""
    dataset = Dataset(spark, data_dir)
    return constraints.count_violations(
        {name: dataset.table(name) for name in STAR_SCHEMAS}
    )


def check_staged_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row-level violations in a star schema staged from a store that enforces no constraints."""
    dataset = Dataset(spark, data_dir)
    return constraints.find_violations(
        {name: dataset.table(f"staged_{name}") for name in STAR_SCHEMAS}
    )


def check_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and incorrect current flags in the SCD Type 2 customer history."""
    return warehouse.find_version_violations(
        Dataset(spark, data_dir).table("dim_customer")
    )


def reconcile_silver_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items that differ between silver and the fact table for the same date."""
    dataset = Dataset(spark, data_dir)
    return warehouse.diff_silver_and_facts(
        *dataset.tables("silver_cart_items", "fact_orders")
    )


def fact_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts, mostly backfilled, whose customer version was not effective on the order date."""
    dataset = Dataset(spark, data_dir)
    return warehouse.find_misattributed_facts(
        *dataset.tables("fact_orders", "dim_customer", "dim_date")
    )
