"""Predefined queries over a dataset's request log."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import pages
from tillhouse.sources.dataset import Dataset


def source_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records received from the API, deduplicating retried pages."""
    return pages.extract_page_records(Dataset(spark, data_dir).table("api_pages"))


def source_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's completeness status and its counts of failed and short pages."""
    return pages.compute_pull_completeness(Dataset(spark, data_dir).table("api_pages"))


def source_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API retry, failure and latency metrics for each snapshot."""
    return pages.compute_retry_stats(Dataset(spark, data_dir).table("api_pages"))
