"""Predefined queries over a dataset's run events."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit import runs
from tillhouse.sources.dataset import Dataset


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table: one row per run with its status, timestamps, counters and error."""
    return runs.build_run_history(Dataset(spark, data_dir).table("run_events"))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health metrics for each job."""
    return runs.summarize_daily_health(run_history(spark, data_dir))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs with an anomalous row count for their source."""
    return runs.find_volume_anomalies(run_history(spark, data_dir))


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's outages with their start time, failed run count and recovery time."""
    return runs.find_outages(run_history(spark, data_dir))
