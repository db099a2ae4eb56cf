"""Entry points that replay a dataset through each streaming job in a scratch directory.

Rows arrive in several micro-batches, with a stop and a restart in between. Each function returns
the job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import REPLAY_START
from tillhouse.functions.dates import date_key_of
from tillhouse.operators.frames import move_columns_first
from tillhouse.session import scratch_dir
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.lake import Lake, list_ingestion_dates
from tillhouse.streaming.lake import CartLineRefinementJob, PageLandingJob
from tillhouse.streaming.monitors import RevenueTrendJob, RunMonitorJob
from tillhouse.streaming.replay import replay


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into bronze and return each pull's counts and completeness."""
    root = scratch_dir(spark, "stream")
    job = PageLandingJob(root, Lake(spark, root).bronze)
    replay(job.start, Dataset(spark, data_dir), "api_pages")
    job.settle()
    return job.pulls()


def stream_refine_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines refined from streamed bronze records, quarantining invalid records."""
    job = CartLineRefinementJob(spark, scratch_dir(spark, "stream"))
    replay(job.start, Dataset(spark, data_dir), "bronze_records")
    return job.lines()


def stream_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate lines, orders, units and revenue by date and category."""
    dataset = Dataset(spark, data_dir)
    job = RevenueTrendJob(
        scratch_dir(spark, "stream"), *dataset.tables("dim_product", "dim_date")
    )
    replay(job.start, dataset, "fact_orders")
    return job.totals.read()


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that failed, were slow, got stuck or have no start event."""
    job = RunMonitorJob(spark, scratch_dir(spark, "stream"))
    replay(job.start, Dataset(spark, data_dir), "run_events")
    return job.alerts()
