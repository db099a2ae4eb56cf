"""Entry points that run each batch job over all dates of a dataset.

The input dataset is never modified: each run writes its results to a new scratch directory and
returns a summary that is read back from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext, suppress
from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit, when

from tillhouse.audit.log import RunLog
from tillhouse.audit.runs import COUNTERS, FAILED, SUCCESS
from tillhouse.clock import REPLAY_START, REPLAY_STEP, schedule_loads
from tillhouse.errors import BadRecords, DataError, IncompletePull, outcome_of
from tillhouse.functions import money
from tillhouse.functions.dates import date_key, date_key_of, date_literal
from tillhouse.operators.frames import max_subquery, move_columns_first, union_by_name
from tillhouse.plans import publish
from tillhouse.plans.backfill import backfill
from tillhouse.plans.erase import find_departed_customers, erase_customers
from tillhouse.plans.full_run import DailyRun, run_audited_load, rebuild
from tillhouse.plans.ingest import ingest_date
from tillhouse.plans.load import LoadCounts, load_pending
from tillhouse.plans.refine import refine_date
from tillhouse.plans.repair import repair_customer_history
from tillhouse.reports import revenue
from tillhouse.reports.joins import aggregate_facts, totals
from tillhouse.schemas import ENTITIES, MONEY_TOTAL, SNAPSHOT_TABLES, STAR_SCHEMAS
from tillhouse.session import map_parallel, scratch_dir, create_summary_df
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.catalog import register_schemas
from tillhouse.storage.lake import Lake, TableSnapshotSource, Zone, list_ingestion_dates
from tillhouse.storage.warehouse import Warehouse

BACKFILL_DATES = (date(2020, 1, 1), date(2020, 1, 1), date(2020, 6, 15))
ERASURE_REQUESTS = ("903", "915")
SERVED_TABLES = (
    *(f"raw.{name}" for name in SNAPSHOT_TABLES),
    *(f"analytics.{name}" for name in STAR_SCHEMAS),
    "audit.pipeline_runs",
)


class SimulatedCrash(Exception):
    """Raised to interrupt a load deliberately and test crash recovery."""


def job_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every date with complete pulls; return the received and stored record counts."""
    requests = Dataset(spark, data_dir).table("api_pages")
    bronze = _create_scratch_lake(spark).bronze
    outcomes = map_parallel(
        spark,
        lambda day: outcome_of(ingest_date, requests, bronze, day),
        list_ingestion_dates(requests),
    )
    rows = []
    for day, outcome in outcomes.items():
        received_counts = (
            outcome.received if isinstance(outcome, IncompletePull) else outcome
        )
        rows += [
            (day, entity, _status(outcome), received_counts[entity])
            for entity in ENTITIES
        ]
    summary = create_summary_df(
        spark,
        rows,
        "ingestion_date date, entity string, status string, received_rows bigint",
    )
    return _with_stored_row_counts(summary, bronze, ENTITIES, "entity", "landed_rows")


def job_refine_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine every date without bad records; count input, bad, written and duplicate rows."""
    bronze = _bronze_snapshots(Dataset(spark, data_dir))
    silver = _create_scratch_lake(spark).silver
    outcomes = map_parallel(
        spark,
        lambda day: outcome_of(refine_date, bronze, silver, day, REPLAY_START),
        bronze.dates(),
    )
    rows = []
    for day, outcome in outcomes.items():
        failed = isinstance(outcome, BadRecords)
        for name, table in SNAPSHOT_TABLES.items():
            bad_count, pre_dedup_count = (
                (outcome.bad[table.entity], 0) if failed else (0, outcome.copies[name])
            )
            rows.append(
                (
                    day,
                    name,
                    _status(outcome),
                    outcome.records[table.entity],
                    bad_count,
                    pre_dedup_count,
                )
            )
    summary = create_summary_df(
        spark,
        rows,
        "ingestion_date date, table_name string, status string, "
        "input_records bigint, bad_records bigint, copies bigint",
    )
    with_counts = _with_stored_row_counts(
        summary, silver, SNAPSHOT_TABLES, "table_name", "written_rows"
    )
    return with_counts.withColumn(
        "duplicates_dropped", expr("copies - written_rows")
    ).drop("copies")


def job_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver dates in order, rejecting invalid ones; summarize the changes per date."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    silver = TableSnapshotSource(dataset.silver())
    outcomes = load_pending(
        warehouse, silver, schedule_loads(silver.dates()), replay=True
    )
    counters = (
        "raw_rows",
        "products_added",
        "versions_closed",
        "versions_opened",
        "facts_inserted",
        "facts_updated",
    )
    rows = []
    for day, outcome in outcomes.items():
        counts = LoadCounts() if isinstance(outcome, DataError) else outcome
        rows.append(
            (day, _status(outcome), *(getattr(counts, name) for name in counters))
        )
    summary = create_summary_df(
        spark, rows, f"ingestion_date date, status string, {_bigint_ddl(counters)}"
    )
    return _with_revenue(summary, warehouse, silver.dates())


def job_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every silver date, quarantining invalid rows; return row counts and revenue per date."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    silver = TableSnapshotSource(dataset.silver())
    load_times = schedule_loads(silver.dates())
    outcomes = load_pending(warehouse, silver, load_times, quarantine=True, replay=True)
    rows = []
    for day, counts in outcomes.items():
        if isinstance(counts, DataError):
            raise counts
        line_counts = (
            counts.unmatched_lines,
            counts.facts_inserted,
            counts.facts_updated,
        )
        rows.append(
            (day, *(counts.set_aside[name] for name in SNAPSHOT_TABLES), *line_counts)
        )
    counters = (
        "products_set_aside",
        "users_set_aside",
        "carts_set_aside",
        "lines_set_aside",
        "unmatched_lines",
        "facts_inserted",
        "facts_updated",
    )
    summary = create_summary_df(
        spark, rows, f"ingestion_date date, {_bigint_ddl(counters)}"
    )
    return _with_revenue(summary, warehouse, silver.dates())


def job_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: int = 2
) -> DataFrame:
    """Simulate a crash before the fact upsert, resume from storage and summarize the facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    silver = TableSnapshotSource(dataset.silver())
    initial_max_key = warehouse.table("dim_customer").last_key()
    load_times = schedule_loads(silver.dates())
    committed_days = []

    def simulate_crash(day: date) -> None:
        committed_days.append(day)
        if len(committed_days) == stop_at:
            raise SimulatedCrash(day)

    with suppress(SimulatedCrash):
        load_pending(
            warehouse, silver, load_times, replay=True, before_facts=simulate_crash
        )
    restarted = Warehouse(spark, warehouse.root)
    load_pending(restarted, silver, load_times, replay=True)

    facts = restarted.read("fact_orders")
    order_counts = facts.groupBy("order_date_key").agg(
        count_distinct("order_id").alias("orders")
    )
    new_version_lines = when(
        col("customer_key") > initial_max_key, col("lines")
    ).otherwise(0)
    version_stats = (
        aggregate_facts(facts, "order_date_key", "customer_key")
        .groupBy("order_date_key")
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("customer_versions"),
            F.sum(new_version_lines).alias("new_version_lines"),
            *totals("net_revenue"),
        )
    )
    return move_columns_first(
        order_counts.join(version_stats, "order_date_key"), "order_date_key", "lines"
    )


def job_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every date; return those dates' facts with dimension attributes."""
    job, load_times = _build_daily_run(Dataset(spark, data_dir))
    job.run_many(list(load_times.items()))
    warehouse = job.warehouse
    return (
        warehouse.table("fact_orders")
        .read([date_key_of(day) for day in load_times])
        .join(warehouse.read("dim_customer"), "customer_key", "left")
        .join(warehouse.read("dim_product"), "product_key", "left")
        .select(
            "order_date_key",
            "order_id",
            "order_item_id",
            "quantity",
            "discount_amount",
            "net_amount",
            "loaded_at",
            "customer_id",
            "state",
            "customer_segment",
            "valid_from",
            "product_name",
            "category",
        )
    )


def job_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every date, then rerun the last one; return the audit record of each run."""
    job, load_times = _build_daily_run(Dataset(spark, data_dir))
    runs = list(load_times.items())
    job.run_many(runs + [(day, clock + REPLAY_STEP) for day, clock in runs[-1:]])
    return job.log.runs().select(
        col("run_id").alias("run_number"),
        "ingestion_date",
        "source_name",
        "status",
        "started_at",
        "finished_at",
        *COUNTERS,
        "error_message",
    )


def job_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and the star schema from bronze; sum facts by date, category and segment."""
    bronze = _bronze_snapshots(Dataset(spark, data_dir))
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    rebuild(
        bronze,
        _create_scratch_lake(spark).silver,
        warehouse,
        schedule_loads(bronze.dates()),
    )
    star_tables = map(
        warehouse.read, ("fact_orders", "dim_product", "dim_customer", "dim_date")
    )
    return revenue.daily_by_category_and_segment(*star_tables)


def job_repair_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the customer history and rekey the facts; summarize the changes per version."""
    warehouse = Dataset(spark, data_dir).working_copy(
        "dim_customer", "dim_date", "fact_orders"
    )
    repair_result = repair_customer_history(warehouse)
    events = [
        repair_result.mended.withColumn("repaired", lit(True)),
        repair_result.moves.selectExpr("new_key AS customer_key", "true AS gained"),
        repair_result.moves.selectExpr("old_key AS customer_key", "true AS lost"),
        warehouse.read("fact_orders").select("customer_key", "net_amount"),
    ]
    version_stats = (
        union_by_name(events, fill_missing=True)
        .groupBy("customer_key")
        .agg(
            F.max("repaired").alias("repaired"),
            count("gained").alias("facts_gained"),
            count("lost").alias("facts_lost"),
            *totals("net_revenue"),
        )
    )
    return (
        warehouse.read("dim_customer")
        .select("customer_key", "customer_id", "valid_from", "valid_to", "is_current")
        .join(version_stats, "customer_key", "left")
        .fillna({"repaired": False, "facts_gained": 0, "facts_lost": 0})
        .withColumn("net_revenue", money.amount_or_zero("net_revenue"))
    )


def job_erase_customers(
    spark: SparkSession, data_dir: str, requested_ids: Sequence[str] = ERASURE_REQUESTS
) -> DataFrame:
    """Erase requested and departed customers; report deletions and retained revenue for each."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy("dim_customer", "fact_orders")
    users = dataset.table("silver_users")
    requested_df = create_summary_df(
        spark, [(customer_id,) for customer_id in requested_ids], "customer_id string"
    )
    customer_ids = requested_df.union(
        find_departed_customers(warehouse.read("dim_customer"), users)
    )
    records = dataset.bronze()["users"].withColumn("seq", array("seq"))
    bronze, silver = (TableSnapshotSource({"users": df}) for df in (records, users))
    root = scratch_dir(spark, "erased")
    erasure_counts = erase_customers(
        customer_ids, bronze, silver, warehouse, root
    ).counts

    retained_totals = (
        Warehouse(spark, f"{root}/warehouse")
        .read("dim_customer")
        .join(
            aggregate_facts(warehouse.read("fact_orders"), "customer_key"),
            "customer_key",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("versions_blanked"),
            F.sum("lines").alias("facts_kept"),
            money.total("net_amount").alias("revenue_kept"),
        )
    )
    return (
        erasure_counts.selectExpr(
            "customer_id", "bronze AS bronze_deleted", "silver AS silver_deleted"
        )
        .join(retained_totals, "customer_id", "left")
        .fillna({"versions_blanked": 0, "facts_kept": 0})
        .withColumn("revenue_kept", money.amount_or_zero("revenue_kept"))
    )


def job_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard reports; query each view for its row count and revenue."""
    published = publish.publish_reports(Dataset(spark, data_dir).working_copy())
    return union_by_name(
        spark.table(name)
        .withColumnRenamed("total_net_revenue", "net_revenue")
        .agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            money.total("net_revenue").alias("net_revenue"),
        )
        for name in published
    )


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all facts with product, customer and date attributes as one denormalized table."""
    return publish.publish_order_lines(Dataset(spark, data_dir).working_copy())


def _build_daily_run(dataset: Dataset) -> tuple[DailyRun, dict[date, datetime]]:
    spark = dataset.spark
    requests = dataset.table("api_pages")
    log = RunLog(spark, scratch_dir(spark, "audit"))
    job = DailyRun(
        lambda day: requests,
        _create_scratch_lake(spark),
        dataset.working_copy(),
        log,
        replay=True,
    )
    return job, schedule_loads(list_ingestion_dates(requests))


def _bronze_snapshots(dataset: Dataset) -> TableSnapshotSource:
    return TableSnapshotSource(
        dataset.bronze(), list_ingestion_dates(dataset.table("bronze_records"))
    )


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_dir(spark, "lake"))


def _status(outcome: object) -> str:
    return FAILED if isinstance(outcome, DataError) else SUCCESS


def _bigint_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in columns)


def _with_stored_row_counts(
    summary: DataFrame,
    zone: Zone,
    table_names: Sequence[str],
    name_col: str,
    count_col: str,
) -> DataFrame:
    """Add the zone's stored row count for each date and table."""
    stored_df = union_by_name(
        zone.history(name).select("ingestion_date", lit(name).alias(name_col))
        for name in table_names
    )
    counts = stored_df.groupBy("ingestion_date", name_col).agg(
        count("*").alias(count_col)
    )
    return summary.join(counts, ["ingestion_date", name_col], "left").fillna(
        {count_col: 0}
    )


def _with_revenue(
    summary: DataFrame, warehouse: Warehouse, days: Sequence[date]
) -> DataFrame:
    """Add each date's net revenue from the fact table."""
    daily_revenue = (
        warehouse.table("fact_orders")
        .read([date_key_of(day) for day in days])
        .groupBy("order_date_key")
        .agg(money.total("net_amount").alias("net_revenue"))
    )
    joined = summary.join(
        daily_revenue, date_key("ingestion_date") == col("order_date_key"), "left"
    )
    return joined.select(
        *summary.columns, money.amount_or_zero("net_revenue").alias("net_revenue")
    )
