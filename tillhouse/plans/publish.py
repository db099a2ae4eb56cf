"""Publish the reporting tables that dashboards read."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key_of
from tillhouse.reports import dashboard, orders
from tillhouse.reports.joins import aggregate_facts
from tillhouse.schemas import STAR_SCHEMAS
from tillhouse.session import checkpoint, map_parallel, run_parallel
from tillhouse.storage.warehouse import Warehouse


def publish_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Refresh the six dashboard reports and register them and the star tables as temp views.

    The two product reports share one pass over the facts, and so do the two customer reports.
    """
    star_tables = {name: warehouse.read(name) for name in STAR_SCHEMAS}
    facts = star_tables["fact_orders"]
    products = star_tables["dim_product"]
    customers = star_tables["dim_customer"]

    def aggregate_by(key: str, *measures: str) -> DataFrame:
        return checkpoint(aggregate_facts(facts.select(key, *measures), key))

    product_totals, version_totals = run_parallel(
        warehouse.spark,
        lambda: aggregate_by("product_key", "quantity", "net_amount"),
        lambda: aggregate_by("customer_key", "net_amount"),
    )
    reports = {
        "revenue_overview": dashboard.revenue_overview(facts),
        "revenue_by_category": dashboard.revenue_by_category(product_totals, products),
        "top_products": dashboard.top_products(product_totals, products),
        "customer_segments": dashboard.customer_segments(version_totals, customers),
        "revenue_by_state": dashboard.revenue_by_state(version_totals, customers),
        "revenue_trend": dashboard.revenue_trend(facts, star_tables["dim_date"]),
    }
    published = map_parallel(
        warehouse.spark,
        lambda name: warehouse.store_report(name, reports[name]),
        reports,
    )
    for name, df in (star_tables | published).items():
        df.createOrReplaceTempView(name)
    return published


def publish_order_lines(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Overwrite the denormalized order lines table, which self-service tools query without joins.

    With ``days``, only those partitions are read and rewritten. The others keep the product and
    customer attributes that they were last published with.
    """
    facts = warehouse.table("fact_orders").read(
        days and [date_key_of(day) for day in days]
    )
    dimensions = map(warehouse.read, ("dim_product", "dim_customer", "dim_date"))
    lines = orders.denormalize_order_lines(facts, *dimensions)
    return warehouse.store_daily_report("order_lines_wide", lines, days)
