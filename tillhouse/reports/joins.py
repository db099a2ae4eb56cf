"""Joins of the facts with their dimensions, shared by reports and models.

Facts without the dimension row drop out. Wherever a report allows it, facts are summed per
dimension key first: far fewer rows are then shuffled, and a product or account that holds a
third of all lines reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from tillhouse.functions import money

# The additive figures of the reports, each with the fact column that it sums.
MEASURES = {
    "units_sold": "quantity",
    "gross_revenue": "gross_amount",
    "discount_given": "discount_amount",
    "net_revenue": "net_amount",
}


def totals(*names: str) -> list[Column]:
    """Aggregates of the named figures, over facts or over the rows of ``summed``."""
    return [_sum(MEASURES[name]).alias(name) for name in names]


def aggregate_facts(facts: DataFrame, *by: Column | str) -> DataFrame:
    """Facts condensed to one row per group, with its ``lines``. Unused sums are never read."""
    sums = (
        _sum(column).alias(column)
        for column in MEASURES.values()
        if column in facts.columns
    )
    return facts.groupBy(*by).agg(count("*").alias("lines"), *sums)


def with_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar attributes of each fact's date."""
    return facts.join(
        calendar.withColumnRenamed("date_key", "order_date_key"), "order_date_key"
    )


def aggregate_by_product(
    facts: DataFrame, products: DataFrame, *also: Column | str
) -> DataFrame:
    """Sums per product, and per ``also``, with the product's latest attributes."""
    return aggregate_facts(facts, "product_key", *also).join(products, "product_key")


def aggregate_by_customer_version(
    facts: DataFrame, customers: DataFrame, *also: Column | str
) -> DataFrame:
    """Sums per customer version, open or closed, and per ``also``, with its attributes."""
    return aggregate_facts(facts, "customer_key", *also).join(customers, "customer_key")


def month_start() -> Column:
    return trunc("full_date", "month").alias("month_start")


def _sum(column: str) -> Column:
    return F.sum(column) if column == "quantity" else money.total(column)
