"""Reports at the grain of order lines, orders and order dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    sequence,
    when,
)

from tillhouse.reports.joins import with_calendar
from tillhouse.schemas import MONEY_TOTAL

_FACT_COLUMNS = (
    "order_key",
    "order_id",
    "quantity",
    "gross_amount",
    "discount_amount",
    "net_amount",
)
_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "brand")
_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_segment",
    "state",
    "country",
    "is_current",
)
_CALENDAR_COLUMNS = ("full_date", "week_number", "month_name", "is_weekend")


def denormalize_order_lines(
    facts: DataFrame, products: DataFrame, customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join each fact to its product, its calendar date and its customer version at load time."""
    enriched_facts = facts.join(customers, "customer_key").join(products, "product_key")
    return with_calendar(enriched_facts, calendar).select(
        *_FACT_COLUMNS, *_PRODUCT_COLUMNS, *_CUSTOMER_COLUMNS, *_CALENDAR_COLUMNS
    )


def latest_state(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each cart's latest booking and the revenue double-counted by its earlier bookings."""
    booking_aggs = {
        "customer_key": F.max("customer_key"),
        "lines": count("*"),
        "units": F.sum("quantity"),
        "net_amount": F.sum("net_amount"),
    }
    latest_aggs = {name: max_by(name, "full_date") for name in booking_aggs}
    return (
        with_calendar(facts, calendar)
        .groupBy("order_id", "full_date")
        .agg(*(expr.alias(name) for name, expr in booking_aggs.items()))
        .groupBy("order_id")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            count("*").alias("dates_booked"),
            *(expr.alias(name) for name, expr in latest_aggs.items()),
            (F.sum("net_amount") - latest_aggs["net_amount"])
            .cast(MONEY_TOTAL)
            .alias("repeated_amount"),
        )
    )


def order_dates(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the distinct ``full_date`` values that have facts."""
    fact_dates = with_calendar(facts.select("order_date_key").distinct(), calendar)
    return fact_dates.select("full_date").distinct()


def date_coverage(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classify each date in the calendar's range as loaded, backfilled, no_facts or missing."""
    load_stats = facts.groupBy(col("order_date_key").alias("date_key")).agg(
        count("*").alias("lines"), F.min("loaded_at").alias("first_loaded_at")
    )
    calendar_stats = (
        calendar.join(load_stats, "date_key", "left")
        .groupBy("full_date")
        .agg(
            lit(True).alias("known"),
            F.sum("lines").alias("lines"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
    )
    date_range = calendar.agg(
        sequence(F.min("full_date"), F.max("full_date")).alias("days")
    )
    status = (
        when(isnull("known"), "missing")
        .when(isnull("lines"), "no_facts")
        .when(col("first_loaded_at").cast("date") > col("full_date"), "backfilled")
        .otherwise("loaded")
    )
    return (
        date_range.select(explode("days").alias("full_date"))
        .join(calendar_stats, "full_date", "left")
        .select("full_date", status.alias("status"), "lines", "first_loaded_at")
        .fillna({"lines": 0})
    )
