"""The date, product (SCD Type 1) and customer (SCD Type 2) dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    date_format,
    dayofmonth,
    expr,
    get,
    isnull,
    month,
    quarter,
    when,
    year,
)

from tillhouse.functions import dates, people
from tillhouse.functions.compare import concat_matching_names, text_differs
from tillhouse.operators import merge
from tillhouse.operators.merge import (
    ACTION_COLUMN,
    INSERTED,
    KEPT,
    LOAD_COLUMN,
    action_counts,
)
from tillhouse.operators.ranking import keep_last
from tillhouse.session import create_summary_df
from tillhouse.storage.lake import filter_by_ingestion_dates
from tillhouse.storage.tables import StoredTable

PRODUCT_ATTRIBUTES = ("product_name", "category", "brand")

# Changes to these columns create a new customer version. Street and postal code are not tracked.
TRACKED_ATTRIBUTES = (
    "customer_name",
    "email",
    "city",
    "state",
    "country",
    "customer_segment",
)


def build_calendar_rows(days: DataFrame) -> DataFrame:
    """Derive the date dimension attributes for each ``full_date``."""
    full_date = col("full_date")
    return days.select(
        dates.date_key(full_date).alias("date_key"),
        full_date,
        dayofmonth(full_date).alias("day_number"),
        date_format(full_date, "EEEE").alias("day_name"),
        dates.week_number(full_date).alias("week_number"),
        month(full_date).alias("month_number"),
        date_format(full_date, "MMMM").alias("month_name"),
        quarter(full_date).alias("quarter_number"),
        year(full_date).alias("year_number"),
        dates.is_weekend(full_date).alias("is_weekend"),
    )


def select_product_attributes(products: DataFrame) -> DataFrame:
    """Select the product dimension attributes from silver or raw products."""
    return products.selectExpr(
        "ingestion_date",
        "CAST(product_id AS string) AS product_id",
        "title AS product_name",
        "category",
        "brand",
    )


def select_customer_attributes(users: DataFrame) -> DataFrame:
    """Select the customer dimension attributes from silver or raw users."""
    return users.select(
        "ingestion_date",
        col("user_id").cast("string").alias("customer_id"),
        people.full_name("first_name", "last_name").alias("customer_name"),
        "email",
        "city",
        "state",
        "country",
        people.age_segment("age").alias("customer_segment"),
    )


def add_dates(calendar: StoredTable, days: Iterable[date]) -> int:
    """Insert the given dates if absent, without filling gaps. Return the number inserted."""
    incoming = create_summary_df(
        calendar.spark, [(day,) for day in set(days)], "full_date date"
    )
    merged = merge.insert_if_absent(
        calendar.read(), build_calendar_rows(incoming), ["date_key", "full_date"]
    )
    # With one row per day, the date dimension always fits in a single small file.
    return calendar.replace(merged.coalesce(1), measure=action_counts(INSERTED))[
        INSERTED
    ]


def merge_products(
    dimension: StoredTable, products: DataFrame, load_times: Mapping[date, datetime]
) -> int:
    """Upsert the product snapshots for the given dates in one write. Return the number inserted.

    Existing products keep their surrogate key, manually assigned subcategory and creation time.
    """
    merged = merge.upsert(
        dimension.read(),
        _assign_load_numbers(
            select_product_attributes(products), load_times, "created_at"
        ),
        on=["product_id"],
        update=PRODUCT_ATTRIBUTES,
        surrogate="product_key",
        last_key=dimension.last_key(),
    )
    return dimension.replace(merged, measure=action_counts(INSERTED))[INSERTED]


def merge_customers(
    dimension: StoredTable, users: DataFrame, load_times: Mapping[date, datetime]
) -> tuple[int, int]:
    """Merge the user snapshots for the given dates as SCD Type 2 in one write.

    Return the number of versions closed and the number inserted.
    """
    merged = merge.merge_scd2(
        dimension.read(),
        _assign_load_numbers(
            select_customer_attributes(users), load_times, "valid_from"
        ),
        on="customer_id",
        tracked=TRACKED_ATTRIBUTES,
        surrogate="customer_key",
        last_key=dimension.last_key(),
    )
    closed_count = expr(f"count_if({ACTION_COLUMN} != '{KEPT}' AND NOT is_current)")
    counts = dimension.replace(
        merged, measure={"closed": closed_count, **action_counts(INSERTED)}
    )
    return counts["closed"], counts[INSERTED]


def detect_pending_changes(customers: DataFrame, users: DataFrame) -> DataFrame:
    """Find new, changed and absent customers in a user snapshot without updating the dimension."""
    current = keep_last(
        customers.filter("is_current"), ["customer_id"], ["customer_key"]
    )
    joined = current.alias("old").join(
        select_customer_attributes(users).alias("new"), "customer_id", "full_outer"
    )
    changed_columns = concat_matching_names(
        {
            name: text_differs(f"old.{name}", f"new.{name}")
            for name in TRACKED_ATTRIBUTES
        }
    )
    change_type = (
        when(isnull("customer_key"), "new")
        .when(isnull("ingestion_date"), "absent")
        .when(changed_columns != "", "changed")
    )
    return joined.select(
        "customer_id",
        change_type.alias("change"),
        "customer_key",
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    ).filter("change IS NOT NULL")


def _assign_load_numbers(
    snapshots: DataFrame, load_times: Mapping[date, datetime], timestamp_col: str
) -> DataFrame:
    """Filter to the dates in ``load_times`` and add each date's load number and timestamp.

    Loads are numbered from 0 in date order. The timestamp is stored in ``timestamp_col``.
    """
    days = sorted(load_times)
    date_array = array(*map(dates.date_literal, days)).cast("array<date>")
    timestamp_array = array(*(dates.timestamp_literal(load_times[day]) for day in days))
    load_number = array_position(date_array, col("ingestion_date")).cast("int") - 1
    load_columns = {
        LOAD_COLUMN: load_number,
        timestamp_col: get(timestamp_array.cast("array<timestamp_ntz>"), load_number),
    }
    return filter_by_ingestion_dates(snapshots, *days).withColumns(load_columns)
