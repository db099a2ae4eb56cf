"""Product ranking, stock and catalogue history reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from tillhouse.functions import money
from tillhouse.functions.compare import concat_matching_names
from tillhouse.operators.frames import max_subquery, join_summary
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.sequences import with_running_totals
from tillhouse.operators.snapshots import compare_with_previous
from tillhouse.reports.joins import (
    aggregate_by_product,
    month_start,
    totals,
    with_calendar,
)
from tillhouse.reports.orders import order_dates
from tillhouse.session import checkpoint

TOP_PER_CATEGORY = 5

# (class, exclusive upper bound on the cumulative revenue percentage of higher-ranked products)
ABC_CLASSES = (("A", 80), ("B", 95))

SALES_WINDOW_DAYS = 28
LOW_COVER_DAYS = 7

TRACKED_COLUMNS = (
    "title",
    "category",
    "brand",
    "price",
    "discount_percentage",
    "stock",
    "availability_status",
)


def top_per_category(
    facts: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    top_n: int = TOP_PER_CATEGORY,
) -> DataFrame:
    """Return the top products by revenue per month and category, with their revenue share."""
    group_cols = ["month_start", "category"]
    output_cols = ["product_id", "product_name", "units_sold", "net_revenue"]
    sales = aggregate_by_product(
        with_calendar(facts, calendar), products, month_start()
    )
    sales = sales.withColumnsRenamed(
        {"quantity": "units_sold", "net_amount": "net_revenue"}
    )
    sales = checkpoint(sales.select(*group_cols, "product_key", *output_cols))
    top_products = top_per_group(
        sales, group_cols, [desc("net_revenue"), "product_key"], top_n
    )
    category_totals = sales.groupBy(*group_cols).agg(
        F.sum("net_revenue").alias("whole")
    )
    return join_summary(top_products, category_totals, group_cols).select(
        *group_cols,
        "place",
        *output_cols,
        money.ratio("net_revenue", "whole").alias("category_share"),
    )


def abc_classes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    sales = facts.groupBy("product_key").agg(*totals("net_revenue"))
    catalogue = products.join(sales, "product_key", "left").select(
        "product_key",
        "product_id",
        money.amount_or_zero("net_revenue").alias("net_revenue"),
    )
    revenue = col("net_revenue")
    ranked = with_running_totals(
        catalogue,
        [],
        [revenue.desc(), "product_key"],
        {"place": lit(1), "earned": greatest(revenue, lit(0))},
    )
    preceding_revenue = col("earned") - revenue
    abc_class = when(revenue <= 0, "none")
    for label, percent in ABC_CLASSES:
        abc_class = abc_class.when(
            preceding_revenue * 100 < col("earned_overall") * percent, label
        )
    return ranked.select(
        "product_id",
        "net_revenue",
        "place",
        when(revenue > 0, money.ratio("earned", "earned_overall")).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def stock_cover(
    snapshots: DataFrame, facts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute days of stock cover for each product in the latest snapshot.

    The sales rate is averaged over the 28 days ending on the latest order date.
    """
    window_end = max_subquery(order_dates(facts, calendar), "full_date")
    window_start = date_sub(window_end, SALES_WINDOW_DAYS - 1)
    sales = (
        with_calendar(facts, calendar.filter(col("full_date") >= window_start))
        .groupBy("order_item_id")
        .agg(F.sum("quantity").alias("units_28d"))
    )
    latest_snapshot = snapshots.filter(
        col("ingestion_date") == max_subquery(snapshots, "ingestion_date")
    )
    stock = col("stock")
    units = coalesce("units_28d", lit(0))
    days_of_cover = when(units > 0, stock.cast("double") * SALES_WINDOW_DAYS / units)
    status = (
        when(stock.isNull(), "unknown")
        .when(stock <= 0, "out")
        .when(units <= 0, "idle")
        .when(days_of_cover < LOW_COVER_DAYS, "low")
        .otherwise("ok")
    )
    return latest_snapshot.join(
        sales, expr("string(product_id) = order_item_id"), "left"
    ).select(
        "product_id",
        stock,
        units.alias("units_28d"),
        days_of_cover.alias("days_of_cover"),
        status.alias("status"),
    )


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Diff consecutive full snapshots into a change feed of added, removed and changed products."""
    changed_columns = concat_matching_names(
        {name: expr(f"NOT before.{name} <=> after.{name}") for name in TRACKED_COLUMNS}
    )
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        compare_with_previous(snapshots, ["product_id"], TRACKED_COLUMNS)
        .filter("previous_date IS NOT NULL")
        .select(
            "ingestion_date",
            "product_id",
            "previous_date",
            change_type.alias("change"),
            when(change_type == "changed", changed_columns).alias("changed_columns"),
        )
        .filter("change IS NOT NULL")
    )


def price_history(snapshots: DataFrame) -> DataFrame:
    """Return each product's price validity intervals.

    Assumes at most one input row per product per day.
    """
    product_window = Window.partitionBy("product_id").orderBy("ingestion_date")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = snapshots.select(
        "product_id",
        "ingestion_date",
        "price",
        lag("price").over(product_window).alias("previous_price"),
        row_number().over(product_window).alias("place"),
        count("*").over(unbounded_window).alias("seen"),
    ).filter("place = 1 OR NOT price <=> previous_price")
    next_start_row = coalesce(lead("place").over(product_window), col("seen") + 1)
    return interval_starts.select(
        "product_id",
        col("ingestion_date").alias("valid_from"),
        lead("ingestion_date").over(product_window).alias("valid_to"),
        "price",
        "previous_price",
        (next_start_row - col("place")).alias("snapshots"),
    )
