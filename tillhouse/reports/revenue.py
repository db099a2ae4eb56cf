"""Detailed revenue breakdowns that supplement the dashboard reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from tillhouse.functions import money
from tillhouse.operators.frames import join_summary, move_columns_first
from tillhouse.reports.joins import (
    MEASURES,
    aggregate_by_product,
    aggregate_by_customer_version,
    month_start,
    aggregate_facts,
    totals,
    with_calendar,
)
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.session import checkpoint

# (label, exclusive upper bound on the discount as a percentage of the gross amount)
DISCOUNT_BANDS = (("under_10", 10), ("under_20", 20))
TOP_DISCOUNT_BAND = "20_or_more"


def cube(
    facts: DataFrame, products: DataFrame, customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate orders, units and amounts by month, category and segment, with all subtotals.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for month, 2 for
    category and 1 for segment. A distinct count inside the cube would shuffle every order eight
    times. Instead, each order's first row in every group is flagged, and the cube only sums the
    flag counts of the finest-grained cells.
    """
    dimensions = ["month_start", "category", "customer_segment"]
    enriched_facts = (
        with_calendar(facts, calendar)
        .withColumn("month_start", month_start())
        .join(products.select("product_key", "category"), "product_key")
        .join(customers.select("customer_key", "customer_segment"), "customer_key")
    )
    flags = {
        f"first_{level}": flag
        for level, flag in sorted(_first_row_flags(dimensions).items())
    }
    measure_names = ("units_sold", "discount_given", "net_revenue")
    # Without an explicit count, Spark would coalesce partitions of these narrow rows, leaving each
    # task more rows to sort.
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base_cells = (
        _preaggregate_cube_cells(
            enriched_facts, dimensions, [MEASURES[name] for name in measure_names]
        )
        .repartition(num_partitions, "order_id")
        .withColumns(flags)
        .select(*dimensions, *flags, "sums.*")
        .groupBy(*dimensions)
        .agg(array(*map(count_if, flags)).alias("firsts"), *totals(*measure_names))
    )
    level = grouping_id().cast("int")
    order_count = array(*(F.sum(col("firsts")[index]) for index in range(len(flags))))[
        level
    ]
    grouped = base_cells.withColumnsRenamed(MEASURES).cube(*dimensions)
    return move_columns_first(
        grouped.agg(
            level.alias("level"), order_count.alias("orders"), *totals(*measure_names)
        ),
        "level",
    )


def _preaggregate_cube_cells(
    lines: DataFrame, dimensions: list[str], measure_cols: list[str]
) -> DataFrame:
    """Pre-aggregate each cell into one ``is_order`` row per order and one row of ``sums``.

    Measures would account for half of the data shuffled per order, and only their totals are
    needed. A single aggregation produces both row types, so the lines are read and joined once.
    """
    is_order = col("is_order")
    exploded = lines.withColumn("is_order", explode(lit([True, False]))).select(
        is_order,
        when(is_order, col("order_id")).alias("order_id"),
        *dimensions,
        *(when(~is_order, col(name)).alias(name) for name in measure_cols),
    )
    group_cols = ["is_order", "order_id", *dimensions]
    return aggregate_facts(exploded, *group_cols).select(
        *group_cols, when(~is_order, struct(*measure_cols)).alias("sums")
    )


def _first_row_flags(dimensions: list[str]) -> dict[int, Column]:
    """Map each level of a three-dimensional cube to a flag for an order's first row in its group.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts
    cover all levels. At this point an order has at most one row per cell, regardless of its line
    count.
    """
    flags = {}
    for offset in range(len(dimensions)):
        rotation = dimensions[offset:] + dimensions[:offset]
        order_window = Window.partitionBy("order_id", "is_order").orderBy(*rotation)
        level, is_first = 2 ** len(dimensions) - 1, row_number().over(order_window) == 1
        flags.setdefault(level, is_first)
        for dimension in rotation[:-1]:
            level -= 2 ** (len(dimensions) - 1 - dimensions.index(dimension))
            is_first |= ~lag(dimension).over(order_window).eqNullSafe(col(dimension))
            flags[level] = is_first
    is_order = col("is_order")
    return {level: is_order & is_first for level, is_first in flags.items()} | {
        0: is_order
    }


def geography_rollup(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up customers and revenue by country, state and city, with share of parent revenue."""
    geo_cols = ["country", "state", "city"]
    depth = col("depth")
    geo_totals = (
        aggregate_by_customer_version(facts, customers)
        .rollup(*geo_cols)
        .agg(
            (len(geo_cols) - bit_count(grouping_id())).alias("depth"),
            count_distinct("customer_id").alias("customers"),
            *totals("net_revenue"),
        )
    )
    parent_keys = [
        when(depth > level, col(name)) for level, name in enumerate(geo_cols[:-1], 1)
    ]
    parent_revenue = F.sum("net_revenue").over(Window.partitionBy(depth, *parent_keys))
    parent_share = when(depth > 0, money.ratio("net_revenue", parent_revenue))
    return move_columns_first(
        geo_totals.withColumn("parent_share", parent_share), "depth"
    )


def daily_by_category_and_segment(
    facts: DataFrame, products: DataFrame, customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate line counts, customer version counts and sales by date, category and segment.

    Facts are pre-aggregated by customer version to avoid join skew: an account with a third of
    all lines is reduced to a few rows before the customer dimension join. Each row in a group is
    then one version, so no distinct count is needed.
    """
    enriched_facts = with_calendar(facts, calendar).join(products, "product_key")
    return (
        aggregate_by_customer_version(
            enriched_facts, customers, "full_date", "category"
        )
        .groupBy("full_date", "category", "customer_segment")
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("customer_versions"),
            *totals("units_sold", "discount_given", "net_revenue"),
        )
    )


def daily_by_category(
    facts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return daily net revenue per category, omitting dates on which the category had no sales."""
    sales = aggregate_by_product(with_calendar(facts, calendar), products, "full_date")
    return sales.groupBy("category", "full_date").agg(*totals("net_revenue"))


def day_over_day(
    facts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return daily revenue per category, with day-over-day change and a rolling 7-day total.

    Dates without sales within the loaded range are filled with zero revenue.
    """
    daily_revenue = checkpoint(daily_by_category(facts, products, calendar))
    loaded_days = collect_set("full_date").alias("days")
    date_spine = transform(
        sequence(array_min("days"), array_max("days")),
        lambda day: struct(
            day.alias("full_date"), array_contains("days", day).alias("loaded")
        ),
    )
    categories = daily_revenue.select("category").distinct()
    categories = categories.withColumn(
        "period", daily_revenue.agg(loaded_days).select(date_spine).scalar()
    )
    category_dates = categories.select("category", inline("period"))
    gap_filled = join_summary(
        category_dates, daily_revenue, ["category", "full_date"], "left"
    ).select(
        "category",
        "full_date",
        money.amount_or_zero("net_revenue").alias("net_revenue"),
        col("loaded").alias("day_loaded"),
    )
    category_window = Window.partitionBy("category").orderBy("full_date")
    previous_revenue = lag("net_revenue").over(category_window)
    revenue_change = (col("net_revenue") - previous_revenue).cast(MONEY_TOTAL)
    return gap_filled.withColumns(
        {
            "day_change": revenue_change,
            "day_change_ratio": money.ratio(revenue_change, previous_revenue),
            "revenue_7d": F.sum("net_revenue")
            .over(category_window.rowsBetween(-6, 0))
            .cast(MONEY_TOTAL),
        }
    )


def discount_depth(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales and discount cost by category and discount band."""
    gross = col("gross_amount")
    discount = col("discount_amount")
    band = (
        when(gross <= 0, "no_gross")
        .when(discount < 0, "surcharge")
        .when(discount == 0, "none")
    )
    for label, percent in DISCOUNT_BANDS:
        band = band.when(discount * 100 < gross * percent, label)
    return (
        aggregate_by_product(
            facts, products, band.otherwise(TOP_DISCOUNT_BAND).alias("band")
        )
        .groupBy("category", "band")
        .agg(
            F.sum("lines").alias("lines"),
            *totals("units_sold", "gross_revenue", "discount_given", "net_revenue"),
        )
    )
