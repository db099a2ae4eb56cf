"""Approximate reports that may trade a small, known error for bounded memory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from tillhouse.operators.frames import join_summary, checkpoint_with_size
from tillhouse.reports.joins import aggregate_by_product, aggregate_facts, with_calendar
from tillhouse.session import checkpoint

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000

DOMINANT_PERCENT = 2


def daily_sketches(
    facts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build line counts and HyperLogLog sketches of orders and customers per date and category."""
    return (
        with_calendar(facts, calendar)
        .join(products, "product_key")
        .groupBy("full_date", "category")
        .agg(
            count("*").alias("lines"),
            # Hash the ID first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("order_id"), SKETCH_BITS).alias("orders"),
            hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"),
        )
    )


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate monthly and overall distinct orders and customers per category."""
    periods = array(date_format("full_date", "yyyy-MM"), lit("all"))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "customers")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(F.sum("lines").alias("lines"), *estimates)
    )


def order_value_quantiles(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values per segment, within a relative rank error of 0.01%.

    The sketch uses doubles, which lose precision for very large amounts. Each estimate is
    therefore mapped back to an exact decimal amount, chosen by rank among the orders that round
    to it.
    """
    segment_cols = ["customer_segment"]
    amount_as_double = col("net_amount").cast("double")
    lines = facts.join(customers.select("customer_key", *segment_cols), "customer_key")
    orders = aggregate_facts(lines, "order_id", "order_date_key", *segment_cols)
    orders = checkpoint(
        orders.select(*segment_cols, "net_amount", amount_as_double.alias("rounded"))
    )
    estimates = percentile_approx(
        "rounded", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    segment_estimates = orders.groupBy(segment_cols).agg(
        count("*").alias("orders"), estimates.alias("values")
    )

    group_cols = [*segment_cols, "orders", "quantile"]
    candidate_amount = when(col("rounded") == col("estimate"), col("net_amount")).alias(
        "amount"
    )
    amount_counts = (
        join_summary(
            orders, checkpoint_with_size(segment_estimates).for_join, segment_cols
        )
        .select("*", posexplode("values").alias("quantile", "estimate"))
        .filter("rounded <= estimate")
        .groupBy(*group_cols, candidate_amount)
        .count()
    )
    # Orders below the estimate are aggregated into one row with a null amount, which sorts first.
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_cols).orderBy("amount")
    )
    probability = lit(list(QUANTILES.values()))[col("quantile")]
    quantile_values = (
        amount_counts.withColumn(
            "reached",
            when(cumulative_count >= probability * col("orders"), col("amount")),
        )
        .groupBy(group_cols)
        .agg(coalesce(F.min("reached"), F.max("amount")).alias("value"))
    )
    pivot_exprs = (
        f"max(IF(quantile = {i}, value, NULL)) AS {name}"
        for i, name in enumerate(QUANTILES)
    )
    return quantile_values.groupBy(*segment_cols, "orders").agg(*map(expr, pivot_exprs))


def dominant_products(
    facts: DataFrame, products: DataFrame, min_percent: int = DOMINANT_PERCENT
) -> DataFrame:
    """Return products that account for at least ``min_percent`` of their category's order lines.

    A sketch per category would require joining every fact to its product first. Counting per
    product before the join shuffles less data, so these estimates happen to be exact.
    """
    product_counts = aggregate_by_product(facts, products).select(
        "product_id", "category", "lines"
    )
    category_counts = product_counts.groupBy("category").agg(
        F.sum("lines").alias("category_lines")
    )
    return (
        join_summary(product_counts, category_counts, ["category"])
        .filter(col("lines") * 100 >= col("category_lines") * min_percent)
        .selectExpr("product_id", "category", "category_lines", "lines AS approx_lines")
    )
