"""Data quality checks for the loaded star schema, including reconciliation against silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    when,
)

from tillhouse.functions import money
from tillhouse.functions.dates import date_key, date_key_of
from tillhouse.operators.frames import join_summary, checkpoint_with_size, union_by_name
from tillhouse.operators.ranking import keep_last
from tillhouse.operators.sequences import with_bounded_window
from tillhouse.reports.joins import with_calendar
from tillhouse.session import checkpoint
from tillhouse.star.facts import FACT_KEY
from tillhouse.storage.lake import list_ingestion_dates

# Conditions that flag an invalid customer version. ``next_from`` is the next ``valid_from``.
VERSION_CHECKS = {
    "several_current": "is_current AND current_versions > 1",
    "no_current": "next_from IS NULL AND current_versions = 0",
    "flag_mismatch": "is_current = (valid_to IS NOT NULL)",
    "reversed": "valid_to <= valid_from",
    "overlap": "next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)",
    "gap": "valid_to < next_from",
}


def find_version_violations(customers_df: DataFrame) -> DataFrame:
    """Return one row per customer version and failed check, or no rows for a valid history."""
    versions_df = with_bounded_window(
        customers_df.select(
            "customer_id", "customer_key", "valid_from", "valid_to", "is_current"
        ),
        ["customer_id"],
        ["valid_from", "customer_key"],
        "next_from",
        lead("valid_from").over,
    )
    invalid_counts_df = (
        customers_df.groupBy("customer_id")
        .agg(count_if("is_current").alias("current_versions"))
        .filter("current_versions != 1")
    )
    violation_exprs = (
        when(expr(condition), name) for name, condition in VERSION_CHECKS.items()
    )
    return join_summary(versions_df, invalid_counts_df, ["customer_id"], "left").select(
        "customer_key",
        explode(array_compact(array(*violation_exprs))).alias("problem"),
        "customer_id",
    )


def diff_silver_and_facts(items_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Find missing or mismatched line items on dates present in both silver and the fact table.

    Common dates are computed first so that neither side reads or shuffles other dates.
    """
    dates_by_key = {date_key_of(day): day for day in list_ingestion_dates(items_df)}
    facts_df = facts_df.filter(col("order_date_key").isin(list(dates_by_key)))
    common_dates = [
        dates_by_key[key]
        for (key,) in facts_df.select("order_date_key").distinct().collect()
    ]

    source_df = items_df.filter(
        col("ingestion_date").isin(common_dates) & isnotnull("product_id")
    ).select(
        date_key("ingestion_date").alias("order_date_key"),
        col("cart_id").cast("string").alias("order_id"),
        col("product_id").cast("string").alias("order_item_id"),
        lit(True).alias("in_silver"),
        col("quantity").alias("silver_quantity"),
        money.to_money("discounted_total").alias("silver_net"),
    )
    target_df = facts_df.selectExpr(
        *FACT_KEY, "quantity AS fact_quantity", "net_amount AS fact_net"
    )
    mismatch_type = (
        when(isnull("fact_quantity"), "only_silver")
        .when(isnull("in_silver"), "only_fact")
        .when(
            ~expr("silver_quantity <=> fact_quantity AND silver_net <=> fact_net"),
            "differs",
        )
    )
    return (
        source_df.join(target_df, list(FACT_KEY), "full_outer")
        .select(
            "order_date_key",
            "order_id",
            "order_item_id",
            mismatch_type.alias("finding"),
            "silver_quantity",
            "fact_quantity",
            "silver_net",
            "fact_net",
        )
        .filter("finding IS NOT NULL")
    )


def find_misattributed_facts(
    facts_df: DataFrame, customers_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Find facts that do not reference the customer version effective at the end of the order date.

    An equi-join on the surrogate key rules out most facts, since their date falls within the
    referenced version's validity period. Only the remaining facts need an as-of lookup.
    """
    dated_versions_df = customers_df.withColumn("since", col("valid_from").cast("date"))
    daily_versions_df = keep_last(
        dated_versions_df, ["customer_id", "since"], ["valid_from", "customer_key"]
    )
    end_date = lead("since").over(Window.partitionBy("customer_id").orderBy("since"))
    periods_df = checkpoint(
        daily_versions_df.select(
            "customer_id", "customer_key", "state", "since", end_date.alias("until")
        )
    )
    versions_df = customers_df.selectExpr(
        "customer_key", "customer_id", "state AS loaded_state"
    ).join(periods_df.select("customer_key", "since", "until"), "customer_key", "left")
    output_cols = ["order_key", "full_date", "customer_id", "customer_key"]
    candidates_df = checkpoint(
        with_calendar(facts_df, calendar_df)
        .join(checkpoint_with_size(versions_df).for_join, "customer_key")
        .filter("since IS NULL OR full_date < since OR full_date >= until")
        .select(*output_cols, "loaded_state", "net_amount")
    )
    join_keys = ["customer_id", "full_date"]
    effective_versions_df = _join_versions_as_of(
        candidates_df.select(join_keys).distinct(), periods_df
    )
    return join_summary(candidates_df, effective_versions_df, join_keys).selectExpr(
        *output_cols,
        "version.customer_key AS as_of_key",
        "loaded_state",
        "version.state AS as_of_state",
        "net_amount",
    )


def _join_versions_as_of(
    lookup_dates_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Perform an as-of join in one sorted pass, with at most two rows per customer and day."""
    version_starts_df = periods_df.selectExpr(
        "customer_id", "since AS full_date", "struct(customer_key, state) AS version"
    )
    timeline_df = union_by_name(
        [version_starts_df, lookup_dates_df.withColumn("asked", lit(True))],
        fill_missing=True,
    )
    window = Window.partitionBy("customer_id").orderBy(
        "full_date", asc_nulls_first("asked")
    )
    latest_version = last("version", ignorenulls=True).over(window)
    return timeline_df.withColumn("version", latest_version).filter("asked")
