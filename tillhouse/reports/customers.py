"""Customer-level reports spanning all SCD Type 2 versions of each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lag,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from tillhouse.functions import money, people
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import max_subquery, join_summary
from tillhouse.operators.sequences import with_running_totals, with_bounded_window
from tillhouse.reports.joins import aggregate_by_customer_version, totals, with_calendar
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.session import checkpoint

MAX_RFM_SCORE = 5


def aggregate_purchases(
    facts_df: DataFrame, customers_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Aggregate facts by order and date, including the buyer's ``customer_id``."""
    versions_df = customers_df.select("customer_key", "customer_id")
    return aggregate_by_customer_version(
        with_calendar(facts_df, calendar_df), versions_df, "order_id", "full_date"
    )


def lifetime_totals(purchases_df: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_purchases`` to one row per customer."""
    return purchases_df.groupBy("customer_id").agg(
        count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        *totals("net_revenue"),
        F.min("full_date").alias("first_order_date"),
        F.max("full_date").alias("last_order_date"),
    )


def rfm_metrics(
    facts_df: DataFrame, customers_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return ``recency_days``, ``orders`` and ``net_revenue`` per buyer, checkpointed for reuse."""
    buyers_df = lifetime_totals(
        aggregate_purchases(facts_df, customers_df, calendar_df)
    )
    buyers_df = checkpoint(buyers_df.drop("units", "first_order_date"))
    recency_days = datediff(
        max_subquery(buyers_df, "last_order_date"), "last_order_date"
    )
    return buyers_df.select(
        "customer_id", recency_days.alias("recency_days"), "orders", "net_revenue"
    )


def lifetime_value(
    facts_df: DataFrame, customers_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return current attributes and lifetime totals for all customers, including non-buyers."""
    current_key = when(col("is_current"), col("customer_key"))
    attributes = struct("customer_name", "state", "customer_segment")
    profiles_df = customers_df.groupBy("customer_id").agg(
        count("*").alias("versions"), max_by(attributes, current_key).alias("current")
    )
    totals_df = lifetime_totals(
        aggregate_purchases(facts_df, customers_df, calendar_df)
    )
    return profiles_df.join(totals_df, "customer_id", "left").select(
        "customer_id",
        "versions",
        "current.*",
        coalesce("orders", lit(0)).alias("orders"),
        coalesce("units", lit(0)).alias("units"),
        money.amount_or_zero("net_revenue").alias("net_revenue"),
        "first_order_date",
        "last_order_date",
    )


def rfm_scores(buyers_df: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the share of buyers ranked strictly lower; ties score equally.

    Only the score thresholds are computed from the sorted distribution. Buyers are then compared
    against those few thresholds, which avoids sorting or joining the buyer rows.
    """
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "monetary_score": col("net_revenue"),
    }
    metrics_df = buyers_df.select(
        *(metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items())
    )
    counts_df = (
        metrics_df.unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    cumulative_df = with_running_totals(
        counts_df, ["name"], ["merit"], {"seen": col("count")}
    )
    score = expr(f"1 + {MAX_RFM_SCORE} * (seen - count) DIV seen_overall").alias(
        "score"
    )
    thresholds = sorted(
        cumulative_df.groupBy("name", score)
        .agg(F.min("merit").alias("start"))
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        result = lit(1)
        for row in thresholds:
            if row.name == name:
                result = when(metrics[name] >= lit(row.start), row.score).otherwise(
                    result
                )
        return result

    return buyers_df.withColumns({name: build_score_expr(name) for name in metrics})


def cohort_retention(
    facts_df: DataFrame, customers_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by first purchase week."""
    week = trunc("full_date", "week").alias("week")
    weekly_df = (
        aggregate_by_customer_version(
            with_calendar(facts_df, calendar_df), customers_df, week
        )
        .groupBy("customer_id", "week")
        .agg(money.total("net_amount").alias("net_amount"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_activity_df = weekly_df.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_customers"), *totals("net_revenue")
    )
    # Every member is active in week 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_activity_df.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        money.ratio("active_customers", cohort_size).alias("retention"),
        "net_revenue",
    )


def moves(customers_df: DataFrame) -> DataFrame:
    """Count customer moves between states by comparing consecutive versions."""
    versions_df = customers_df.select(
        "customer_id", "valid_from", "customer_key", "country", "state"
    )
    location = struct("country", "state")
    transitions_df = with_bounded_window(
        versions_df.fillna("", ["country", "state"]),
        ["customer_id"],
        ["valid_from", "customer_key"],
        "origin",
        lag(location).over,
    )
    return (
        transitions_df.filter(col("origin") != location)
        .groupBy(
            col("origin.country").alias("from_country"),
            col("origin.state").alias("from_state"),
            col("country").alias("to_country"),
            col("state").alias("to_state"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            F.max("valid_from").alias("last_move_at"),
        )
    )


def identity_clusters(users_df: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively connected by shared emails or phone numbers.

    Each account is linked only to the minimum user ID with the same contact, so the edge count is
    linear rather than quadratic in the accounts sharing it. Emails contain an "@" and phone
    numbers do not, so the two contact types cannot collide.
    """
    normalized_contacts = array(
        people.normalize_email("email"), people.normalize_phone("phone")
    )
    contacts_df = checkpoint(
        users_df.select(
            "user_id", explode(normalized_contacts).alias("contact")
        ).distinct()
    )
    valid_contacts_df = contacts_df.filter("contact IS NOT NULL")
    shared_contacts_df = (
        valid_contacts_df.groupBy("contact")
        .agg(F.min("user_id").alias("least"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    components_df = connected_components(
        join_summary(valid_contacts_df, shared_contacts_df, ["contact"]),
        "user_id",
        "least",
    )

    cluster_sizes_df = components_df.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    members_df = (
        contacts_df.select("user_id")
        .distinct()
        .join(components_df, col("user_id") == col("node"), "left")
        .select("user_id", coalesce("root", "user_id").alias("cluster_id"))
    )
    return join_summary(members_df, cluster_sizes_df, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )
