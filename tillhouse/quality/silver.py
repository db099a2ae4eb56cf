"""Data quality checks that identify silver rows that would fail a warehouse load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    when,
)

from tillhouse.functions import money
from tillhouse.functions.compare import any_of
from tillhouse.operators.frames import union_by_name
from tillhouse.schemas import MONEY_TOTAL, SNAPSHOT_TABLES, Field
from tillhouse.star import raw

REQUIRED_MEASURES = ("quantity", "price", "total", "discounted_total")

_CART_KEY = ["ingestion_date", "cart_id"]
_PROFILE_VALUE_TYPES = {
    "text": "string",
    "whole": "bigint",
    "fraction": "double",
    "moment": "timestamp_ntz",
}


def find_limit_violations(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per value that is too long or too large for its warehouse column."""

    def check_table(name: str, df: DataFrame) -> DataFrame:
        table = SNAPSHOT_TABLES[name]
        checks = raw.limit_problems(table)
        invalid_df = df.filter(coalesce(*checks.values()).isNotNull()).select(
            lit(name).alias("table_name"),
            "ingestion_date",
            *raw.record_key(table),
            *(check.alias(column) for column, check in checks.items()),
        )
        id_cols = ["table_name", "ingestion_date", "record_id", "line_product_id"]
        return invalid_df.unpivot(id_cols, list(checks), "column_name", "problem")

    results_df = union_by_name(
        check_table(name, df) for name, df in silver_tables.items()
    )
    return results_df.filter("problem IS NOT NULL")


def find_missing_values(
    silver_tables: Mapping[str, DataFrame],
    customers_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Return one row per null that would fail a load.

    Product IDs are checked on every line item. Measures are checked only on those that will become
    facts, meaning their customer and product are already in the dimensions or appear in a silver
    snapshot on or before the line item's date.
    """
    items_df = silver_tables["cart_items"]
    candidates_df = items_df.filter(
        any_of(isnull(name) for name in REQUIRED_MEASURES)
    ).join(silver_tables["carts"].select(*_CART_KEY, "user_id"), _CART_KEY)
    current_ids_df = customers_df.filter("is_current").select("customer_id")
    candidates_df = _known(
        candidates_df, "user_id", silver_tables["users"], current_ids_df
    )
    candidates_df = _known(
        candidates_df,
        "product_id",
        silver_tables["products"],
        products_df.select("product_id"),
    )

    key_cols = [*_CART_KEY, "product_id"]
    null_cols = array_compact(
        array(*(when(isnull(name), name) for name in REQUIRED_MEASURES))
    )
    return candidates_df.select(
        *key_cols, explode(null_cols).alias("column_name")
    ).unionByName(
        items_df.filter("product_id IS NULL").selectExpr(
            *key_cols, "'product_id' AS column_name"
        )
    )


def profile_columns(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per column and snapshot.

    Columns are unpivoted into (column index, value) pairs so each table is scanned only once.
    """
    columns = [
        (name, field)
        for name in silver_tables
        for field in SNAPSHOT_TABLES[name].fields
    ]

    def unpivot_table(table_name: str) -> DataFrame:
        value_exprs = [
            _profile_value_sql(i, field)
            for i, (name, field) in enumerate(columns)
            if name == table_name
        ]
        stack_sql = f"stack({len(value_exprs)}, {', '.join(value_exprs)}) AS (number, {', '.join(_PROFILE_VALUE_TYPES)})"
        return silver_tables[table_name].selectExpr("ingestion_date", stack_sql)

    is_null = " AND ".join(f"{value_col} IS NULL" for value_col in _PROFILE_VALUE_TYPES)
    metrics = {
        "row_count": "sum(count)",
        "null_count": f"sum(IF({is_null}, count, 0))",
        "distinct_count": f"count_if(NOT ({is_null}))",
        "max_length": "max(length(text))",
    }
    value_counts_df = (
        union_by_name(map(unpivot_table, silver_tables))
        .groupBy("ingestion_date", "number", *_PROFILE_VALUE_TYPES)
        .count()
    )
    return (
        value_counts_df.groupBy("ingestion_date", "number")
        .agg(*(F.expr(expr).alias(name) for name, expr in metrics.items()))
        .select(
            get(lit([name for name, _ in columns]), "number").alias("table_name"),
            "ingestion_date",
            get(lit([field.name for _, field in columns]), "number").alias(
                "column_name"
            ),
            *metrics,
        )
    )


def find_cart_total_mismatches(carts_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Find carts whose header totals differ from their line items. These do not block a load."""
    gross = money.to_money("total")
    net = money.to_money("discounted_total")
    item_totals_df = items_df.groupBy(*_CART_KEY).agg(
        F.sum(gross).alias("line_gross"),
        F.sum(net).alias("line_net"),
        F.sum(col("quantity").try_cast("int")).alias("line_units"),
        count("*").alias("line_count"),
    )
    diffs = {
        "total_gap": (gross - money.amount_or_zero("line_gross")).cast(MONEY_TOTAL),
        "net_gap": (net - money.amount_or_zero("line_net")).cast(MONEY_TOTAL),
        "quantity_gap": F.expr(
            "try_cast(total_quantity AS int) - coalesce(line_units, 0)"
        ),
        "line_gap": F.expr("try_cast(total_products AS int) - coalesce(line_count, 0)"),
    }
    comparison_df = (
        carts_df.join(item_totals_df, _CART_KEY, "left")
        .withColumns(diffs)
        .select(*_CART_KEY, *diffs)
    )
    return comparison_df.filter(any_of(col(name) != 0 for name in diffs))


def _profile_value_sql(column_index: int, field: Field) -> str:
    """Build SQL for a column's index and one value per profile type, null for non-matching types."""
    field_type = "timestamp_ntz" if field.silver_type == "date" else field.silver_type
    casts = (
        f"CAST({field.name if dtype == field_type else 'NULL'} AS {dtype})"
        for dtype in _PROFILE_VALUE_TYPES.values()
    )
    return f"{column_index}, {', '.join(casts)}"


def _known(
    items_df: DataFrame, id_col: str, snapshots_df: DataFrame, loaded_ids_df: DataFrame
) -> DataFrame:
    known_ids_df = union_by_name(
        [
            snapshots_df.selectExpr(
                f"string({id_col}) AS known_id", "ingestion_date AS known_since"
            ),
            loaded_ids_df.toDF("known_id").withColumn(
                "known_since", lit(None).cast("date")
            ),
        ]
    )
    date_condition = "(known_since IS NULL OR known_since <= ingestion_date)"
    return items_df.join(
        known_ids_df,
        F.expr(f"string({id_col}) = known_id AND {date_condition}"),
        "left_semi",
    )
