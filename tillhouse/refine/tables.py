"""Build silver tables, keeping the last record in source order for each key and snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.ranking import keep_last
from tillhouse.schemas import CART_ITEMS, SnapshotTable


def extract_table_rows(parsed_df: DataFrame, table: SnapshotTable) -> DataFrame:
    """Extract the table's rows from all valid records, before deduplication.

    Line items come from every duplicate of a cart, so items found only in an older one are kept.
    """
    valid_df = parsed_df.filter("problem IS NULL")
    if table is not CART_ITEMS:
        return valid_df.selectExpr("ingestion_date", "seq", *table.columns)
    items_df = valid_df.select(
        "ingestion_date", "seq", "cart_id", posexplode("lines").alias("place", "line")
    )
    return items_df.select("ingestion_date", "seq", "place", "cart_id", "line.*")


def deduplicate_rows(df: DataFrame, table: SnapshotTable) -> DataFrame:
    """Keep the entire last row per key and snapshot. Duplicate products in a cart are not summed."""
    order_cols = ["seq", "place"] if table is CART_ITEMS else ["seq"]
    return keep_last(df, [*table.key, "ingestion_date"], order_cols)


def build_silver_table(
    parsed_df: DataFrame, table: SnapshotTable, ingested_at: datetime
) -> DataFrame:
    """Build a silver table from its entity's parsed records, for any number of ingestion dates."""
    deduplicated_df = deduplicate_rows(extract_table_rows(parsed_df, table), table)
    return deduplicated_df.selectExpr("ingestion_date", *table.columns).withColumn(
        "ingested_at", timestamp_literal(ingested_at)
    )
