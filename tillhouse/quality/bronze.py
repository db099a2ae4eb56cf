"""Data quality checks on bronze records, before they are refined."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
    sort_array,
    when,
)

from tillhouse.functions import json_values
from tillhouse.operators.documents import with_parsed_json
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.snapshots import compare_with_previous
from tillhouse.refine.records import parse_records
from tillhouse.schemas import CART_ITEMS, SNAPSHOT_TABLES
from tillhouse.session import checkpoint

# Top-level user fields with credentials, payment data or device identifiers.
SENSITIVE_FIELDS = (
    "password",
    "ssn",
    "ein",
    "bank",
    "crypto",
    "ip",
    "macAddress",
    "userAgent",
)


def bad_records(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return each entity's records that cannot be refined, with the rejection reason."""
    return union_by_name(
        parse_records(records, entity)
        .filter("problem IS NOT NULL")
        .selectExpr(
            f"'{entity}' AS entity", "ingestion_date", "seq", "problem AS reason"
        )
        for entity, records in bronze.items()
    )


def repeated_keys(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return each snapshot's duplicate keys, with the ``seq`` that deduplication keeps."""

    def extract_keys(entity: str, records: DataFrame) -> DataFrame:
        keys_expr = (
            f"array(struct('{entity}' AS table_name, bigint(NULL) AS line_product_id))"
        )
        if entity == CART_ITEMS.entity:
            line_key = (
                f"struct('{CART_ITEMS.name}' AS table_name, id AS line_product_id)"
            )
            keys_expr += (
                f" || coalesce(transform(lines.product_id, id -> {line_key}), array())"
            )
        valid_records = parse_records(records, entity).filter("problem IS NULL")
        record_id = f"{SNAPSHOT_TABLES[entity].key[0]} AS record_id"
        return valid_records.selectExpr(
            "ingestion_date", "seq", record_id, f"inline({keys_expr})"
        )

    return (
        union_by_name(
            extract_keys(entity, records) for entity, records in bronze.items()
        )
        .groupBy("table_name", "ingestion_date", "record_id", "line_product_id")
        .agg(
            count("*").alias("copies"),
            (count("*") - 1).alias("dropped_rows"),
            F.max("seq").alias("kept_seq"),
        )
        .filter("copies > 1")
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Profile top-level field counts and JSON types, and flag changes from the previous snapshot."""
    documents = with_parsed_json(records, "payload", "map<string, variant>")
    # explode_outer preserves a snapshot containing only empty objects, as one row with a null field.
    fields = documents.filter("document IS NOT NULL").select(
        "entity", "ingestion_date", explode_outer("document").alias("field", "value")
    )
    group_cols = ["entity", "ingestion_date", "field"]
    field_stats = (
        fields.groupBy(*group_cols, json_values.json_type(col("value")).alias("kind"))
        .count()
        .groupBy(*group_cols)
        .agg(
            expr("sum(count) AS records"),
            expr("sum(IF(kind IS NULL, count, 0)) AS null_values"),
            array_join(sort_array(collect_list("kind")), ",").alias("kinds"),
        )
    )
    metric_cols = ["records", "null_values", "kinds"]
    change_type = (
        when(isnull("previous_date"), "first")
        .when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(expr("before.kinds != after.kinds"), "retyped")
        .otherwise("same")
    )
    return (
        compare_with_previous(
            checkpoint(field_stats), ["field"], metric_cols, series=["entity"]
        )
        .filter("field IS NOT NULL")
        .select(*group_cols, "after.*", change_type.alias("change"))
        .fillna({"records": 0, "null_values": 0, "kinds": ""})
    )


def count_sensitive_fields(users: DataFrame) -> DataFrame:
    """Count the records and users with each sensitive field per date, without exposing values."""
    fields_ddl = ", ".join(f"{name}: variant" for name in ("id", *SENSITIVE_FIELDS))
    documents = with_parsed_json(users, "payload", f"struct<{fields_ddl}>").filter(
        "document IS NOT NULL"
    )
    user_id = json_values.as_integer(col("document.id")).alias("user_id")
    presence_counts = (
        count_if(json_values.is_present(col(f"document.{name}"))).alias(name)
        for name in SENSITIVE_FIELDS
    )
    return (
        documents.groupBy("ingestion_date", user_id)
        .agg(*presence_counts)
        .unpivot(["ingestion_date", "user_id"], list(SENSITIVE_FIELDS), "field", "held")
        .groupBy("ingestion_date", "field")
        .agg(
            F.sum("held").alias("records"),
            expr("count_if(held > 0 AND user_id IS NOT NULL) AS users"),
        )
    )
