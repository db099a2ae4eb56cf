"""Test data quality checks that plain SQL cannot express against a pure-Python reference."""

import json
import math
from decimal import Decimal

from tests.support import awkward, plain_lake, plain_star
from tests.support.plain_lake import group_rows
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_dataset,
)
from tillhouse.clock import REPLAY_START
from tillhouse.plain_sql import read_query_sql
from tillhouse.quality import queries
from tillhouse.quality.links import FOREIGN_KEYS, ForeignKeyCheck
from tillhouse.schemas import ENTITIES, SNAPSHOT_TABLES, STAR_SCHEMAS
from tillhouse.sources.dataset import Dataset

JSON_TYPE_NAMES = {
    list: "array",
    bool: "boolean",
    int: "number",
    Decimal: "number",
    dict: "object",
}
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


def bronze(data_dir):
    return plain_lake.parse_payloads(read_rows(data_dir, "bronze_records"))


def read_json_objects(data_dir):
    """Return JSON object payloads grouped and sorted by entity and ingestion date."""
    records = [
        record for record in bronze(data_dir) if isinstance(record["payload"], dict)
    ]
    snapshots = sorted(group_rows(records, "entity", "ingestion_date").items())
    return {key: [record["payload"] for record in group] for key, group in snapshots}


def get_record_identifiers(table_name, row):
    return {
        "table_name": table_name,
        "ingestion_date": row["ingestion_date"],
        "record_id": row[SNAPSHOT_TABLES[table_name].key[0]],
        "line_product_id": row["product_id"] if table_name == "cart_items" else None,
    }


def test_bad_records(spark, data_dir):
    expected = [
        {name: record[name] for name in ("entity", "ingestion_date", "seq")}
        | {"reason": reason}
        for record in bronze(data_dir)
        if record["entity"] in ENTITIES and (reason := plain_lake.problem(record))
    ]
    assert_same_rows(queries.bronze_bad_records(spark, data_dir), expected)


def test_duplicate_keys(spark, data_dir):
    records = bronze(data_dir)
    expected = [
        get_record_identifiers(name, rows[0])
        | {
            "copies": len(rows),
            "dropped_rows": len(rows) - 1,
            "kept_seq": rows[-1]["seq"],
        }
        for name, table in SNAPSHOT_TABLES.items()
        for rows in group_rows(
            plain_lake.copies(records, name), "ingestion_date", *table.key
        ).values()
        if len(rows) > 1
    ]
    assert_same_rows(queries.check_unique_keys(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    expected, latest_schemas = [], {}
    for (entity, day), documents in read_json_objects(data_dir).items():
        previous_schema = latest_schemas.get(entity)
        current_schema = {}
        for field in {field for document in documents for field in document} | set(
            previous_schema or ()
        ):
            values = [document[field] for document in documents if field in document]
            json_types = {
                JSON_TYPE_NAMES.get(type(value), "string")
                for value in values
                if value is not None
            }
            if values:
                current_schema[field] = json_types
            if previous_schema is None or field not in previous_schema:
                change = "first" if previous_schema is None else "added"
            elif not values:
                change = "removed"
            else:
                change = "same" if json_types == previous_schema[field] else "retyped"
            expected.append(
                {
                    "entity": entity,
                    "ingestion_date": day,
                    "field": field,
                    "change": change,
                }
                | {"records": len(values), "null_values": values.count(None)}
                | {"kinds": ",".join(sorted(json_types))}
            )
        latest_schemas[entity] = current_schema
    assert_same_rows(queries.bronze_schema_drift(spark, data_dir), expected)


def test_sensitive_fields(spark, data_dir):
    expected = []
    for (entity, day), documents in read_json_objects(data_dir).items():
        for field in SENSITIVE_FIELDS if entity == "users" else ():
            matches = [
                document for document in documents if document.get(field) is not None
            ]
            user_ids = {
                plain_lake.get_integer_field(document, "id") for document in matches
            } - {None}
            expected.append(
                {"ingestion_date": day, "field": field}
                | {"records": len(matches), "users": len(user_ids)}
            )
    assert_same_rows(queries.bronze_sensitive_fields(spark, data_dir), expected)


def test_column_limits(spark, data_dir):
    expected = [
        get_record_identifiers(name, row)
        | {"column_name": column, "problem": violation}
        for name, rows in plain_star.read_silver(data_dir).items()
        for row in rows
        for column, violation in plain_star.find_constraint_violations(
            name, row
        ).items()
    ]
    assert_same_rows(queries.check_column_limits(spark, data_dir), expected)


def test_column_profile(spark, data_dir):
    expected = []
    for name, table in plain_star.read_silver(data_dir).items():
        for (day,), rows in group_rows(table, "ingestion_date").items():
            for column in SNAPSHOT_TABLES[name].columns:
                values = [row[column] for row in rows if row[column] is not None]
                distinct = {math.nan if value != value else value for value in values}
                lengths = [len(value) for value in values if isinstance(value, str)]
                expected.append(
                    {"table_name": name, "ingestion_date": day, "column_name": column}
                    | {"row_count": len(rows), "null_count": len(rows) - len(values)}
                    | {
                        "distinct_count": len(distinct),
                        "max_length": max(lengths, default=None),
                    }
                )
    assert_same_rows(queries.silver_column_profile(spark, data_dir), expected)


def test_counts_injected_star_schema_violations(spark, tmp_path):
    tables = awkward.tables()
    for name, text_column in (
        ("dim_customer", "email"),
        ("fact_orders", "order_status"),
    ):
        first, second, third = tables[name][:3]
        key = STAR_SCHEMAS[name].surrogate
        tables[name] += [
            first | {key: None},
            second | {key: third[key], text_column: "é" * 256},
        ]
    data_dir = write_dataset(tmp_path, **tables)

    result_df = queries.check_star_constraints(spark, data_dir)
    assert_same_rows(
        result_df, run_sql(read_query_sql(queries.check_star_constraints), data_dir)
    )
    assert {row.table_name: row[2:] for row in result_df.collect()} == {
        "dim_customer": (2, 4, 1, 1),
        "dim_product": (0, 0, 0, 0),
        "dim_date": (0, 0, 0, 0),
        "fact_orders": (2, 4, 1, 1),
    }


def test_staged_keys_are_duplicates_only_if_non_null_and_exactly_equal(spark, tmp_path):
    ids = [(1, "7"), (1, "7"), (2, "7"), (3, "07"), (4, "7 "), (5, None), (6, None)]
    ids += [(7, "x" * 100), (8, "x" * 100 + " ")]
    products = [
        {"product_key": key, "product_id": product_id, "created_at": REPLAY_START}
        for key, product_id in ids
    ]
    data_dir = write_dataset(
        tmp_path, staged_dim_product=products, dim_product=products
    )
    assert sorted(
        row[1:] for row in queries.check_staged_star(spark, data_dir).collect()
    ) == [
        (1, "shared_natural_key", "product_id", 2),
        (1, "shared_primary_key", "product_key", 2),
        (2, "shared_natural_key", "product_id", 1),
        (5, "missing_value", "product_id", 1),
        (6, "missing_value", "product_id", 1),
        (8, "overlong_text", "product_id", 1),
    ]
    counts_df = queries.check_star_constraints(spark, data_dir).filter(
        "table_name = 'dim_product'"
    )
    assert counts_df.first()[1:] == (9, 2, 3, 2, 1)


def test_orphan_rows_match_summary_counts(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    check = ForeignKeyCheck(
        dataset.silver() | {name: dataset.table(name) for name in STAR_SCHEMAS}
    )
    orphans = group_rows(collect_rows(check.orphans()), "relation")
    orphan_counts = {row.relation: row.orphan_rows for row in check.summary().collect()}
    for key in FOREIGN_KEYS:
        assert len(orphans[key.name,]) == orphan_counts[key.name] > 0
        for orphan in orphans[key.name,]:
            assert json.loads(orphan["record"])[key.column] == orphan["value"]
