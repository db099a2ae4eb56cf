"""Test the per-date bronze ingestion and silver refinement jobs."""

import json
from datetime import date

import pytest

from tests.support import plain_lake
from tests.support.plain_star import get_ingestion_dates, filter_by_date
from tests.support.shop import request_log
from tests.support.tables import assert_same_rows, make_table_df, read_rows
from tillhouse.clock import REPLAY_START
from tillhouse.errors import BadRecords, IncompletePull, SnapshotNotFound
from tillhouse.plans import queries
from tillhouse.plans.ingest import ingest_date
from tillhouse.plans.refine import refine_date
from tillhouse.schemas import ENTITIES, SNAPSHOT_TABLES
from tillhouse.storage.lake import Lake

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def ingest_collections(lake, day, **collections):
    requests_df = make_table_df(
        lake.bronze.spark, "api_pages", request_log(day, **collections)
    )
    return ingest_date(requests_df, lake.bronze, day)


def read_bronze_payloads(lake, entity, day):
    return [
        json.loads(row.payload)
        for row in lake.bronze.read(entity, day).sort("seq").collect()
    ]


def test_ingest_is_atomic_per_date(spark, data_dir):
    requests = read_rows(data_dir, "api_pages")
    expected = []
    records = plain_lake.group_rows(
        plain_lake.extract_page_records(requests), "ingestion_date", "entity"
    )
    for day in get_ingestion_dates(requests):
        is_complete = plain_lake.can_ingest(requests, day)
        expected += [
            {
                "ingestion_date": day,
                "entity": entity,
                "status": "success" if is_complete else "failed",
            }
            | {"received_rows": len(records[day, entity])}
            | {"landed_rows": len(records[day, entity]) * is_complete}
            for entity in ENTITIES
        ]
    assert_same_rows(queries.job_ingest_bronze(spark, data_dir), expected)


def test_refine_is_atomic_per_date(spark, data_dir):
    bronze = plain_lake.parse_payloads(read_rows(data_dir, "bronze_records"))
    expected = []
    for day in get_ingestion_dates(bronze):
        records = [
            record
            for record in filter_by_date(bronze, day)
            if record["entity"] in ENTITIES
        ]
        all_valid = not any(map(plain_lake.problem, records))
        for name, table in SNAPSHOT_TABLES.items():
            entity_records = [
                record for record in records if record["entity"] == table.entity
            ]
            written_count = (
                len(plain_lake.silver(entity_records, name, REPLAY_START)) * all_valid
            )
            expected.append(
                {
                    "ingestion_date": day,
                    "table_name": name,
                    "input_records": len(entity_records),
                }
                | {
                    "status": "success" if all_valid else "failed",
                    "written_rows": written_count,
                }
                | {
                    "bad_records": sum(
                        bool(plain_lake.problem(record)) for record in entity_records
                    )
                }
                | {
                    "duplicates_dropped": len(plain_lake.copies(entity_records, name))
                    * all_valid
                    - written_count
                }
            )
    assert_same_rows(queries.job_refine_silver(spark, data_dir), expected)


def test_bronze_preserves_fields_duplicates_and_order(lake):
    # The password is a dummy test value.
    users = [
        {"id": n % 7, "password": "made-up", "new": {"é": [n, 4.0]}} for n in range(25)
    ]
    assert ingest_collections(lake, MONDAY, users=users) == {
        "products": 0,
        "users": 25,
        "carts": 0,
    }
    assert json.dumps(read_bronze_payloads(lake, "users", MONDAY)) == json.dumps(users)


def test_large_records_are_not_truncated(lake):
    # The JSON parser's default limit for one string is 20 million characters.
    products = [{"id": 1, "title": "x" * 20_100_000}]
    carts = [
        {
            "id": 1,
            "products": [
                {"id": product_id, "quantity": "4"} for product_id in range(100_000)
            ],
        }
    ]
    ingest_collections(lake, MONDAY, products=products, carts=carts)
    refine_date(lake.bronze, lake.silver, MONDAY, REPLAY_START)
    assert lake.silver.read("products", MONDAY).selectExpr("length(title)").first() == (
        20_100_000,
    )
    assert lake.silver.read("cart_items", MONDAY).selectExpr(
        "sum(quantity)"
    ).first() == (400_000,)


def test_rerun_with_empty_input_overwrites_only_its_partition(lake):
    for day in (MONDAY, TUESDAY):
        ingest_collections(lake, day, products=[{"id": day.day}])
        refine_date(lake.bronze, lake.silver, day, REPLAY_START)
    ingest_collections(lake, MONDAY)
    refine_date(lake.bronze, lake.silver, MONDAY, REPLAY_START)

    assert read_bronze_payloads(lake, "products", MONDAY) == []
    assert read_bronze_payloads(lake, "products", TUESDAY) == [{"id": 7}]
    assert [row.product_id for row in lake.silver.history("products").collect()] == [7]
    empty_partition_df = lake.silver.spark.read.parquet(
        lake.silver.folder / f"products/ingestion_date={MONDAY}"
    )
    assert empty_partition_df.columns == [
        *SNAPSHOT_TABLES["products"].columns,
        "ingested_at",
    ]


def test_failed_rerun_preserves_previous_snapshot(spark, lake):
    ingest_collections(lake, MONDAY, products=[{"id": 1}])
    refine_date(lake.bronze, lake.silver, MONDAY, REPLAY_START)

    incomplete_requests = request_log(MONDAY, products=[{"id": n} for n in range(5)])[
        1:
    ]
    with pytest.raises(IncompletePull, match="products"):
        ingest_date(
            make_table_df(spark, "api_pages", incomplete_requests), lake.bronze, MONDAY
        )
    assert read_bronze_payloads(lake, "products", MONDAY) == [{"id": 1}]

    ingest_collections(
        lake, MONDAY, products=[{"id": 2}], carts=[{"id": 1, "totalQuantity": 2.5}]
    )
    with pytest.raises(BadRecords, match="1 in carts"):
        refine_date(lake.bronze, lake.silver, MONDAY, REPLAY_START)
    assert [
        row.product_id for row in lake.silver.read("products", MONDAY).collect()
    ] == [1]


def test_failed_write_is_not_visible_and_preserves_previous_snapshot(spark, lake):
    ingest_collections(lake, MONDAY, products=[{"id": 1}])
    failing_df = spark.range(9).selectExpr(
        "array(id) seq", "IF(id < 8, '{}', raise_error('x')) payload"
    )
    for day in (MONDAY, TUESDAY):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            lake.bronze.write("products", day, failing_df)
    assert read_bronze_payloads(lake, "products", MONDAY) == [{"id": 1}]
    assert lake.bronze.dates() == [MONDAY]


def test_refine_raises_when_bronze_snapshot_is_missing(lake):
    with pytest.raises(SnapshotNotFound):
        refine_date(lake.bronze, lake.silver, MONDAY, REPLAY_START)
