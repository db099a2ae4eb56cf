"""Test star schema merges against a pure-Python reference, and check invariants across reruns."""

import random
from datetime import date, datetime, timedelta

import pytest
from tests.support.plain_lake import group_rows
from tests.support.plain_star import (
    ReferenceStarSchema,
    get_ingestion_dates,
    filter_by_date,
)
from tests.support.tables import (
    assert_same_rows,
    make_table_df,
    read_rows,
    collect_rows,
)
from tillhouse.clock import REPLAY_START, schedule_loads
from tillhouse.star import dimensions, queries
from tillhouse.storage.warehouse import Warehouse

DAYS = [date(2025, 1, 1) + timedelta(days=n) for n in range(5)]
LOAD_TIMES = schedule_loads(DAYS)


def assert_merged(result_df, existing_rows, expected, key, timestamp_column):
    """Assert rows match, existing keys are preserved, and new keys are unique and increase per load."""
    rows = collect_rows(result_df)
    existing_keys = {row[key] for row in existing_rows}
    assert len({row[key] for row in rows}) == len(rows)

    def mask_new_keys(table):
        return [
            row if row[key] in existing_keys else row | {key: None} for row in table
        ]

    assert_same_rows(mask_new_keys(rows), mask_new_keys(expected))
    max_key = max(existing_keys, default=0)
    for _, batch in sorted(
        group_rows(
            [r for r in rows if r[key] not in existing_keys], timestamp_column
        ).items()
    ):
        assert min(row[key] for row in batch) > max_key
        max_key = max(row[key] for row in batch)


def make_users_df(spark, day, *rows):
    return make_table_df(
        spark, "silver_users", [row | {"ingestion_date": day} for row in rows]
    )


def test_products_are_upserted_in_date_order(spark, data_dir):
    reference = ReferenceStarSchema(data_dir)
    products = read_rows(data_dir, "silver_products")
    for day, load_time in schedule_loads(get_ingestion_dates(products)).items():
        reference.merge_products(filter_by_date(products, day), load_time)
    result_df = queries.dim_product_upsert(spark, data_dir)
    existing_rows = read_rows(data_dir, "dim_product")
    assert_merged(
        result_df, existing_rows, reference.products, "product_key", "created_at"
    )


def test_customers_are_versioned_in_date_order(spark, data_dir):
    reference = ReferenceStarSchema(data_dir)
    snapshots = read_rows(data_dir, "silver_users")
    for day, load_time in schedule_loads(get_ingestion_dates(snapshots)).items():
        reference.merge_customers(filter_by_date(snapshots, day), load_time)
    result_df = queries.dim_customer_scd2(spark, data_dir)
    existing_rows = read_rows(data_dir, "dim_customer")
    assert_merged(
        result_df, existing_rows, reference.customers, "customer_key", "created_at"
    )


def test_single_pass_scd2_merge_matches_sequential_merges(spark, tmp_path):
    rng = random.Random(3)
    reference = ReferenceStarSchema()
    cities = [None, "", "a", "b"]
    null_fields = dict.fromkeys(
        ["customer_name", "email", "state", "country", "valid_to"]
    )
    for key, user_id in enumerate(rng.choices(range(300), k=450), start=1):
        valid_from = datetime(2024, 1, 1) + timedelta(hours=key)
        reference.customers.append(
            null_fields
            | {
                "customer_key": key,
                "customer_id": str(user_id),
                "city": rng.choice(cities),
            }
            | {"customer_segment": "Unknown", "is_current": rng.random() < 0.8}
            | {"valid_from": valid_from, "created_at": valid_from}
        )
    existing_rows = [dict(row) for row in reference.customers]
    snapshots = [
        dict.fromkeys(["first_name", "last_name", "age", "email", "state", "country"])
        | {"ingestion_date": day, "user_id": user_id, "city": rng.choice(cities)}
        for day in DAYS
        for user_id in rng.sample(range(300), 120)
    ]
    dimension = Warehouse(spark, str(tmp_path)).table("dim_customer")
    dimension.replace(make_table_df(spark, "dim_customer", existing_rows))

    counts = dimensions.merge_customers(
        dimension, make_table_df(spark, "silver_users", snapshots), LOAD_TIMES
    )

    daily_counts = [
        reference.merge_customers(filter_by_date(snapshots, day), LOAD_TIMES[day])
        for day in DAYS
    ]
    counters = ("versions_closed", "versions_opened")
    assert counts == tuple(
        sum(day_counts[name] for day_counts in daily_counts) for name in counters
    )
    assert_merged(
        dimension.read(),
        existing_rows,
        reference.customers,
        "customer_key",
        "created_at",
    )


def test_only_tracked_column_changes_create_new_versions(spark, tmp_path):
    dimension = Warehouse(spark, str(tmp_path)).table("dim_customer")
    snapshots = [
        {"age": 24},
        {"age": 24, "email": "", "address": "2 Quay", "postal_code": "9"},
        {"age": 25},
        {"age": 26},
    ]
    counts = [
        dimensions.merge_customers(
            dimension,
            make_users_df(spark, day, user | {"user_id": 1}),
            {day: load_time},
        )
        for user, (day, load_time) in zip(snapshots, LOAD_TIMES.items())
    ]
    assert counts == [(0, 1), (0, 0), (1, 1), (0, 0)]
    first, second = collect_rows(dimension.read().orderBy("valid_from"))
    assert first["valid_to"] == second["valid_from"] == LOAD_TIMES[DAYS[2]]


def test_second_change_with_same_load_time_fails_without_writing(spark, tmp_path):
    dimension = Warehouse(spark, str(tmp_path)).table("dim_customer")
    day = DAYS[0]
    load_times = {day: REPLAY_START}
    dimensions.merge_customers(
        dimension, make_users_df(spark, day, {"user_id": 1, "city": "a"}), load_times
    )
    with pytest.raises(Exception, match="cannot be closed"):
        dimensions.merge_customers(
            dimension, make_users_df(spark, day, {"user_id": 1}), load_times
        )
    assert [row.city for row in dimension.read().collect()] == ["a"]
