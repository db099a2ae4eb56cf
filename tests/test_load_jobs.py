"""Test warehouse load jobs against a pure-Python reference implementation."""

import json
from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from tests.support import plain_star
from tests.support.plain_lake import group_rows
from tests.support.plain_star import (
    ReferenceStarSchema,
    cents,
    get_ingestion_dates,
    revenue,
)
from tests.support.tables import assert_same_rows, make_table_df, collect_rows, run_sql
from tillhouse.clock import REPLAY_START, schedule_loads
from tillhouse.errors import ConstraintViolation, UnfinishedLoad
from tillhouse.plain_sql import read_query_sql
from tillhouse.plans import publish, queries
from tillhouse.plans.load import WarehouseLoad, load_pending
from tillhouse.reports import queries as reports
from tillhouse.schemas import SNAPSHOT_TABLES
from tillhouse.star import dimensions
from tillhouse.storage.lake import TableSnapshotSource
from tillhouse.storage.warehouse import TABLES, Warehouse

DAY = date(2025, 1, 6)
LINE = {"cart_id": 5, "product_id": 8, "quantity": 1}
LINE |= {"price": 3.0, "total": 3.0, "discounted_total": 2.0}


def silver(spark, *lines, day=DAY):
    rows = {
        "products": [{"product_id": 8}],
        "users": [{"user_id": 3}],
        "carts": [{"cart_id": 5, "user_id": 3}],
        "cart_items": lines,
    }
    metadata = {"ingestion_date": day, "ingested_at": REPLAY_START}
    return TableSnapshotSource(
        {
            name: make_table_df(
                spark, f"silver_{name}", [r | metadata for r in rows[name]]
            )
            for name in rows
        }
    )


def simulate_reference_loads(data_dir, quarantine=False):
    reference = ReferenceStarSchema(data_dir)
    tables = plain_star.read_silver(data_dir)
    return reference, {
        day: reference.load(
            plain_star.get_snapshot(tables, day), day, load_time, quarantine
        )
        for day, load_time in schedule_loads(
            get_ingestion_dates(*tables.values())
        ).items()
    }


def control_totals(table_name, rows):
    column = SNAPSHOT_TABLES[table_name].control_amount
    amounts = [cents(row[column]) for row in rows if column and row[column] is not None]
    return {"row_count": len(rows), "amount_sum": sum(amounts) if amounts else None}


def test_dates_load_in_order_and_failed_loads_change_nothing(spark, data_dir):
    reference, loads = simulate_reference_loads(data_dir)
    counters = ["raw_rows", "products_added", "versions_closed", "versions_opened"]
    counters += ["facts_inserted", "facts_updated"]
    expected = [
        {"ingestion_date": day, "status": "failed" if counts is None else "success"}
        | {name: (counts or Counter())[name] for name in counters}
        | {"net_revenue": revenue(reference.facts_on(day))}
        for day, counts in loads.items()
    ]
    assert_same_rows(queries.job_load_warehouse(spark, data_dir), expected)


def test_all_dates_load_with_quarantine_enabled(spark, data_dir):
    reference, loads = simulate_reference_loads(data_dir, quarantine=True)
    expected = [
        {"ingestion_date": day, "net_revenue": revenue(reference.facts_on(day))}
        | {
            f"{name}_set_aside": counts[f"{name}_unfit"]
            for name in ("products", "users", "carts")
        }
        | {"lines_set_aside": counts["cart_items_unfit"] + counts["bad_measure"]}
        | {
            name: counts[name]
            for name in ("unmatched_lines", "facts_inserted", "facts_updated")
        }
        for day, counts in loads.items()
    ]
    assert_same_rows(queries.job_load_with_quarantine(spark, data_dir), expected)


def test_resumed_load_matches_uninterrupted_load(spark, data_dir):
    existing_keys = {
        row["customer_key"] for row in ReferenceStarSchema(data_dir).customers
    }
    reference, _ = simulate_reference_loads(data_dir)
    new_keys = {row["customer_key"] for row in reference.customers} - existing_keys
    expected = [
        {"order_date_key": key, "lines": len(facts), "net_revenue": revenue(facts)}
        | {"orders": len({fact["order_id"] for fact in facts})}
        | {"customer_versions": len({fact["customer_key"] for fact in facts})}
        | {"new_version_lines": sum(fact["customer_key"] in new_keys for fact in facts)}
        for (key,), facts in group_rows(reference.facts, "order_date_key").items()
    ]
    assert_same_rows(queries.job_resume_after_stop(spark, data_dir), expected)


def stop(day):
    raise queries.SimulatedCrash(day)


def test_interrupted_quarantine_load_resumes_in_quarantine_mode(spark, tmp_path):
    snapshots = silver(spark, LINE, LINE | {"product_id": None})
    load_times = {DAY: REPLAY_START}
    baseline, interrupted = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("whole", "stopped")
    )
    load_pending(baseline, snapshots, load_times, quarantine=True)
    with pytest.raises(queries.SimulatedCrash):
        load_pending(
            interrupted, snapshots, load_times, quarantine=True, before_facts=stop
        )
    with pytest.raises(ConstraintViolation):
        WarehouseLoad(interrupted, silver(spark, LINE, LINE), DAY, REPLAY_START).run()

    load_pending(Warehouse(spark, interrupted.root), snapshots, load_times)
    assert interrupted.read("fact_orders").count() == 1
    for name in TABLES:
        assert interrupted.read(name).collect() == baseline.read(name).collect()


def test_interrupted_load_completes_once_with_original_load_time(spark, tmp_path):
    snapshots = silver(spark, LINE)
    retry_times = {DAY: REPLAY_START + timedelta(days=1)}
    with pytest.raises(queries.SimulatedCrash):
        load_pending(
            Warehouse(spark, str(tmp_path)),
            snapshots,
            {DAY: REPLAY_START},
            before_facts=stop,
        )
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.read("dim_customer").count(),
        warehouse.read("fact_orders").count(),
    ) == (1, 0)

    next_day = DAY + timedelta(days=1)
    with pytest.raises(UnfinishedLoad):
        WarehouseLoad(
            warehouse, silver(spark, day=next_day), next_day, retry_times[DAY]
        ).run()

    counts = load_pending(warehouse, snapshots, retry_times)[DAY]
    assert (counts.versions_opened, counts.facts_inserted) == (0, 1)
    assert warehouse.read("fact_orders").first().loaded_at == REPLAY_START
    assert load_pending(warehouse, snapshots, retry_times) == {}


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        ([LINE, LINE], "repeats 1 keys"),
        ([LINE | {"product_id": None}], "product_id missing"),
        ([LINE | {"title": "x" * 256}], "title too_long"),
        ([LINE | {"quantity": None}], "lack a usable quantity"),
    ],
)
def test_constraint_violation_aborts_load_before_any_write(
    spark, tmp_path, lines, message
):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(ConstraintViolation, match=message):
        WarehouseLoad(warehouse, silver(spark, *lines), DAY, REPLAY_START).run()
    assert not list(tmp_path.rglob("*.parquet"))
    assert all(warehouse.read(name).isEmpty() for name in TABLES)


def test_failed_write_leaves_all_tables_uncommitted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with patch.object(
        dimensions, "merge_customers", side_effect=OSError
    ), pytest.raises(OSError):
        WarehouseLoad(warehouse, silver(spark, LINE), DAY, REPLAY_START).run()
    assert all(warehouse.read(name).isEmpty() for name in TABLES)


def test_quarantine_records_reasons_and_is_overwritten_on_rerun(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def load_and_read_quarantine(*lines):
        WarehouseLoad(
            warehouse, silver(spark, *lines), DAY, REPLAY_START, quarantine=True
        ).run()
        rows = warehouse.read("quarantine").collect()
        return {
            (row.table_name, row.reason, json.loads(row.record)["cart_id"])
            for row in rows
        }

    assert load_and_read_quarantine(
        LINE | {"price": None}, LINE | {"product_id": None}
    ) == {
        ("cart_items", "bad_measure", 5),
        ("cart_items", "product_id missing", 5),
    }
    assert load_and_read_quarantine(LINE) == set()
    assert warehouse.read("fact_orders").count() == 1


def test_published_reports_can_be_queried_by_name(spark, data_dir):
    summary = collect_rows(queries.job_publish_reports(spark, data_dir))
    assert len(summary) == 6
    for row in summary:
        expected = run_sql(read_query_sql(getattr(reports, row["report"])), data_dir)
        assert_same_rows(spark.sql(f"SELECT * FROM {row['report']}"), expected)
        amounts = [
            line.get("net_revenue", line.get("total_net_revenue")) for line in expected
        ]
        assert row["row_count"] == len(expected)
        assert row["net_revenue"] == (
            sum(amounts) if amounts and None not in amounts else None
        )


def test_republishing_overwrites_reports(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    publish.publish_reports(warehouse)
    WarehouseLoad(warehouse, silver(spark, LINE), DAY, REPLAY_START).run()
    publish.publish_reports(warehouse)

    assert [row.total_orders for row in spark.table("revenue_overview").collect()] == [
        1
    ]
    join_sql = "fact_orders JOIN dim_date ON order_date_key = date_key"
    assert tuple(
        spark.sql(f"SELECT full_date, net_amount FROM {join_sql}").first()
    ) == (DAY, 2)
