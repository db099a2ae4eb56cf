"""Test that schema-qualified SQL queries return exactly the warehouse's current rows."""

from datetime import date

import pytest
from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.audit.log import RunLog
from tillhouse.clock import REPLAY_START
from tillhouse.plans.load import WarehouseLoad
from tillhouse.plans.publish import publish_order_lines
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.catalog import register_schemas
from tillhouse.storage.lake import TableSnapshotSource
from tillhouse.storage.warehouse import Warehouse

DAY = date(2024, 12, 29)


def test_empty_warehouse_is_queryable_and_audit_view_reflects_new_runs(spark, tmp_path):
    log = RunLog(spark, f"{tmp_path}/audit")
    register_schemas(Warehouse(spark, f"{tmp_path}/it's new"), log)
    assert spark.sql("SELECT sum(net_amount) FROM analytics.fact_orders").first() == (
        None,
    )
    assert spark.table("audit.pipeline_runs").isEmpty()

    with pytest.raises(OSError), log.start("job", "feed", DAY, REPLAY_START) as run:
        run.count(extracted_rows=3)
        raise OSError("gone")
    log.start("job", "feed", DAY, REPLAY_START)
    column_mapping = {"run_id": "pipeline_run_id", "job_name": "pipeline_name"}
    expected = collect_rows(log.runs().withColumnsRenamed(column_mapping))
    assert {row["status"] for row in expected} == {"failed", "running"}
    assert_same_rows(spark.table("audit.pipeline_runs"), expected)


def test_refreshing_order_lines_overwrites_only_the_requested_partition(
    spark, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    warehouse = dataset.working_copy()
    silver = TableSnapshotSource(dataset.silver())
    files_before = set(publish_order_lines(warehouse).inputFiles())
    WarehouseLoad(warehouse, silver, DAY, REPLAY_START, quarantine=True).run()

    refreshed_df = publish_order_lines(warehouse, [DAY])
    changed_files = files_before ^ set(refreshed_df.inputFiles())
    assert changed_files and all(f"full_date={DAY}" in file for file in changed_files)
    date_filter = f"full_date = '{DAY}'"
    assert_same_rows(
        refreshed_df.filter(date_filter),
        collect_rows(publish_order_lines(warehouse).filter(date_filter)),
    )
