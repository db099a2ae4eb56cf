"""End-to-end tests that run CLI commands in sequence on the sample shop data."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.shop import SAMPLE_COLLECTIONS, request_log
from tests.support.tables import make_arrow_table
from tillhouse.cli import main
from tillhouse.schemas import API_PAGES
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture
def source(tmp_path):
    requests = request_log(date(2025, 1, 6), **SAMPLE_COLLECTIONS) + request_log(
        date(2025, 1, 7), **SAMPLE_COLLECTIONS
    )
    pq.write_table(make_arrow_table(API_PAGES, requests), tmp_path / "requests.parquet")
    return f"--request-log={tmp_path}/requests.parquet"


def command(root, *args):
    return main(["--root", str(root), *args])


def get_order_date_keys(spark, root):
    facts_df = Warehouse(spark, f"{root}/warehouse").read("fact_orders")
    return sorted(fact.order_date_key for fact in facts_df.collect())


def test_runs_stages_individually_and_rebuilds_new_root_from_bronze(
    spark, tmp_path, source
):
    for day in ("2025-01-06", "2025-01-07"):
        assert command(tmp_path, "refine", "--date", day) == 1
        assert command(tmp_path, "ingest", source, "--date", day) == 0
        assert command(tmp_path, "refine", "--date", day) == 0
    assert command(tmp_path, "load", "--date", "2025-01-06") == 0
    assert get_order_date_keys(spark, tmp_path) == [20250106]
    assert command(tmp_path, "resume") == 0
    assert command(tmp_path / "new", "rebuild", str(tmp_path)) == 0
    for root in (tmp_path, tmp_path / "new"):
        assert get_order_date_keys(spark, root) == [20250106, 20250107]


def test_rebuilds_from_json_array_lake(spark, tmp_path):
    for entity, records in SAMPLE_COLLECTIONS.items():
        partition_dir = tmp_path / "old" / entity / "ingestion_date=2025-01-06"
        partition_dir.mkdir(parents=True)
        (partition_dir / f"{entity}.json").write_text(json.dumps(records))
    assert command(tmp_path / "new", "rebuild", "--json-arrays", f"{tmp_path}/old") == 0
    assert get_order_date_keys(spark, tmp_path / "new") == [20250106]
