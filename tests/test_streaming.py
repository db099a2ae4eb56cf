"""Streaming results must match batch results regardless of arrival order, batching and restarts."""

import json
import math
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain_lake
from tests.support.plain_lake import group_rows
from tests.support.shop import request_log
from tests.support.tables import assert_same_rows, make_table_df, read_rows, run_sql
from tillhouse.errors import IncompletePull, SnapshotNotFound
from tillhouse.plain_sql import read_query_sql
from tillhouse.schemas import TableSchema
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.lake import Lake
from tillhouse.storage.tables import StoredTable
from tillhouse.streaming import queries
from tillhouse.streaming.batches import LAST_BATCH, TieredBatchStore
from tillhouse.streaming.lake import CartLineRefinementJob, PageLandingJob
from tillhouse.streaming.monitors import RevenueTrendJob, RunMonitorJob
from tillhouse.streaming.replay import replay

DAY = date(2025, 1, 6)


@pytest.fixture
def rough_replay(monkeypatch, tmp_path):
    """Replay rows out of order, restart after each micro-batch and inject one mid-batch crash."""
    original_replace = StoredTable.replace
    crashed = []

    def failing_replace(table, *args, notes=None, **kwargs):
        if notes and notes.get(LAST_BATCH) == 1 and not crashed:
            crashed.append(True)
            raise OSError("planned crash")
        return original_replace(table, *args, notes=notes, **kwargs)

    def stage_batch(df, input_dir, batch_index):
        df.filter(f"pmod(xxhash64(*), 3) = {batch_index}").write.mode("append").parquet(
            input_dir
        )
        return df.sparkSession.readStream.schema(df.schema).parquet(input_dir)

    def replay_with_restarts(start_query, dataset, *table_names):
        for batch_index in range(3):
            streams = [
                stage_batch(dataset.table(name), f"{tmp_path}/{name}", batch_index)
                for name in table_names
            ]
            try:
                start_query(*streams).awaitTermination()
            except StreamingQueryException as error:
                assert "planned crash" in str(error)
                start_query(*streams).awaitTermination()

    monkeypatch.setattr(StoredTable, "replace", failing_replace)
    monkeypatch.setattr(queries, "replay", replay_with_restarts)


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    """Return each dataset directory, enabling fault injection for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("rough_replay")
    return request.getfixturevalue(f"{request.param}_dir")


def test_pages_are_ingested_exactly_once(spark, data_dir):
    requests = read_rows(data_dir, "api_pages")
    pull_keys = ("ingestion_date", "entity", "shard")
    records = group_rows(plain_lake.extract_page_records(requests), *pull_keys)
    expected = []
    for key, (status,) in group_rows(plain_lake.pulls(requests), *pull_keys).items():
        expected.append(
            {name: status[name] for name in (*pull_keys, "complete")}
            | {"landed_pages": len(group_rows(records[key], "page_skip"))}
            | {"landed_rows": len(records[key])}
        )
    assert_same_rows(queries.stream_land_pages(spark, data_dir), expected)


def test_cart_line_deduplication_keeps_latest_record(spark, data_dir):
    lines = plain_lake.copies(
        plain_lake.parse_payloads(read_rows(data_dir, "bronze_records")), "cart_items"
    )
    expected = [
        group[-1]
        for group in group_rows(
            lines, "ingestion_date", "cart_id", "product_id"
        ).values()
    ]
    assert_same_rows(queries.stream_refine_cart_lines(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [queries.stream_revenue_trend, queries.stream_run_monitor],
)
def test_results_match_batch_after_crash_recovery(
    spark, awkward_dir, rough_replay, query
):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(read_query_sql(query), awkward_dir)
    )


@pytest.mark.parametrize("adaptive", [True, False])
def test_keeps_preferred_response_and_publishes_only_complete_dates(
    spark, tmp_path, adaptive
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    bronze = Lake(spark, str(tmp_path)).bronze
    job = PageLandingJob(f"{tmp_path}/job", bronze)
    first_request, *other_requests = request_log(DAY, products=[{"id": 1}])
    retry_request = request_log(DAY, products=[{"id": 2}])[0] | {
        "attempt": 2,
        "request_id": 9,
    }

    job.take(make_table_df(spark, "api_pages", [retry_request]), 0)
    with pytest.raises(IncompletePull):
        job.release(DAY)
    with pytest.raises(SnapshotNotFound):
        bronze.read("products", DAY)

    job.take(make_table_df(spark, "api_pages", [first_request, *other_requests]), 1)
    job.release(DAY)
    (record,) = bronze.read("products", DAY).collect()
    assert json.loads(record.payload) == {"id": 1}
    assert bronze.read("users", DAY).isEmpty()


def test_malformed_carts_are_quarantined_exactly_once(spark, tmp_path):
    # The second payload is intentionally truncated.
    payloads = ['{"id": 1, "products": [{"id": 2}]}', '{"id": 1, "prod']
    records = [
        {"entity": "carts", "ingestion_date": DAY, "seq": seq, "payload": payload}
        for seq, payload in enumerate(payloads)
    ]
    job = CartLineRefinementJob(spark, str(tmp_path))
    for _ in range(2):
        job.take(make_table_df(spark, "bronze_records", records), 0)
    quarantined_rows = job.quarantine.read().select("problem", "payload").collect()
    assert (quarantined_rows, job.lines().count()) == ([("malformed", payloads[1])], 1)


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    batches = []
    events_df = Dataset(spark, awkward_dir).table("run_events")
    events_df.repartition(6).write.parquet(dataset.path("run_events"))

    class Recorder(RunMonitorJob):
        def apply(self, batch_df, batch_id):
            batches.append([row.file for row in batch_df.collect()])

    def start_query(stream_df, **trigger):
        files_df = stream_df.selectExpr("_metadata.file_path AS file")
        return Recorder(spark, f"{tmp_path}/job").start(files_df, **trigger)

    replay(start_query, dataset, "run_events")
    assert [len(set(batch)) for batch in batches] == [2, 2, 2]
    assert (
        sum(dataset.root in file for batch in batches for file in batch)
        == events_df.count()
    )


def test_tiered_store_compacts_sorts_and_skips_duplicate_batches(spark, tmp_path):
    store = TieredBatchStore(spark, str(tmp_path), TableSchema({"day": "bigint"}))
    for batch_id in (0, 1, 1, 2, 3, 4):
        store.add(
            batch_id, spark.range(50, numPartitions=1).selectExpr("id * 7 % 50 AS day")
        )
    files = store.table.read().inputFiles()
    assert (
        store.read().count() == 250
        and len({file.split("/")[-3] for file in files}) == 2
    )
    for file in files:
        days = pq.read_table(file)["day"].to_pylist()
        assert days == sorted(days)


def setup_refine_stream(spark, root):
    job = CartLineRefinementJob(spark, root)

    def make_batch(ids):
        carts = [
            {"seq": n, "payload": json.dumps({"id": n, "products": [{"id": 1}]})}
            for n in ids
        ]
        metadata = {"entity": "carts", "ingestion_date": DAY}
        return make_table_df(
            spark, "bronze_records", [cart | metadata for cart in carts]
        )

    return job, make_batch, lambda: job.lines().count()


def setup_trend_stream(spark, root):
    dim_date_df = make_table_df(spark, "dim_date", [{"date_key": 1, "full_date": DAY}])
    job = RevenueTrendJob(
        root, make_table_df(spark, "dim_product", [{"product_key": 1}]), dim_date_df
    )
    fact = {
        "product_key": 1,
        "order_date_key": 1,
        "quantity": 1,
        "net_amount": Decimal(1),
    }

    def make_batch(ids):
        return make_table_df(
            spark, "fact_orders", [fact | {"order_id": str(n)} for n in [0, *ids]]
        )

    return job, make_batch, lambda: job.totals.read().first().orders
