"""Test that valid JSON beyond default parser limits is ingested and JSON injection is rejected."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import concat, expr, lit

from tests.support.shop import request_log
from tests.support.tables import make_table_df, write_dataset
from tillhouse.errors import IncompletePull, SnapshotNotFound
from tillhouse.operators.documents import with_parsed_json
from tillhouse.plans.ingest import ingest_date
from tillhouse.plans.queries import job_ingest_bronze
from tillhouse.quality import queries as quality
from tillhouse.refine.queries import refine_users
from tillhouse.sources import pages
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.queries import source_page_records
from tillhouse.storage.array_lake import ArrayLake
from tillhouse.storage.lake import Lake

DAY = date(2025, 1, 6)
OVERSIZED_JSON = {
    "long string": f'"{"x" * 20_000_001}"',
    "deep nesting": "[" * 1100 + "]" * 1100,
}


def make_bronze_users(payloads):
    return [
        {"entity": "users", "ingestion_date": DAY, "seq": seq, "payload": payload}
        for seq, payload in enumerate(payloads)
    ]


@pytest.fixture(scope="module", params=OVERSIZED_JSON)
def oversized_dir(request, tmp_path_factory):
    """Write an oversized value in a record with a numeric string and a page with a long decimal."""
    # The passwords are dummy test values.
    payloads = [
        f'{{"id": 1, "age": "41", "password": "a", "notes": {OVERSIZED_JSON[request.param]}}}',
        '{"id": 2, "password": "b", "height": 19.989999999999998}',
    ]
    requests = request_log(DAY)
    requests[1]["body"] = f'{{"users": [{", ".join(payloads)}], "total": 2}}'
    output_dir = tmp_path_factory.mktemp("oversized")
    return write_dataset(
        output_dir, api_pages=requests, bronze_records=make_bronze_users(payloads)
    )


def test_page_with_oversized_record_is_fully_ingested(spark, oversized_dir):
    records_df = source_page_records(spark, oversized_dir).orderBy("page_index")
    assert records_df.selectExpr("record_id", "length(payload) > 2200").collect() == [
        (1, 1),
        (2, 0),
    ]
    users_summary = (
        job_ingest_bronze(spark, oversized_dir).filter("entity = 'users'").first()
    )
    assert (
        users_summary.status,
        users_summary.received_rows,
        users_summary.landed_rows,
    ) == ("success", 2, 2)


def test_oversized_record_is_refined_and_counted_in_quality_checks(
    spark, oversized_dir
):
    assert quality.bronze_bad_records(spark, oversized_dir).isEmpty()
    users_df = refine_users(spark, oversized_dir).select("user_id", "age")
    assert dict(users_df.collect()) == {1: 41, 2: None}
    for query, expected in (
        (quality.bronze_sensitive_fields, {"password": 2}),
        (quality.bronze_schema_drift, {"id": 2, "notes": 1}),
    ):
        counts = dict(query(spark, oversized_dir).select("field", "records").collect())
        assert expected.items() <= counts.items()


def test_oversized_record_round_trips_through_json_array_file(
    spark, oversized_dir, tmp_path
):
    lake = ArrayLake(spark, str(tmp_path))
    lake.export(Dataset(spark, oversized_dir).table("bronze_records"))
    assert sorted(lake.records().select("position", "record_id").collect()) == [
        (0, 1),
        (1, 2),
    ]


def test_record_exceeding_variant_size_limit_raises(spark):
    payload = concat(lit('{"notes": "'), expr("repeat('x', int(id))"), lit('"}'))
    records_df = spark.range(2**27, 2**27 + 1, numPartitions=1).select(
        payload.alias("payload")
    )
    with pytest.raises(Exception, match="too large to be read|VARIANT_SIZE_LIMIT"):
        with_parsed_json(records_df, "payload", "struct<id: int>").select(
            "document"
        ).collect()


def test_trailing_text_cannot_spoof_end_of_document_marker(spark, tmp_path):
    # Each payload is intentionally malformed.
    malformed_payloads = [
        '{"id":1},"tillhouse_end_of_document"',
        '{"id":1},"tillhouse_end_of_document"]',
        '{"id":1},{"tillhouse_end_of_document":true}]}',
        '{"id":1}],"tillhouse_parts":[{"id":2}',
        '{"id":1}]',
    ]
    data_dir = write_dataset(
        tmp_path, bronze_records=make_bronze_users(malformed_payloads)
    )
    reasons = [
        row.reason for row in quality.bronze_bad_records(spark, data_dir).collect()
    ]
    assert reasons == ["malformed"] * len(malformed_payloads)


def test_row_count_mismatch_fails_ingest_without_committing(
    spark, tmp_path, monkeypatch
):
    bronze = Lake(spark, str(tmp_path)).bronze
    other_day = date(2025, 1, 7)

    def ingest_users(day, *user_ids):
        requests = request_log(day, users=[{"id": user_id} for user_id in user_ids])
        ingest_date(make_table_df(spark, "api_pages", requests), bronze, day)

    ingest_users(DAY, 7)
    original_as_bronze = pages.as_bronze
    monkeypatch.setattr(
        pages, "as_bronze", lambda df: original_as_bronze(df.filter("record_id != 2"))
    )
    for day in (DAY, other_day):
        with pytest.raises(IncompletePull, match="but wrote"):
            ingest_users(day, 1, 2)
    assert [json.loads(row.payload) for row in bronze.read("users", DAY).collect()] == [
        {"id": 7}
    ]
    with pytest.raises(SnapshotNotFound):
        bronze.read("products", other_day)


def test_string_containing_json_object_remains_a_string(spark):
    requests = request_log(DAY, products=['{"id": 1}'])
    requests[1]["body"] = r'{"users": ["\u007B}"], "total": 1}'
    records = (
        pages.extract_page_records(make_table_df(spark, "api_pages", requests))
        .orderBy("entity")
        .collect()
    )
    actual = [(row.record_id, json.loads(row.payload)) for row in records]
    assert actual == [(None, '{"id": 1}'), (None, "{}")]
