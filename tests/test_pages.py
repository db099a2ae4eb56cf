from tests.support import plain_lake
from tests.support.tables import assert_same_rows, read_rows, collect_rows
from tillhouse.operators import frames
from tillhouse.sources import queries


def test_extracts_records_from_each_page_response(spark, data_dir):
    sort_columns = ("ingestion_date", "entity", "shard", "page_skip", "page_index")
    records = collect_rows(
        queries.source_page_records(spark, data_dir).orderBy(*sort_columns)
    )
    assert plain_lake.parse_payloads(records) == plain_lake.extract_page_records(
        read_rows(data_dir, "api_pages")
    )


def test_handles_duplicate_responses_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    expected = collect_rows(queries.source_page_records(spark, awkward_dir))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert_same_rows(queries.source_page_records(spark, awkward_dir), expected)


def test_pull_completeness_counts_missing_and_incomplete_pages(spark, data_dir):
    expected = plain_lake.pulls(read_rows(data_dir, "api_pages"))
    assert_same_rows(queries.source_pull_completeness(spark, data_dir), expected)
