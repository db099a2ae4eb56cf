"""Tests for atomic table writes, JSON array lakes and the database mirror."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from tests.support import plain_lake
from tests.support.costs import measure_job_metrics
from tests.support.tables import make_table_df, read_rows, collect_rows
from tillhouse.errors import SnapshotNotFound
from tillhouse.operators import merge
from tillhouse.schemas import ENTITIES, TableSchema
from tillhouse.session import (
    SHARED_DIR_SETTING,
    map_parallel,
    scratch_dir,
    shared_dir,
    create_summary_df,
)
from tillhouse.storage.array_lake import ArrayLake
from tillhouse.storage.files import Journal
from tillhouse.storage.tables import StoredTable

DAY = date(2025, 1, 6)
SCHEMA = TableSchema(
    {"key": "bigint", "day": "int"}, surrogate="key", partition_by="day"
)


@pytest.fixture
def table(spark, tmp_path):
    """Return a table seeded with keys 1 and 2 in day partitions 1 and 2."""
    rows(spark, (1, 1), (2, 2)).write.parquet(f"{tmp_path}/seed")
    return StoredTable.ensure(spark, f"{tmp_path}/table", SCHEMA, f"{tmp_path}/seed")


def rows(spark, *values):
    return create_summary_df(spark, values, SCHEMA.ddl)


def content(df):
    return sorted(map(tuple, df.collect()))


def test_replace_overwrites_only_target_partitions_and_preserves_seed(
    spark, table, tmp_path
):
    before_df = table.read()
    assert table.replace(rows(spark, (3, 2), (4, 5)), [2, 5, 6])["rows"] == 2

    reopened = StoredTable(spark, f"{tmp_path}/table")
    assert content(reopened.read()) == [(1, 1), (3, 2), (4, 5)]
    assert content(reopened.read([1, 5, 6])) == [(1, 1), (4, 5)]
    assert (
        content(before_df)
        == content(spark.read.parquet(f"{tmp_path}/seed"))
        == [(1, 1), (2, 2)]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('lost'), id) AS key", "1 AS day"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, [1])
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(rows(spark, (7, 1), (8, 9)), [1])
    assert content(table.read()) == [(1, 1), (2, 2)]
    assert len(table.unused_folders()) == 2


def test_task_retries_do_not_duplicate_rows_keys_or_counts(spark, table):
    @udf("boolean")
    def fail_first_attempt(row_id):
        if row_id % 5000 == 4999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return True

    target_df = table.read([1]).withColumn("id", lit(0))
    source_df = spark.range(20_000).withColumn("day", lit(1))
    merged_df = merge.upsert(
        target_df, source_df, on=["id"], update=["day"], surrogate="key", last_key=2
    )
    flaky_df = merged_df.filter(fail_first_attempt.asNondeterministic()("id"))
    counts = table.replace(flaky_df, [1], measure=merge.action_counts(merge.INSERTED))

    assert (counts["rows"], counts[merge.INSERTED]) == (20_000, 19_999)
    stats = (
        table.read([1])
        .selectExpr("count(*)", "count(DISTINCT key)", "max(key)")
        .first()
    )
    assert stats == (20_000, 20_000, table.last_key())


def test_surrogate_keys_of_deleted_rows_are_not_reused(spark, table):
    table.replace(rows(spark, (40, 3)), [3])
    table.drop_partitions([2, 3, 77])
    table.replace(rows(spark), [1])
    assert (content(table.read()), table.last_key()) == ([], 40)


def test_journal_rejects_conflicting_write(spark, tmp_path):
    first = Journal(spark, str(tmp_path))
    second = Journal(spark, str(tmp_path))
    for entry_id in range(1, 12):
        first.add(entry_id, {"by": "first"})
    with pytest.raises(FileExistsError):
        second.add(11, {"by": "second"})
    assert (len(second), second.read(11)) == (11, {"by": "first"})


def test_journal_length_is_consistent_across_threads(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for entry_id in range(1, 21):
        journal.add(entry_id, {})
        assert set(map_parallel(spark, lambda _: len(journal), range(8)).values()) == {
            entry_id
        }


def test_scratch_dir_uses_shared_dir_which_is_required_on_a_cluster(spark):
    assert scratch_dir(spark, "x").startswith(spark.conf.get(SHARED_DIR_SETTING))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_array_lake_round_trip_preserves_records_and_order(
    spark, awkward_dir, tmp_path
):
    records = [
        record
        for record in sorted(
            read_rows(awkward_dir, "bronze_records"), key=lambda row: row["seq"]
        )
        if record["entity"] in ENTITIES
        and isinstance(plain_lake.parse_strict_json(record["payload"]), dict)
    ]
    lake = ArrayLake(spark, str(tmp_path))
    lake.export(make_table_df(spark, "bronze_records", records), records_per_file=9)

    def group_payloads_by_snapshot(bronze_rows):
        snapshots = plain_lake.group_rows(
            plain_lake.parse_payloads(bronze_rows), "entity", "ingestion_date"
        )
        return {
            key: [row["payload"] for row in group] for key, group in snapshots.items()
        }

    assert group_payloads_by_snapshot(
        collect_rows(lake.records().orderBy("position"))
    ) == group_payloads_by_snapshot(records)


def test_array_lake_reads_in_filename_order_and_fails_on_missing_or_truncated_files(
    spark, tmp_path
):
    partition_dir = tmp_path / "users" / f"ingestion_date={DAY}"
    partition_dir.mkdir(parents=True)
    for name, ids in {"b": [], "c": [3], "a": [9, 9]}.items():
        (partition_dir / f"{name}.json").write_text(
            json.dumps([{"id": n} for n in ids], indent=2)
        )
    lake = ArrayLake(spark, str(tmp_path))
    assert content(lake.read("users", DAY).select("seq", "record_id")) == [
        (0, 9),
        (1, 9),
        (2, 3),
    ]

    with pytest.raises(SnapshotNotFound):
        lake.read("carts", DAY)
    # This file is intentionally truncated.
    (partition_dir / "d.json").write_text('[{"id": 1}, {"i')
    with pytest.raises(Exception, match="Not a JSON array"):
        lake.read("users", DAY).collect()


def test_array_file_is_scanned_once_for_length_and_once_for_records(spark, tmp_path):
    partition_dir = tmp_path / "users" / f"ingestion_date={DAY}"
    names = "abcde"
    partition_dir.mkdir(parents=True)
    for name in names:
        (partition_dir / f"{name}.json").write_text('[{"id": 1}, {"id": 2}]')
    lake = ArrayLake(spark, str(tmp_path))
    assert measure_job_metrics(
        spark, lambda: lake.records().collect()
    ).rows_read == 2 * len(names)


def test_null_empty_and_duplicate_elements_keep_their_positions(spark, tmp_path):
    lake = ArrayLake(spark, str(tmp_path))
    assert lake.records().isEmpty()

    partition_dir = tmp_path / "users" / f"ingestion_date={DAY}"
    partition_dir.mkdir(parents=True)
    edge_cases = [{"id": 7}, None, {}, {"id": None}, {"id": 7}]
    for name, elements in {"a": edge_cases, "b": [], "c": edge_cases}.items():
        (partition_dir / f"{name}.json").write_text(json.dumps(elements))
    actual = content(lake.records().select("position", "record_id"))
    assert actual == list(enumerate([7, None, None, None, 7] * 2))


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_array_file_is_split_only_at_element_boundaries(
    spark, tmp_path, tiny_splits
):
    # These synthetic strings mimic JSON element boundaries.
    notes = ['},{"id": 0},', '"', "\\", '\\"},', "]},[{", "é😀},},},", ""]
    records = [
        {"id": n, "lines": [{"note": notes[n % 7]}, {}, {"a": {}}]} for n in range(60)
    ]
    records[20:20] = [{}, 5, "},", [{"id": 1}, {"id": 2}], {}]
    partition_dir = tmp_path / "carts" / f"ingestion_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_text(
        json.dumps(records, ensure_ascii=False), encoding="utf-8"
    )
    (partition_dir / "b.json").write_text(json.dumps(records[:2]))
    (partition_dir / "c.json").write_text(json.dumps(records, indent=1) + "\n")
    lake = ArrayLake(spark, str(tmp_path), whole_file_bytes=1000, records_per_chunk=3)
    actual = [
        (row.seq, json.loads(row.payload)) for row in lake.read("carts", DAY).collect()
    ]
    assert sorted(actual) == list(enumerate(records + records[:2] + records))

    # This file is intentionally truncated at an element boundary.
    (partition_dir / "d.json").write_text(json.dumps(records)[:-1] + ",")
    with pytest.raises(Exception, match="Not a JSON array"):
        lake.read("carts", DAY).collect()
