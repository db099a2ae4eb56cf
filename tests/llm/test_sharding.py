"""Tests that shards are balanced, contain each row exactly once and are shuffled reproducibly."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list

from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows, collect_rows, drop_columns
from tillhouse.llm import queries
from tillhouse.llm.sharding import shuffle_into_shards, with_fisher_yates, write_shards
from tillhouse.operators import frames


def assert_balanced_and_contiguous(rows, num_shards):
    base_size, remainder = divmod(len(rows), num_shards)
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_bucket_permutation_matches_in_place_fisher_yates(spark):
    buckets_df = spark.range(1, 60).selectExpr("id AS bucket", "int(id * id) AS fill")
    for row in with_fisher_yates(buckets_df, seed=3).collect():
        permutation = list(range(row.fill))
        for i, swap_index in enumerate(row.draws):
            assert 0 <= swap_index <= i
            permutation[i], permutation[swap_index] = (
                permutation[swap_index],
                permutation[i],
            )
        assert [permutation[position] for position in row.places] == list(
            range(row.fill)
        )


def test_bucket_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.range(12_000).selectExpr("id AS bucket", "4 AS fill")
    counts = with_fisher_yates(buckets_df, seed=0).groupBy("places").count().collect()
    assert (
        len(counts) == 24 and sum((count - 500) ** 2 / 500 for _, count in counts) < 50
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark, capsys):
    def run_sharding(num_partitions, seed):
        sharded_df = shuffle_into_shards(
            spark.range(5003).repartition(num_partitions), 7, seed, 2000
        )
        assert not uses_python_udf(sharded_df, capsys)
        return sharded_df.orderBy("id").toPandas()

    baseline = run_sharding(1, seed=1)
    assert_balanced_and_contiguous(baseline.to_dict("records"), 7)
    assert (
        baseline.equals(run_sharding(5, seed=1))
        and (baseline == run_sharding(1, seed=2))["slot"].mean() < 0.01
    )
    assert baseline.corr()["id"][["shard", "slot"]].abs().max() < 0.06


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_preserves_edge_case_rows_and_spreads_duplicates_across_shards(
    spark, tmp_path, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rows = [
        *make_edge_case_rows(),
        *[(None, None)] * 1000,
        *((n, "same") for n in range(100, 2100)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "shard", "bucket", "hash", "record", "copy"
    )
    stored_rows = write_shards(
        shuffle_into_shards(docs, 5), f"{tmp_path}/shards"
    ).collect()
    assert_balanced_and_contiguous(stored_rows, 5)
    assert Counter((row.doc_id, row.text) for row in stored_rows) == Counter(rows)
    assert {(row.bucket, row.record, row["a.b c"]) for row in stored_rows} == {
        ("mine", "mine", 1)
    }
    duplicates_per_shard = Counter(row.shard for row in stored_rows if row.text is None)
    assert len(duplicates_per_shard) == 5 and all(
        150 < count < 250 for count in duplicates_per_shard.values()
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    stored_df = write_shards(
        shuffle_into_shards(spark.range(2000), 3), f"{tmp_path}/shards"
    )
    for file_row in (
        stored_df.groupBy("_metadata.file_path").agg(collect_list("slot")).collect()
    ):
        assert file_row[1] == sorted(file_row[1])


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    sharded_df = shuffle_into_shards(spark.range(count), 40)
    stored_rows = write_shards(sharded_df, f"{tmp_path}/shards").collect()
    assert len(stored_rows) == count
    assert_balanced_and_contiguous(stored_rows, 40)


def test_corpus_round_trips_through_40_shards(spark, small_dir):
    rows = collect_rows(queries.shuffled_shards(spark, small_dir))
    assert_balanced_and_contiguous(rows, 40)
    texts_by_id = {
        row["doc_id"]: row["text"].encode() for row in read_rows(small_dir, "documents")
    }
    expected = [
        {"doc_id": doc_id, "size": len(text) + 16, "text_crc32": zlib.crc32(text)}
        | {"law": "rows", "grown_shard": None}
        for doc_id, text in texts_by_id.items()
    ]
    assert_same_rows(drop_columns(rows, "shard", "slot"), expected)
