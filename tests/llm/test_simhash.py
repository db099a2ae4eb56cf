"""Tests for SimHash grouping and Hamming distance search against brute-force references."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows
from tillhouse.llm import queries, simhash
from tillhouse.operators import frames
from tillhouse.session import create_summary_df

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    doc_fingerprints = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
        if doc_id is not None
    ]
    return [
        {"doc_id": doc_id, "fingerprint": f"{fp:016x}"}
        | {
            "component_id": min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp]
                ),
                default=None,
            )
        }
        for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
    ]


def test_corpus_groups_match_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert_same_rows(
        queries.simhash_groups(spark, small_dir), reference_simhash_groups(rows)
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_groups_match_brute_force_for_edge_cases_and_overlapping_texts(
    spark, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    words = prose("drift", 2100).split()
    rows = [
        *make_edge_case_rows(),
        *((200 - n, " ".join(words[n : n + 2000])) for n in range(0, 90, 3)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "simhash", "fingerprint", "root", "id"
    )
    assert_same_rows(
        simhash.near_duplicate_groups(docs), reference_simhash_groups(rows)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_all_hamming_pairs_when_hash_halves_are_skewed(spark, distance):
    rng = random.Random(5)
    base_hash = rng.getrandbits(64)

    def flip_random_bits(bits, max_flips):
        return base_hash ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    bit_ranges = (range(32), range(32, 64), range(64), range(28, 36), range(58, 64))
    fingerprints = np.unique(
        np.array(
            [flip_random_bits(bits, 4) for bits in bit_ranges for _ in range(1500)],
            np.uint64,
        )
    )
    expected_index_pairs = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1)
    )
    signed_fingerprints = fingerprints.view(np.int64)
    fingerprints_df = create_summary_df(
        spark, [(fp,) for fp in signed_fingerprints.tolist()], "simhash bigint"
    )
    actual_pairs = set(
        map(frozenset, simhash.find_hamming_pairs(fingerprints_df, distance).collect())
    )
    assert actual_pairs == set(
        map(frozenset, signed_fingerprints[expected_index_pairs].tolist())
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [
        (n, prose("copied").replace(" ba", " " * (n % 3) + " BA"))
        for n in range(100, 3000)
    ]
    rows = [*make_edge_case_rows(), *duplicates, (None, prose("copied"))]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "simhash", "identity", "count"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {*make_edge_case_rows(), duplicates[0]} - {(1, ""), (2, " \t\n")}
    actual = [
        (row.doc_id, row.text)
        for row in deduplicated_df.filter("simhash = 'mine'").collect()
    ]
    assert len(actual) == len(expected) and set(actual) == expected


def test_simhash_operators_handle_empty_input(spark):
    for operator in (simhash.near_duplicate_groups, simhash.drop_near_duplicates):
        assert operator(make_documents_df(spark, [])).collect() == []
