"""Tests that sequence packing preserves all tokens and matches naive best-fit bin packing."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.llm.support import with_conflicting_columns
from tillhouse.llm import bpe, queries
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.packing import PackingConfig, best_fit, pack_sequences, write_packed
from tillhouse.session import create_summary_df


def make_token_ids_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id bigint, token_ids array<int>")


def validate_and_extract_segments(sequences_df, packing):
    """Validate each sequence's layout and yield ``(doc_id, offset, token_ids)`` per segment."""
    table = sequences_df.toArrow().combine_chunks()
    assert len(set(table["sequence_id"].to_pylist())) == len(table)
    matrices = (
        packing.matrix(table[name].chunk(0)) for name in ("input_ids", "position_ids")
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        bounds = row["cu_seqlens"]
        num_tokens = row["n_tokens"]
        assert (bounds[0], bounds[-1]) == (0, num_tokens)
        assert (ids[num_tokens:] == packing.end_id).all() and not positions[
            num_tokens:
        ].any()
        segments = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(bounds), strict=True
        )
        for doc_id, offset, span in segments:
            assert positions[slice(*span)].tolist() == list(range(span[1] - span[0]))
            yield doc_id, offset, tuple(ids[slice(*span)].tolist())


@pytest.mark.parametrize("capacity", [1, 16, 100])
def test_best_fit_selects_fullest_bin_with_enough_space(capacity):
    sizes = sorted(
        random.Random(3).choices(range(1, capacity + 1), k=800), reverse=True
    )
    free_space = []
    for size, bin_index in zip(sizes, best_fit(sizes, capacity), strict=True):
        tightest_fit = min(
            (space for space in free_space if space >= size), default=None
        )
        if tightest_fit is None:
            assert bin_index == len(free_space)
            free_space.append(capacity)
        else:
            assert free_space[bin_index] == tightest_fit
        free_space[bin_index] -= size


@pytest.mark.parametrize(
    "packing", [PackingConfig(999, 16), PackingConfig(70_000, 16, pool_tokens=1)]
)
def test_splits_only_oversized_documents_and_preserves_tokens(spark, tmp_path, packing):
    rng = random.Random(4)
    rows = [
        (doc_id, rng.choices(range(999), k=size))
        for doc_id, size in enumerate([*range(50), 5000])
    ]
    rows += [(60, None), (61, [1, None, 2]), (None, [3]), (62, [4]), (62, [4])]
    docs = with_conflicting_columns(
        make_token_ids_df(spark, rows), "id", "tokens", "sequence_id"
    )
    expected = Counter()
    for doc_id, ids in rows:
        terminated_ids = (
            *(token_id for token_id in ids or [] if token_id is not None),
            packing.end_id,
        )
        expected.update(
            (doc_id, offset, terminated_ids[offset : offset + 16])
            for offset in range(0, len(terminated_ids), 16)
        )
    stored_df = write_packed(pack_sequences(docs, packing), f"{tmp_path}/packed")
    assert Counter(validate_and_extract_segments(stored_df, packing)) == expected


def test_out_of_range_token_id_raises(spark):
    with pytest.raises(Exception, match="between 0 and the end id"):
        pack_sequences(
            make_token_ids_df(spark, [(1, [70_000])]), PackingConfig(999)
        ).collect()


def test_packing_handles_empty_input(spark, tmp_path):
    assert write_packed(
        pack_sequences(make_token_ids_df(spark, []), PackingConfig(9)),
        f"{tmp_path}/packed",
    ).isEmpty()


def test_packed_corpus_round_trips_with_low_padding_overhead(
    spark, small_dir, vocabulary
):
    packing = PackingConfig(vocabulary.size)
    sequences_df = queries.packed_sequences(spark, small_dir)
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(validate_and_extract_segments(sequences_df, packing)):
        tokens_by_doc[doc_id] += ids
    encoded_rows = bpe.encode(
        read_corpus_table(spark, small_dir, "documents"), vocabulary
    ).collect()
    assert tokens_by_doc == {
        row.doc_id: [*row.token_ids, packing.end_id] for row in encoded_rows
    }
    assert (
        sum(map(len, tokens_by_doc.values()))
        > 0.98 * sequences_df.count() * packing.length
    )
