"""Tests for BPE encoding against tiktoken and for round-trip decoding to bytes."""

import base64
import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows
from tillhouse.llm import bpe, queries
from tillhouse.session import create_summary_df


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def library():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        return make_reference_encoder(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, rank_file)
            }
        )


def encode_texts(vocabulary, texts):
    return vocabulary.encode(pa.array(texts, pa.string()))["token_ids"].to_pylist()


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("'  \n\tstrevmld1é!\xa0😀", max_size=12) | st.text(), min_size=1)
)
def test_encode_matches_tiktoken_on_arbitrary_text(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts) == list(map(library, texts))


def test_long_pieces_merge_leftmost_first(vocabulary, library):
    letters = "".join(random.Random(1).choices("etaoin", k=30_000))
    texts = [
        unit * n
        for unit in ("a", "ab", " ", "=", "é")
        for n in (63, 64, 127, 128, 129, 3001)
    ]
    assert encode_texts(vocabulary, [*texts, letters]) == list(
        map(library, [*texts, letters])
    )


def test_encode_matches_tiktoken_with_shuffled_merge_ranks():
    rng = random.Random(2)
    words = {
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    }
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(sorted(words), len(words)),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 300))) for _ in range(300)]
    assert encode_texts(bpe.Vocabulary(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_round_trip_preserves_rows_and_columns(spark, vocabulary, library):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "token_ids",
        "decoded",
        "computed",
    )
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    for row in rows:
        assert (row.token_ids, row.decoded.decode()) == (
            library(row.text or ""),
            row.text or "",
        )
        assert (row.computed, row["a.b c"], row.tags) == ("mine", 1, {"k": "v"})


def test_unknown_and_null_ids_decode_to_replacement_character(spark, vocabulary):
    token_ids_df = create_summary_df(
        spark, [(None,), ([],), ([64, None, -1, 10**6],)], "token_ids array<int>"
    )
    decoded = [
        row.decoded.decode() for row in bpe.decode(token_ids_df, vocabulary).collect()
    ]
    assert decoded == ["", "", "a" + "\N{REPLACEMENT CHARACTER}" * 3]


def test_round_trip_handles_empty_input(spark, vocabulary):
    assert bpe.round_trip(make_documents_df(spark, []), vocabulary).collect() == []


def test_digests_match_tiktoken_ids_and_source_text(spark, small_dir, library):
    expected = [
        {"doc_id": row["doc_id"], "n_tokens": len(ids)}
        | {"ids_sha256": hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()}
        | {"decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest()}
        for row in read_rows(small_dir, "documents")
        for ids in [library(row["text"])]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
