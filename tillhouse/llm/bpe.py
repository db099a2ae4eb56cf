"""Byte-level BPE encoding and decoding, using a vocabulary from a ``.tiktoken`` rank file.

Neither operation requires a shuffle. Merges run once per distinct pre-token in each batch.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.frames import Columns, sanitize_text, with_arrow_columns
from tillhouse.llm.merges import MergeTable, slice_bytes, get_data_buffer
from tillhouse.llm.stretches import WORD_BOUNDARY, chunk_batch
from tillhouse.llm.texts import SPACE, Characters, offsets

# The regex that ``pretokenize`` implements. Tokens never cross its match boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Vocabulary:
    """BPE tokens indexed by rank. Must include every single-byte token; has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = max(ranks.values()) + 1
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(rank) for rank in range(self.size + 1)], pa.binary()
        )
        self._merges = MergeTable(ranks)

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a rank file (a base64 token and rank per line), by default from ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> Columns:
        counts, ids = np.zeros(len(texts), np.int64), []
        for row_indices, chunk in chunk_batch(texts, WORD_BOUNDARY):
            id_lists = self._token_ids(chunk)
            counts[row_indices] += pc.list_value_length(id_lists).to_numpy()
            ids.append(id_lists.flatten())
        return {
            "token_ids": pa.ListArray.from_arrays(
                offsets(counts), pa.concat_arrays(ids)
            )
        }

    def decode(self, id_lists: pa.Array) -> Columns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self.size), self.size, ids)
        tokens = self._tokens.fill_null(_REPLACEMENT_BYTES).take(ids)
        row_offsets = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        byte_offsets = offsets(pc.binary_length(tokens).to_numpy())
        return {
            "decoded": slice_bytes(get_data_buffer(tokens), byte_offsets[row_offsets])
        }

    def _token_ids(self, texts: pa.Array) -> pa.ListArray:
        pretokens, row_offsets = pretokenize(texts)
        pretokens = pretokens.dictionary_encode()
        # A pre-token in the vocabulary maps directly to its id, even if no merges would produce it.
        vocab_ids = pc.index_in(pretokens.dictionary, self._tokens)
        is_oov = np.asarray(vocab_ids.is_null())
        singletons = pa.ListArray.from_arrays(
            np.arange(len(vocab_ids) + 1), vocab_ids.fill_null(0)
        )
        encodings = pa.concat_arrays(
            [singletons, self._merges.apply(pretokens.dictionary.filter(is_oov))]
        )
        encoding_idx = np.where(
            is_oov, len(vocab_ids) + is_oov.cumsum() - 1, np.arange(len(vocab_ids))
        )
        ids = encodings.take(encoding_idx[pretokens.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(row_offsets), ids.values)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching tiktoken's ``encode_ordinary`` on the full text.

    Null or empty text yields an empty list. Pairs of equal rank merge leftmost first. All rows
    (including duplicates) and columns are preserved; an existing ``token_ids`` is overwritten.
    """
    return with_arrow_columns(
        docs, sanitize_text(text_column), vocabulary.encode, "token_ids array<int>"
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. A truncated list may end mid-character.

    A null list decodes to empty bytes, and a null or unknown id to U+FFFD. All rows and columns
    are preserved; an existing ``decoded`` is overwritten.
    """
    return with_arrow_columns(df, col(ids_column), vocabulary.decode, "decoded binary")


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Run ``encode`` then ``decode`` in a single Python worker, adding both output columns."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = vocabulary.encode(texts)
        return {**encoded, **vocabulary.decode(encoded["token_ids"])}

    output_schema = "token_ids array<int>, decoded binary"
    return with_arrow_columns(
        docs, sanitize_text(text_column), encode_and_decode, output_schema
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all ``SPLIT_PATTERN`` matches, and each text's offset into it."""
    characters = Characters(texts)
    code_points = characters.points
    classes = characters.kinds
    text_boundaries = characters.edges()
    split_mask = text_boundaries.copy()
    # A pre-token is a run of one character class, with an optional leading space.
    split_mask[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    # Split before the last character of a whitespace run, unless the run ends the text.
    split_mask[:-2] |= (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~text_boundaries[1:-1]
    )
    apostrophes = characters.find("'")
    apostrophes = apostrophes[split_mask[apostrophes]]
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            positions = positions[~text_boundaries[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        split_mask[positions + 1], split_mask[positions + len(contraction)] = (
            False,
            True,
        )

    data = get_data_buffer(texts)
    starts = np.flatnonzero(split_mask)
    byte_offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    )
    return slice_bytes(data, byte_offsets[starts]), np.searchsorted(
        starts, characters.bounds
    )
