"""Byte pair encoding (BPE) merges, using a segment tree over the byte positions of each piece.

Leaf ``p`` stores the merge rank of the token starting at byte ``p`` and the next remaining token,
with ``p`` in the low bits. Internal nodes store minima, so the root identifies the leftmost pair
with the lowest rank. Each merge updates three leaves, so an n-byte piece takes O(n log n) at worst.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.texts import offsets

NO_TOKEN = 2**23 - 1

_LOCKSTEP_LEVELS = 7
_LOCKSTEP_LEAVES = 2**16


class MergeTable:
    """Lookup table from token pairs to merged tokens. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._ranks = np.array([*pair_ranks.values(), NO_TOKEN], np.int32)

    def apply(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for each piece. Pieces must be non-empty."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = offsets(lengths)
        depths = np.frexp(lengths - 1)[1]
        ids = self._byte_ids[np.frombuffer(get_data_buffer(pieces), np.uint8)]
        merged = [pa.array([], pa.list_(pa.int32()))]
        for depth in np.unique(depths).tolist():
            bucket = np.flatnonzero(depths == depth)
            if depth > _LOCKSTEP_LEVELS:
                id_lists = [
                    self._merge_one(ids[starts[i] : starts[i + 1]], depth)
                    for i in bucket
                ]
                merged.append(pa.array(id_lists, merged[0].type))
                continue
            for batch in np.array_split(
                bucket, 1 + (len(bucket) << depth) // _LOCKSTEP_LEAVES
            ):
                positions = np.arange(1 << depth)
                rows = ids.take(starts[batch, None] + positions, mode="clip")
                rows[positions >= lengths[batch, None]] = NO_TOKEN
                merged.append(self._merge_in_lockstep(rows, depth))
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(depths, kind="stable"))
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(left.shape)

    def _trees(self, tokens: np.ndarray, depth: int) -> np.ndarray:
        """Build a segment tree in heap layout for each row. Rows must end with ``NO_TOKEN``."""
        leaves = self._rank(tokens[:, :-1], tokens[:, 1:]).astype(np.int64)
        layers = [leaves << depth | np.arange(1 << depth)]
        for _ in range(depth):
            layers.insert(0, np.minimum(layers[0][:, 0::2], layers[0][:, 1::2]))
        return np.hstack([layers[0], *layers])

    def _merge_in_lockstep(self, rows: np.ndarray, depth: int) -> pa.Array:
        """Merge a batch of short pieces, one tree each, vectorizing every step across the batch."""
        num_pieces, width = rows.shape
        padded = np.pad(rows, ((0, 0), (0, 1)), constant_values=NO_TOKEN)
        tokens = padded.ravel()
        tree = self._trees(padded, depth).ravel()
        next_pos = np.arange(len(tokens)) + 1
        prev_pos = np.arange(len(tokens)) - 1
        active = np.arange(num_pieces)
        while len(active := active[tree[active * 2 * width + 1] < NO_TOKEN << depth]):
            tree_start = active * 2 * width
            row_start = active * (width + 1)
            root = tree[tree_start + 1]
            left = row_start + (root & width - 1)
            token = root >> depth
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right] = token, NO_TOKEN
            next_pos[left], prev_pos[after] = after, left
            for pos, rank in (
                (right, np.int64(NO_TOKEN)),
                (left, self._rank(token, tokens[after])),
                (before, self._rank(tokens[before], token)),
            ):
                # Position -1 wraps to the last leaf, which is safe because neither has a pair.
                leaf = (pos - row_start) & width - 1
                node = leaf + width
                min_key = rank.astype(np.int64) << depth | leaf
                for _ in range(depth):
                    index = tree_start + node
                    tree[index] = min_key
                    min_key = np.minimum(min_key, tree[index ^ 1])
                    node >>= 1
                tree[tree_start + 1] = min_key
        is_token = padded != NO_TOKEN
        return pa.ListArray.from_arrays(offsets(is_token.sum(axis=1)), padded[is_token])

    def _merge_one(self, ids: np.ndarray, depth: int) -> list[int]:
        """Merge a single long piece, where vectorization would cost more than it saves."""
        width = 1 << depth
        padded = np.pad(ids, (0, width + 1 - len(ids)), constant_values=NO_TOKEN)
        tokens = array("q", padded)
        tree = array("q", self._trees(padded[None], depth).tobytes())
        next_pos = array("q", range(1, width + 2))
        prev_pos = array("q", range(-1, width))
        rank_cache: dict[int, int] = {}

        def update_tree(pos: int) -> None:
            pair = tokens[pos] << 32 | tokens[next_pos[pos]]
            if pair not in rank_cache:
                pair_index = self._pairs.get_loc(pair) if pair in self._pairs else -1
                rank_cache[pair] = int(self._ranks[pair_index]) << depth
            node = pos + width
            min_key = rank_cache[pair] | pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        while tree[1] < NO_TOKEN << depth:
            token, left = divmod(tree[1], width)
            right = next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right] = token, NO_TOKEN
            next_pos[left], prev_pos[after] = after, left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_tree(pos)
        return [token for token in tokens if token != NO_TOKEN]


def get_data_buffer(values: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of the concatenated bytes of a string array without nulls."""
    _, bounds, data = (values := values.cast(pa.binary())).buffers()
    if not len(values) or data is None:
        return pa.py_buffer(b"")
    bounds = np.frombuffer(bounds, np.int32, len(values) + 1, 4 * values.offset)
    return data.slice(bounds[0], bounds[-1] - bounds[0])


def slice_bytes(data: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """Return a binary array of zero-copy slices of ``data`` between consecutive ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), data]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
