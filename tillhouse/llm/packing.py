"""Pack token ids into fixed-length training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is only split
if it exceeds the sequence length. Each task packs its own documents in bounded pools, which avoids
a shuffle. With hundreds of sequences per pool, the padding overhead is small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.frames import map_batches_with_prefetch
from tillhouse.llm.merges import slice_bytes, get_data_buffer
from tillhouse.llm.texts import offsets, owners

_PACKED_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``end_id`` is the EOS and padding token, and must be the highest id."""

    end_id: int
    length: int = 2048
    pool_tokens: int = 2**20

    @property
    def dtype(self) -> np.dtype:
        """Little-endian storage type for ids and positions: uint16 if they fit, else uint32."""
        return np.dtype("<u2" if max(self.end_id, self.length - 1) < 2**16 else "<u4")

    def matrix(self, column: pa.Array) -> np.ndarray:
        """View stored ``input_ids`` or ``position_ids`` as a zero-copy sequences x length array."""
        return np.frombuffer(get_data_buffer(column), self.dtype).reshape(
            -1, self.length
        )


def pack_sequences(
    docs: DataFrame,
    config: PackingConfig,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Return one row per sequence, with a unique ``sequence_id`` and unpadded length ``n_tokens``.

    ``input_ids`` and ``position_ids`` are matrix rows in ``config.dtype``; positions restart at
    every segment and are 0 in the padding. Segment ``s`` covers ``cu_seqlens[s]:cu_seqlens[s + 1]``
    and starts at token ``doc_offsets[s]`` of document ``doc_ids[s]``, so packing is lossless.

    A null or empty token list produces only the end id, and null tokens are skipped. Duplicate rows
    and null document ids are packed as usual, and equal-length segments are packed in input order.
    Other columns are dropped. Token ids above ``end_id`` raise an error, as they could overflow.
    """
    input_df = docs.select(
        col(id_column).cast("bigint"), col(ids_column).cast("array<int>")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_pool(pool, config)
            for pool in _pool_batches(batches, config.pool_tokens)
        )

    packed_df = input_df.toDF("id", "tokens").mapInArrow(
        lambda batches: map_batches_with_prefetch(batches, pack),
        from_arrow_schema(_PACKED_SCHEMA),
    )
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory and read them back."""
    sequences.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the fullest bin it fits in, and return the bin indices.

    Leaf ``r`` of a max segment tree stores ``r`` if any bin has exactly that much free space. The
    best fit is the leftmost leaf >= the item size, found in O(log capacity) for any number of bins.
    """
    width = 1 << capacity.bit_length()
    tree = [0] * (2 * width)
    bins_by_space = [[] for _ in range(capacity + 1)]

    def update_tree(free_space: int) -> None:
        node = width + free_space
        max_space = free_space if bins_by_space[free_space] else 0
        while node and tree[node] != max_space:
            tree[node] = max_space
            node, max_space = node >> 1, max(max_space, tree[node ^ 1])

    assignments, num_bins = [], 0
    for size in sizes:
        if tree[1] < size:
            bin_idx, free_space, num_bins = num_bins, capacity, num_bins + 1
        else:
            node = 1
            while node < width:
                node = 2 * node + (tree[2 * node] < size)
            free_space = node - width
            bin_idx = bins_by_space[free_space].pop()
            update_tree(free_space)
        bins_by_space[free_space - size].append(bin_idx)
        update_tree(free_space - size)
        assignments.append(bin_idx)
    return assignments


def _pool_batches(
    batches: Iterator[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        num_tokens += len(batch) + len(batch["tokens"].values)
        if num_tokens >= pool_tokens:
            pool = pa.concat_batches(buffer)
            buffer = []
            num_tokens = 0
            yield pool
    if num_tokens:
        yield pa.concat_batches(buffer)


def _flatten_with_end_ids(
    tokens: pa.Array, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to each document and return the flattened ids and document offsets."""
    ids = tokens.flatten()
    bounds = offsets(pc.list_value_length(tokens).fill_null(0).to_numpy())
    if ids.null_count:
        ids, bounds = ids.drop_null(), offsets(np.asarray(ids.is_valid()))[bounds]
    ids = ids.to_numpy()
    if ids.min(initial=0) < 0 or ids.max(initial=0) > config.end_id:
        raise ValueError(
            f"Token ids must lie between 0 and the end id, {config.end_id}"
        )
    terminated_ids = np.insert(ids.astype(config.dtype), bounds[1:], config.end_id)
    return terminated_ids, bounds + np.arange(len(bounds))


def _pack_pool(pool: pa.RecordBatch, config: PackingConfig) -> pa.RecordBatch:
    tokens, bounds = _flatten_with_end_ids(pool["tokens"], config)
    seq_len = config.length
    doc_lengths = np.diff(bounds)
    first_segment = offsets(-(-doc_lengths // seq_len))
    doc_idx = owners(first_segment)
    doc_offsets = (np.arange(len(doc_idx)) - first_segment[doc_idx]) * seq_len
    sizes = np.minimum(doc_lengths[doc_idx] - doc_offsets, seq_len)

    size_order = np.argsort(-sizes, kind="stable")
    bins = np.array(best_fit(sizes[size_order].tolist(), seq_len))
    order = size_order[np.argsort(bins, kind="stable")]
    doc_idx = doc_idx[order]
    doc_offsets = doc_offsets[order]
    sizes = sizes[order]
    bins = np.sort(bins)
    bin_offsets = offsets(np.bincount(bins))
    token_offsets = offsets(sizes)
    ends = token_offsets[1:] - token_offsets[bin_offsets[bins]]

    ids = np.full((len(bin_offsets) - 1, seq_len), config.end_id, config.dtype)
    positions = np.zeros_like(ids)
    position_range = np.arange(seq_len, dtype=config.dtype)
    for row, end, size, src in np.stack(
        [bins, ends, sizes, bounds[doc_idx] + doc_offsets], 1
    ).tolist():
        ids[row, end - size : end] = tokens[src : src + size]
        positions[row, end - size : end] = position_range[:size]
    rows = np.arange(len(bin_offsets))
    columns = [
        ends[bin_offsets[1:] - 1],
        *(
            slice_bytes(pa.py_buffer(matrix), rows * matrix[0].nbytes)
            for matrix in (ids, positions)
        ),
        pa.ListArray.from_arrays(
            bin_offsets + rows, np.insert(ends, bin_offsets[:-1], 0)
        ),
        pa.ListArray.from_arrays(bin_offsets, pool["id"].take(doc_idx)),
        pa.ListArray.from_arrays(bin_offsets, doc_offsets),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=_PACKED_SCHEMA)
