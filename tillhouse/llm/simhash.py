"""Near-duplicate detection using SimHash and multi-index hashing.

The search follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Fingerprints within a few bits of each other are even closer in one of their two segments, so a
small Hamming ball around each segment is probed in an index, and the full distance is verified.
Only distinct fingerprints are searched, so any number of exact duplicates reduces to one row.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    lower,
    lpad,
    posexplode,
    shiftright,
    split,
    struct,
    when,
)

from tillhouse.llm.frames import (
    Columns,
    unique_column_name,
    text_key,
    sanitize_text,
    with_arrow_columns,
)
from tillhouse.llm.stretches import WORD_BOUNDARY, chunk_text
from tillhouse.llm.texts import offsets
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import checkpoint_with_size
from tillhouse.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SEGMENT_BITS = 32
_MAX_SUPPORTED_DISTANCE = 4


def with_simhash(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add ``simhash``: the bits set in more than half of the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, A-Z is lowercased, and repeated shingles count each time.
    A text shorter than a shingle is treated as one shingle. Null or blank text hashes to 0.
    """
    compute = partial(_compute_simhashes, shingle_words=shingle_words)
    return with_arrow_columns(
        docs, sanitize_text(text_column), compute, "simhash bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, hex ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    takes its minimum id. Every input row yields one output row, including duplicates and rows with
    null ids; a component with only null ids has a null id. Other columns are dropped.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    clustered = _with_component_roots(
        with_simhash(texts, shingle_words).drop("text"), max_distance
    )
    components = clustered.groupBy("root").agg(
        F.min("id").alias("least"), F.count("*").alias("rows")
    )
    duplicate_groups = checkpoint_with_size(components.filter("rows > 1").drop("rows"))
    return clustered.join(duplicate_groups.for_join, "root", "left").select(
        col("id").alias(id_column),
        lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        coalesce("least", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, with all its columns.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then arbitrarily. Null and empty texts form a single group.
    """
    sort_key = struct(
        col(id_column).isNull().alias("nameless"),
        col(id_column).alias("id"),
        F.hex(text_key(text_column)).alias("text"),
    )
    texts = docs.select(sort_key.alias("id"), col(text_column).alias("text"))
    clustered = _with_component_roots(
        with_simhash(texts, shingle_words).drop("text"), max_distance
    )
    components = clustered.groupBy("root").agg(
        F.min("id").alias("first"), F.count("*").alias("rows")
    )
    candidates = clustered.join(
        checkpoint_with_size(components.filter("rows > 1")).for_join, "root"
    )
    key_column = unique_column_name(docs, "identity")
    canonical_count = count_if(col("id").eqNullSafe(col("first"))).alias("wins")
    # Only non-canonical keys and duplicated canonical keys need to be looked up.
    affected_keys = checkpoint_with_size(
        candidates.groupBy(col("id").alias(key_column))
        .agg(canonical_count)
        .filter("wins != 1")
    )
    tied_keys = checkpoint_with_size(affected_keys.rows.filter("wins > 1"))

    keyed = docs.withColumn(key_column, sort_key)
    deduplicated = keyed.join(affected_keys.for_join, key_column, "left_anti")
    if tied_keys.count:
        tied_rows = keyed.join(tied_keys.for_join, key_column, "left_semi")
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates([key_column]))
    return deduplicated.drop(key_column)


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all ``(simhash, other)`` pairs of distinct fingerprints within ``max_distance`` bits.

    Some pairs appear twice. A segment shared by many fingerprints is a hot key that would make the
    join quadratic, so it is excluded. Instead, the Hamming ball around the other segment is
    enumerated and matched on the full fingerprint. This is still exact, and it bounds the work per
    fingerprint regardless of input.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {_MAX_SUPPORTED_DISTANCE} bits"
        )
    index = fingerprints.select(
        col("simhash").alias("other"),
        explode(array(_entry(col("simhash"), 0), _entry(col("simhash"), 1))).alias(
            "entry"
        ),
    )
    probes = _generate_probes(fingerprints, max_distance)
    key_counts = index.groupBy("entry").count()
    hot_keys = checkpoint_with_size(
        key_counts.filter(col("count") > len(_hamming_ball_masks(max_distance))).select(
            "entry"
        )
    )

    distance = bit_count(col("simhash").bitwiseXOR(col("other")))
    is_ordered_pair = (col("flipped") != 0) | (col("simhash") < col("other"))
    filtered_index = (
        index.join(hot_keys.for_join, "entry", "left_anti") if hot_keys.count else index
    )
    pairs = probes.join(filtered_index.hint("merge"), "entry").filter(
        is_ordered_pair & (distance <= max_distance)
    )
    pairs = pairs.select("simhash", "other")
    if not hot_keys.count:
        return pairs

    remaining_distance = max_distance - bit_count("flipped")
    masks_by_radius = array(
        *(
            _mask_array_literal(_hamming_ball_masks(radius))
            for radius in range(max_distance + 1)
        )
    )
    other_mask = expr(f"shiftleft(mask, {_SEGMENT_BITS} * (1 - segment))")
    candidates = (
        probes.join(hot_keys.for_join, "entry", "left_semi")
        .repartition("simhash")
        .withColumn("mask", explode(masks_by_radius[remaining_distance]))
        .select(
            "simhash",
            expr("simhash ^ flipped").bitwiseXOR(other_mask).alias("other"),
            "flipped",
        )
        .filter(is_ordered_pair)
    )
    existing = fingerprints.select(col("simhash").alias("other")).hint("merge")
    return pairs.unionByName(
        candidates.join(existing, "other", "left_semi").drop("flipped")
    )


def _with_component_roots(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the representative fingerprint of the row's connected component."""
    df = materialize(df)
    fingerprints = materialize(df.select("simhash").distinct())
    roots = connected_components(
        find_hamming_pairs(fingerprints, max_distance), "simhash", "other"
    )
    roots = checkpoint_with_size(roots.withColumnRenamed("node", "simhash"))
    joined = df.join(roots.for_join, "simhash", "left")
    return joined.withColumn("root", coalesce("root", "simhash"))


def _generate_probes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the index keys to probe for each fingerprint, each with its ``flipped`` bitmask."""
    # By the pigeonhole principle, a matching pair that exceeds the first radius in one segment is
    # within the second radius in the other.
    radii = (max_distance // 2, (max_distance - 1) // 2)
    masks_by_segment = array(
        *(
            _mask_array_literal(_hamming_ball_masks(radius))
            for radius in radii
            if radius >= 0
        )
    )
    probes = fingerprints.select(
        "simhash", posexplode(masks_by_segment).alias("segment", "ball")
    )
    probes = probes.select("simhash", "segment", explode("ball").alias("mask"))
    flipped = expr(f"shiftleft(mask, {_SEGMENT_BITS} * segment)")
    target = col("simhash").bitwiseXOR(flipped)
    index_key = when(col("segment") == 0, _entry(target, 0)).otherwise(
        _entry(target, 1)
    )
    # Matches are symmetric, so only probe from the larger segment value to the smaller.
    return probes.filter(target <= col("simhash")).select(
        "simhash", "segment", flipped.alias("flipped"), index_key.alias("entry")
    )


def _entry(fingerprint: Column, segment: int) -> Column:
    bits = shiftright(fingerprint, _SEGMENT_BITS * segment).bitwiseAND(
        2**_SEGMENT_BITS - 1
    )
    return bits.bitwiseOR(segment << _SEGMENT_BITS)


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` bits of a segment."""
    flips = (combinations(range(_SEGMENT_BITS), count) for count in range(radius + 1))
    return [sum(1 << bit for bit in bits) for choices in flips for bits in choices]


def _mask_array_literal(values: list[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> Columns:
    hashes_by_text = [_hash_shingles(text, shingle_words) for text in texts.to_pylist()]
    counts = np.array([len(hashes) for hashes in hashes_by_text])
    hashes = np.concatenate(hashes_by_text)
    starts = offsets(counts)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        fingerprints |= (2 * votes > counts).astype(np.uint64) << bit
    return {"simhash": fingerprints.view(np.int64)}


def _hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    chunk_hashes, carryover = [], []
    for chunk in chunk_text(text, WORD_BOUNDARY):
        words = carryover + chunk.encode().lower().split()
        shifted = (words[offset:] for offset in range(shingle_words))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        chunk_hashes.append(
            np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        )
        carryover = words[len(chunk_hashes[-1]) :]
    if any(map(len, chunk_hashes)):
        return np.concatenate(chunk_hashes)
    return np.array(
        [xxhash.xxh64_intdigest(b" ".join(carryover), SEED) if carryover else 0],
        np.uint64,
    )
