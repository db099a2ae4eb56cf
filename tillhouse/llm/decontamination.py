"""Detect benchmark contamination in a corpus, even when numbers, names and units were changed.

Numbers, names and units are replaced with typed placeholders. N-gram windows of the resulting
template are hashed and joined to the benchmark's windows. A match requires consistent slot values:
each name in the item must map to a single name in the document. Windows are also matched verbatim,
because names can no longer be detected once a passage's casing has changed.

Two filters reduce the join size without false negatives. A size-capped Bloom filter discards
nearly all windows map-side. Phrases shared by many items, such as instructions, are compared only
when the document also contains a rarer window of the same item.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    Columns,
    unique_column_name,
    text_key,
    sanitize_text,
    with_arrow_columns,
)
from tillhouse.llm.question_templates import (
    ALL_WINDOWS_DDL,
    CHOSEN_WINDOWS_DDL,
    NAME,
    TYPE_MASK,
    all_windows,
    chosen_windows,
)
from tillhouse.operators.frames import join_summary, checkpoint_with_size
from tillhouse.session import materialize

_BLOOM_FILTER_CELLS = 2**22
# Bit offsets of the three 6-bit hash fields that select which bits to set in a cell.
_BLOOM_HASH_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum overlap with a benchmark item for a document to count as contaminated.

    Matching windows must cover ``words`` words or a fraction ``share`` of the item, whichever is
    less. Items shorter than ``window`` form one window; those under ``shortest_item`` are ignored.
    """

    window: int = 8
    words: int = 13
    share: float = 0.7
    shortest_item: int = 5
    consistency: float = 0.8


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and the matching ``item_ids`` from ``benchmark`` (item_id, text).

    ``matched_words`` is the largest overlap with any one item, and ``reparameterised`` is true if
    an item matched only with substituted values. Matching ignores case and punctuation. Null and
    empty texts on either side never match, and an empty benchmark flags nothing. All rows are
    preserved, and identical texts get identical results regardless of id. Existing columns with
    these four names are overwritten.
    """
    join_key = unique_column_name(docs, "text_key")
    match_column = unique_column_name(docs, "found")
    texts = docs.select(sanitize_text(text_column).alias("text"))
    matches = _find_contaminated_pairs(texts, benchmark, thresholds).groupBy(
        col("doc").alias(join_key)
    )
    summary = struct(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("matched_words").alias("matched_words"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    matches = checkpoint_with_size(matches.agg(summary.alias(match_column)))
    output_columns = {
        "contaminated": col(match_column).isNotNull(),
        "item_ids": coalesce(col(match_column)["item_ids"], array()),
        "matched_words": coalesce(col(match_column)["matched_words"], lit(0)),
        "reparameterised": coalesce(col(match_column)["reparameterised"], lit(False)),
    }
    joined = docs.withColumn(join_key, text_key(text_column)).join(
        matches.for_join, join_key, "left"
    )
    return joined.withColumns(output_columns).drop(join_key, match_column)


def find_matching_windows(
    texts: DataFrame, benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Return matching windows for each (``doc``, item) pair that could meet the overlap threshold.

    ``start`` and ``slots`` are the window's position and slot values in the text; ``place`` and
    ``asked`` are its position and slot values in the benchmark item.
    """
    index = _build_item_index(benchmark, thresholds)
    anchors = checkpoint_with_size(index.filter("anchor"))
    common = checkpoint_with_size(index.filter("NOT anchor"))
    candidates = _find_candidate_windows(
        texts, index, anchors.count + common.count, thresholds
    )
    if not common.count:
        return candidates.join(anchors.for_join, "hash")

    candidates = materialize(candidates)
    anchor_matches = candidates.join(anchors.for_join, "hash")
    item_windows = (
        anchor_matches.select("doc", "item").distinct().join(common.for_join, "item")
    )
    doc_windows = candidates.join(
        checkpoint_with_size(common.rows.select("hash").distinct()).for_join, "hash"
    ).distinct()
    return anchor_matches.unionByName(
        item_windows.join(doc_windows.hint("merge"), ["doc", "hash"])
    )


def _find_contaminated_pairs(
    texts: DataFrame, benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Return one row per pair of distinct text (``doc``) and item that meets the thresholds."""
    pair_keys = ["doc", "item_id", "item", "needed"]
    # Windows at the same offset relative to the item form one passage, with one set of slot values.
    offset = col("start") - col("place")
    passages = find_matching_windows(texts, benchmark, thresholds).groupBy(
        *pair_keys, "verbatim", offset
    )
    passages = passages.agg(
        _collect_array_union(col("covers")).alias("covers"),
        _collect_array_union(arrays_zip("asked", "slots")).alias("filled"),
    )
    consistent = passages.filter(
        _substitution_consistency(col("filled")) >= thresholds.consistency
    )
    num_verbatim_words = size(
        _collect_array_union(when(col("verbatim"), col("covers")))
    )
    overlaps = consistent.groupBy(*pair_keys).agg(
        size(_collect_array_union(col("covers"))).alias("matched_words"),
        (num_verbatim_words < col("needed")).alias("reparameterised"),
    )
    return overlaps.filter("matched_words >= needed")


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_item_index(benchmark: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Index all item windows, with the required word overlap (``needed``) and an ``anchor`` flag.

    An item's most widely shared windows are non-anchors, provided they cover fewer than ``needed``
    words. Any document that meets the threshold must therefore contain one of the item's anchors.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    extract_windows = partial(
        all_windows, width=thresholds.window, shortest=thresholds.shortest_item
    )
    min_overlap = least(lit(thresholds.words), ceil(col("n_words") * thresholds.share))
    windows = with_arrow_columns(
        items, col("text"), extract_windows, ALL_WINDOWS_DDL
    ).select(
        "item_id",
        xxhash64("item_id", "text").alias("item"),
        min_overlap.cast("int").alias("needed"),
        inline("windows"),
    )
    windows = materialize(
        windows.withColumnsRenamed({"start": "place", "slots": "asked"})
    )

    item_counts = windows.groupBy("hash").agg(count_distinct("item").alias("sharing"))
    windows = join_summary(windows, item_counts, ["hash"])
    words = windows.withColumn("word", explode("covers")).groupBy(
        "item", "needed", "word"
    )
    sorted_counts = sort_array(collect_list("sharing"), asc=False)
    cutoffs = (
        words.agg(F.max("sharing").alias("sharing"))
        .groupBy("item", "needed")
        .agg(get(sorted_counts, col("needed") - 1).alias("level"))
    )
    index = windows.join(cutoffs, ["item", "needed"]).selectExpr(
        "*", "sharing <= level AS anchor"
    )
    return materialize(index.drop("sharing", "level"))


def _find_candidate_windows(
    texts: DataFrame, index: DataFrame, num_windows: int, thresholds: OverlapThresholds
) -> DataFrame:
    """Return text windows that pass a Bloom filter built from the ``num_windows`` indexed ones."""
    width_rows = index.select(size("covers")).distinct().collect()
    widths = sorted({thresholds.window, *(width for (width,) in width_rows)})
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, num_windows)
    )

    def filter_windows(batch: pa.Array) -> Columns:
        return chosen_windows(
            batch, widths, partial(_probe_bloom_filter, cells=bloom_filter.value)
        )

    candidates = with_arrow_columns(
        texts, col("text"), filter_windows, CHOSEN_WINDOWS_DDL
    )
    keyed = candidates.filter(size("windows") > 0).withColumn("doc", text_key("text"))
    return keyed.select("doc", inline("windows"))


def _substitution_consistency(slot_pairs: Column) -> Column:
    """Return the fraction of (item value, document value) pairs that do not conflict with another.

    Each item value must map to one document value, and distinct names must remain distinct.
    """
    names = F.filter(
        slot_pairs["slots"], lambda slot: slot.bitwiseAND(TYPE_MASK) == NAME
    )
    arrays = (slot_pairs["asked"], names)
    one_to_many, many_to_one = (size(arr) - size(array_distinct(arr)) for arr in arrays)
    return 1 - (one_to_many + many_to_one) / greatest(size(slot_pairs), lit(1))


def _build_bloom_filter(index: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each hash sets three bits of one 64-bit cell."""
    cells = np.zeros(min(8 << num_windows.bit_length(), _BLOOM_FILTER_CELLS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    cell_index = col("hash").bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = (
        index.groupBy(cell_index).agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _probe_bloom_filter(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the Bloom filter."""
    cell_masks = cells[hashes & len(cells) - 1]
    indices = np.flatnonzero(cell_masks)
    for shift in _BLOOM_HASH_SHIFTS:
        indices = indices[
            cell_masks[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices
