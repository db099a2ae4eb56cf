"""Sliding windows over texts, both verbatim and as templates with typed placeholders.

As templates, "Mary Jane walks twenty-five miles with her dog" and "Tom walks 3 km with his dog"
normalize to the same seven terms: NAME walks NUMBER UNIT with PRONOUN dog. The first three
placeholders are *slots*, whose values are retained so that a match can be checked for consistency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.frames import Columns
from tillhouse.llm.stretches import CLAUSE_BOUNDARY, chunk_batch
from tillhouse.llm.texts import (
    DIGIT,
    Words,
    hash_windows,
    group_structs_by_text,
    offsets,
    mix_hash64,
)

# English number words, units of measure, common sentence starters that are not names, and
# gendered pronouns, which change when a name is substituted.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen half""".split()
)
UNIT_NAMES = (
    """millimetre millimeter centimetre centimeter metre meter kilometre kilometer yard
    mile milligram gram kilogram ton tonne ounce pound millilitre milliliter litre liter cup pint
    quart gallon second minute hour day week month year cent dollar euro degree watt volt joule
    newton""".split()
)
UNITS = [
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    *"inch inches foot feet percent yen".split(),
    *"mm cm m km ft mi mg g kg oz lb lbs ml l s min h mph".split(),
]
NAME_STOPWORDS = """a after all an and as at before but by calculate each every find for from given he
    her his how if in is it its of on she so that the their then there these they this to we what
    when where which while who why with you""".split()
PRONOUNS = "he her hers herself him himself his she".split()

LITERAL, NUMBER, UNIT, NAME, PRONOUN = range(5)
# The low bits of a slot value encode its type.
TYPE_MASK = 3

# ``start`` is the window's term offset in its text; ``covers`` holds each term's first word index.
ALL_WINDOWS_DDL = """n_words int, windows array<struct<
    hash: bigint, start: int, verbatim: boolean, covers: array<int>, slots: array<bigint>>>"""
CHOSEN_WINDOWS_DDL = (
    "windows array<struct<hash: bigint, start: int, slots: array<bigint>>>"
)


def all_windows(texts: pa.Array, width: int, shortest: int) -> Columns:
    """Return the word count and all windows of each text.

    A text with fewer than ``width`` terms yields one window, or none if under ``shortest`` terms.
    """
    words, window_batches = Words(texts), []
    for term_batch in _iter_term_batches(words):
        lengths = np.diff(term_batch.bounds)
        widths = np.where(lengths < shortest, 0, np.minimum(lengths, width))
        for window_width in {width, *widths[widths > 0].tolist()}:
            hashes = term_batch.hashes(window_width)
            starts = np.flatnonzero(
                widths[term_batch.owners[: len(hashes)]] == window_width
            )
            window_batches.append(term_batch.windows(starts, hashes, window_width))
    windows = _group_by_text(
        window_batches, len(texts), "hash", "start", "verbatim", "covers", "slots"
    )
    return {"n_words": np.diff(words.bounds), "windows": windows}


def chosen_windows(
    texts: pa.Array, widths: Sequence[int], choose: Callable[[np.ndarray], np.ndarray]
) -> Columns:
    """Return the windows of the given widths selected by ``choose``, which maps hashes to indices.

    A window in the overlap between two chunks of a long text may be returned twice.
    """
    window_batches, term_batches, prev_rows = [], [], None
    for rows, chunk in chunk_batch(texts, CLAUSE_BOUNDARY):
        current = _iter_term_batches(Words(chunk))
        if rows == prev_rows:
            current = (
                new.after(old, max(widths) - 1)
                for new, old in zip(current, term_batches, strict=True)
            )
        term_batches, prev_rows = list(current), rows
        for term_batch, width in product(term_batches, widths):
            hashes = term_batch.hashes(width)
            window_batches.append(
                term_batch.windows(choose(hashes), hashes, width, rows.start)
            )
    return {
        "windows": _group_by_text(window_batches, len(texts), "hash", "start", "slots")
    }


class _TermBatch(NamedTuple):
    """A tokenized batch. Text ``i`` starts at ``bounds[i]``; the other arrays are indexed by term.

    For a chunk of a long text, ``skipped`` is the offset of its first term within that text.
    """

    verbatim: bool
    bounds: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray
    types: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    skipped: int = 0

    def after(self, previous: _TermBatch, overlap: int) -> _TermBatch:
        """Return this chunk with the last ``overlap`` terms of the previous chunk prepended."""
        tail_start = max(len(previous.terms) - overlap, 0)
        merged = {
            name: np.concatenate(
                [getattr(previous, name)[tail_start:], getattr(self, name)]
            )
            for name in ("owners", "first_words", "types", "terms", "values")
        }
        return self._replace(skipped=previous.skipped + tail_start, **merged)

    def hashes(self, width: int) -> np.ndarray:
        return hash_windows(self.terms, width).view(np.int64)

    def windows(
        self, starts: np.ndarray, hashes: np.ndarray, width: int, row_offset: int = 0
    ) -> pa.RecordBatch:
        """Build the windows at the given term indices, dropping any that cross a text boundary."""
        starts = starts[self.owners[starts] == self.owners[starts + width - 1]]
        num_placeholders = (
            self.types[starts[:, None] + np.arange(width)] != LITERAL
        ).sum(axis=1)
        # A template with no placeholders duplicates the verbatim window; too many match any table.
        starts = starts[
            self.verbatim | (num_placeholders > 0) & (2 * num_placeholders <= width + 2)
        ]
        spans = starts[:, None] + np.arange(width)
        text_starts = self.bounds[self.owners[starts]]
        word_indices = (
            self.first_words[spans] - self.first_words[text_starts, None]
        ).astype(np.int32)
        is_slot = np.isin(self.types[spans], (NUMBER, UNIT, NAME))
        slots = spans[is_slot]
        values = self.values[slots].view(np.int64) & ~TYPE_MASK | self.types[slots]
        return pa.record_batch(
            {
                "owner": row_offset + self.owners[starts],
                "hash": hashes[starts],
                "start": (self.skipped + starts - text_starts).astype(np.int32),
                "verbatim": np.full(len(starts), self.verbatim),
                "covers": pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1) * width, word_indices.ravel()
                ),
                "slots": pa.ListArray.from_arrays(offsets(is_slot.sum(axis=1)), values),
            }
        )


def _iter_term_batches(words: Words) -> Iterable[_TermBatch]:
    hashes = words.hashes
    word_indices = np.arange(len(words.hashes))
    literal_types = np.full(len(hashes), LITERAL, np.uint8)
    yield _TermBatch(
        True, words.bounds, words.owners, word_indices, literal_types, hashes, hashes
    )

    types = _classify_words(words)
    first_words = np.delete(word_indices, _find_continuations(words, types))
    types = types[first_words]
    values = np.add.reduceat(hashes, first_words)
    placeholders = mix_hash64(np.arange(PRONOUN + 1, dtype=np.uint64))
    terms = np.where(types == LITERAL, values, placeholders[types])
    bounds = np.searchsorted(first_words, words.bounds)
    yield _TermBatch(
        False, bounds, words.owners[first_words], first_words, types, terms, values
    )


def _classify_words(words: Words) -> np.ndarray:
    starts_upper, ends_upper = words.capitals()
    types = np.full(len(words.hashes), LITERAL, np.uint8)
    types[starts_upper & ~ends_upper & ~words.among(NAME_STOPWORDS)] = NAME
    types[words.among(PRONOUNS)] = PRONOUN
    types[words.among(UNITS)] = UNIT
    types[
        (words.characters.kinds[words.starts] == DIGIT) | words.among(NUMBER_WORDS)
    ] = NUMBER
    return types


def _find_continuations(words: Words, types: np.ndarray) -> np.ndarray:
    """Return the indices of words that continue a name or number after a single space or hyphen."""
    idx = (
        np.flatnonzero((types[1:] == types[:-1]) & np.isin(types[1:], (NUMBER, NAME)))
        + 1
    )
    gaps = words.starts[idx] - 1
    is_separator = np.isin(words.characters.points[gaps], (ord(" "), ord("-")))
    return idx[
        is_separator
        & (words.ends[idx - 1] == gaps)
        & (words.owners[idx - 1] == words.owners[idx])
    ]


def _group_by_text(
    batches: list[pa.RecordBatch], texts: int, *fields: str
) -> pa.ListArray:
    rows = pa.concat_batches(batches).sort_by("owner")
    return group_structs_by_text(
        rows["owner"].to_numpy(), texts, **{name: rows[name] for name in fields}
    )
