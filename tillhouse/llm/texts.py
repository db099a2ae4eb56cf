"""Flat character and word arrays for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SYMBOL, SPACE, LETTER, DIGIT = range(4)

_HASH_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = r"[\t-\r\x85\pZ]"


class Characters:
    """The concatenated code points of all texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        joined = "".join(texts.to_pylist())
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        self.bounds = offsets(pc.utf8_length(texts).to_numpy())
        self._alphabet = np.union1d(
            np.arange(128), pd.unique(self.points[self.points > 127])
        )
        self.kinds = self.table(_classify_chars).take(self.points)

    def table(self, mapper: Callable[[list[str]], np.ndarray]) -> np.ndarray:
        """Map the batch's characters with ``mapper`` into a lookup table indexed by code point."""
        values = mapper([chr(code_point) for code_point in self._alphabet])
        lookup = np.zeros(self._alphabet[-1] + 1, values.dtype)
        lookup[self._alphabet] = values
        return lookup

    def find(self, characters: str) -> np.ndarray:
        """Return the positions where any of the given characters occur."""
        return np.flatnonzero(
            np.logical_or.reduce([self.points == ord(c) for c in characters])
        )

    def edges(self) -> np.ndarray:
        """Return a mask of text boundaries, including the position after the last character."""
        is_boundary = np.zeros(len(self.points) + 1, bool)
        is_boundary[self.bounds] = True
        return is_boundary


class Words:
    """Alphanumeric tokens with case-insensitive 64-bit hashes.

    "isn't" and "1,250.5" are one word each. Word ``w`` spans ``starts[w]:ends[w]`` and belongs to
    text ``owners[w]``; text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.characters = characters = Characters(texts)
        kinds = characters.kinds
        is_boundary = characters.edges()
        in_word = np.pad(kinds >= LETTER, 1)
        for punctuation, kind in (("'’", LETTER), (".,", DIGIT)):
            idx = characters.find(punctuation)
            idx = idx[~is_boundary[idx] & ~is_boundary[idx + 1]]
            in_word[idx[(kinds[idx - 1] == kind) & (kinds[idx + 1] == kind)] + 1] = True
        self.starts = np.flatnonzero(in_word[1:] & (is_boundary | ~in_word[:-1]))
        self.ends = np.flatnonzero(in_word[:-1] & (is_boundary | ~in_word[1:]))
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self.owners = owners(self.bounds)

        self._powers = np.full(len(kinds) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros_like(self._powers)
        characters.table(_casefold_chars).take(
            characters.points, out=self._sums[1:], mode="clip"
        )
        np.cumsum(np.multiply(self._sums, self._powers, out=self._sums), out=self._sums)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent polynomial hashes of the given character spans."""
        last = len(self._powers) - 1
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[last - starts]
        return mix_hash64(aligned * np.uint64(pow(_HASH_BASE, -last, 2**64)))

    def capitals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: words whose first character is uppercase, and words whose last is."""
        is_upper = self.characters.table(
            lambda alphabet: np.array([c.isupper() for c in alphabet])
        )
        code_points = self.characters.points
        return is_upper[code_points[self.starts]], is_upper[code_points[self.ends - 1]]

    def among(self, vocabulary: Sequence[str]) -> np.ndarray:
        """Return a mask of the words that are in ``vocabulary``."""
        return pd.Index(self.hashes).isin(hash_words(vocabulary))


def hash_words(strings: Sequence[str]) -> np.ndarray:
    """Hash each string the way ``Words`` hashes a word or word prefix."""
    words = Words(pa.array(strings, pa.string()))
    return words.hash_spans(words.characters.bounds[:-1], words.characters.bounds[1:])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[offset : offset + num_windows]
    return mix_hash64(combined)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer that diffuses each input bit across all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


def offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def group_structs_by_text(
    sorted_text_ids: np.ndarray, count: int, **fields
) -> pa.ListArray:
    """Group the field arrays into one list of structs for each of ``count`` texts."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_text_ids, np.arange(count + 1)), structs
    )


def _classify_chars(alphabet: list[str]) -> np.ndarray:
    characters = pa.array(alphabet)
    masks = {
        LETTER: pc.utf8_is_alpha(characters),
        DIGIT: pc.utf8_is_numeric(characters),
        SPACE: pc.match_substring_regex(characters, _WHITE_SPACE),
    }
    return np.select(list(map(np.asarray, masks.values())), list(masks), SYMBOL).astype(
        np.uint8
    )


def _casefold_chars(alphabet: list[str]) -> np.ndarray:
    return np.array(
        [ord(c.replace("’", "'").casefold()[0]) for c in alphabet], np.uint64
    )
