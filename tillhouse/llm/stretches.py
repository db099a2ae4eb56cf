"""Split very long texts into chunks to limit the size of an operator's intermediate arrays.

These arrays use up to fifty times the memory of the text. Each operator specifies a boundary where
splitting does not affect its output, and merges the per-chunk results for the whole text.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH_CHARACTERS = 2**20

WORD_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")
CLAUSE_BOUNDARY = re.compile(r"(?<=[.!?;]) |\n")


def chunk_text(text: str, boundary: re.Pattern) -> Iterator[str]:
    """Yield chunks, splitting just before the first ``boundary`` past the target chunk size.

    If there is no such boundary, the remaining text is yielded as one chunk.
    """
    start = 0
    while match := boundary.search(text, start + STRETCH_CHARACTERS):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def chunk_batch(
    texts: pa.Array, boundary: re.Pattern
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` for each run of regular texts and each chunk of a long text."""
    next_row = 0
    for row in np.flatnonzero(
        pc.binary_length(texts).to_numpy() > STRETCH_CHARACTERS
    ).tolist():
        if next_row < row:
            yield slice(next_row, row), texts[next_row:row]
        next_row = row + 1
        for chunk in chunk_text(texts[row].as_py(), boundary):
            yield slice(row, next_row), pa.array([chunk])
    if next_row < len(texts) or not next_row:
        yield slice(next_row, len(texts)), texts[next_row:]
