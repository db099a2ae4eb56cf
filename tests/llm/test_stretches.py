"""Chunked text processing must match unchunked results while using far less memory.

The insults in this module are synthetic test data.
"""

import random
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose
from tillhouse.llm import quality, simhash, stretches
from tillhouse.llm.question_templates import chosen_windows
from tillhouse.llm.toxicity import ToxicityModel, LexiconWeight

WORDS = "you idiot not said will kill but Mary Jane two 3.5 km she it's the the é漢 😀 --".split()
SEPARATORS = [
    *" " * 8,
    "  ",
    "-",
    ", ",
    ". ",
    "! ",
    "\n",
    " \n\n",
    "\r\n",
    "\xa0 ",
    "\x1c ",
]


def every_window(texts):
    windows = chosen_windows(texts, [5, 8], lambda hashes: np.arange(len(hashes)))[
        "windows"
    ]
    return {
        "windows": [
            sorted(set(map(str, text_windows))) for text_windows in windows.to_pylist()
        ]
    }


@pytest.fixture(scope="module")
def kernels(vocabulary):
    weights = np.random.default_rng(1).integers(-4, 5, 2**16).astype(float)
    quality_model = quality.QualityModel(np.arange(3.0), np.array([-1.0, 1.0]), weights)
    return {
        "ids": vocabulary.encode,
        "simhash": partial(simhash._compute_simhashes, shingle_words=3),
        "toxicity": ToxicityModel(
            {"idiot$": LexiconWeight(0.01, 0.02), "kill$": LexiconWeight(0.01)}
        ).score,
        "grades": partial(quality_model.rate, min_grade=1, min_probability=0.5),
        "features": quality._build_feature_rows,
        "windows": every_window,
        "suspects": partial(
            chosen_windows, widths=[8], choose=lambda hashes: np.arange(0)
        ),
    }


@pytest.mark.parametrize(
    "name", ["ids", "simhash", "toxicity", "grades", "features", "windows"]
)
@pytest.mark.parametrize("size", [1, 90])
def test_chunking_does_not_change_results(kernels, monkeypatch, name, size):
    rng = random.Random(size)
    lengths = [300, 0, 2, 3, 150, 150, 1, 9, 40]
    texts = [
        "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(n))
        for n in lengths
    ]
    batch = pa.array([*texts, *EDGE_CASE_TEXTS[1:]])

    def run_kernel():
        return {
            column: pa.array(values).to_pylist()
            for column, values in kernels[name](batch).items()
        }

    expected = run_kernel()
    monkeypatch.setattr(stretches, "STRETCH_CHARACTERS", size)
    assert run_kernel() == expected


@pytest.mark.parametrize("name", ["ids", "simhash", "toxicity", "grades", "suspects"])
def test_peak_memory_is_a_small_multiple_of_input_size(kernels, monkeypatch, name):
    monkeypatch.setattr(stretches, "STRETCH_CHARACTERS", 2**15)
    batch = pa.array([f"{prose(1)}.\n" * 4000])
    tracemalloc.start()
    try:
        kernels[name](batch)
        assert tracemalloc.get_traced_memory()[1] < 8 * batch.nbytes
    finally:
        tracemalloc.stop()
