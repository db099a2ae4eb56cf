"""Text quality classifier using ordinal (cumulative link) regression on graded ratings.

A linear model over hashed text features produces a score, and ordered thresholds convert it to
P(grade >= g) = sigmoid(score - threshold of g), as in McCullagh, "Regression Models for Ordinal
Data" (1980). These tail probabilities are used for filtering and give an expected grade to rank by.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from tillhouse.llm.frames import (
    Columns,
    sample_labelled_texts,
    sanitize_text,
    with_arrow_columns,
)
from tillhouse.llm.stretches import WORD_BOUNDARY, chunk_batch
from tillhouse.llm.texts import (
    DIGIT,
    SYMBOL,
    Words,
    group_structs_by_text,
    owners,
    mix_hash64,
)

MAX_EXAMPLES = 10_000

_FEATURE_BITS = 16
# Smoothing term for length normalization, so that very short texts count as weak evidence.
_PRIOR_WORDS = 4
_REGULARIZATION = 0.02
_STEPS, _REMEMBERED_STEPS = 80, 8


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending ``grades`` and one threshold between each adjacent pair."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def rate(
        self, texts: pa.Array, min_grade: float, min_probability: float
    ) -> Columns:
        weight_sums, token_counts = np.zeros((2, len(texts)))
        for text_idx, feature_idx, chunk_token_counts in _extract_features(texts):
            weight_sums += np.bincount(text_idx, self.weights[feature_idx], len(texts))
            token_counts += chunk_token_counts
        scores = np.where(
            token_counts > 0, weight_sums / (token_counts + _PRIOR_WORDS), -np.inf
        )
        tail_probs = _sigmoid(scores[:, None] - np.r_[self.thresholds, np.inf])
        tail_probs = np.hstack([np.ones((len(texts), 1)), tail_probs])
        min_grade_prob = tail_probs[:, np.searchsorted(self.grades, min_grade)]
        gaps = np.diff(self.grades, prepend=0.0)
        expected = (
            tail_probs[:, :-1] @ gaps
            if len(gaps)
            else pa.nulls(len(texts), pa.float64())
        )
        keep = min_grade_prob >= min_probability
        return {
            "expected_grade": expected,
            "tail_probability": min_grade_prob,
            "keep": keep,
        }


def rate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``keep``.

    ``keep`` is true when ``tail_probability >= min_probability``. Null, empty and blank texts get
    the lowest grade. A model trained on no ratings keeps every row and gives a null expected grade.
    All rows, including duplicates, and all columns are preserved; same-named columns are replaced.
    """
    rate_batch = partial(
        model.rate, min_grade=min_grade, min_probability=min_probability
    )
    output_schema = "expected_grade double, tail_probability double, keep boolean"
    return with_arrow_columns(
        docs, sanitize_text(text_column), rate_batch, output_schema
    )


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    grade_column: str = "grade",
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the model by penalized maximum likelihood on up to ``max_examples`` numeric ratings.

    Sampling and feature extraction run in Spark on the full texts; only the feature counts are
    collected to the driver. Null ratings are dropped.
    """
    ratings = ratings.withColumn(grade_column, col(grade_column).cast("double"))
    examples = sample_labelled_texts(
        docs, ratings, grade_column, max_examples, id_column, text_column
    )
    output_schema = "features array<struct<feature: int, value: float>>"
    features_df = with_arrow_columns(
        examples, col("text"), _build_feature_rows, output_schema
    )
    sample = (
        features_df.filter(size("features") > 0)
        .select("turn", "label", "features")
        .toArrow()
    )
    sample = sample.sort_by("turn")
    grades, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << _FEATURE_BITS)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)

    cumulative_probs = np.bincount(labels).cumsum()[:-1] / len(labels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.r_[
        weights, initial_thresholds[0], np.log(np.diff(initial_thresholds))
    ]
    params = _minimize(
        _make_objective(sample["features"].combine_chunks(), labels), initial_params
    )
    return QualityModel(
        grades, _decode_thresholds(params[len(weights) :]), params[: len(weights)]
    )


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, each occurrence's text and feature index, and each text's token count.

    Features are tokens (words and symbols) and word shapes: case, length, and whether a word
    repeats the previous one. Shapes generalize to words and languages not seen in training.
    """
    prev_hash = np.zeros(1, np.uint64)
    prev_text_idx = np.full(1, -1)
    for rows, chunk in chunk_batch(texts, WORD_BOUNDARY):
        words = Words(chunk)
        word_text_idx = words.owners + rows.start
        hashes = np.r_[prev_hash, words.hashes]
        hash_text_idx = np.r_[prev_text_idx, word_text_idx]
        is_repeat = (hashes[1:] == hashes[:-1]) & (
            hash_text_idx[1:] == hash_text_idx[:-1]
        )
        prev_hash = hashes[-1:]
        prev_text_idx = hash_text_idx[-1:]

        symbols = np.flatnonzero(words.characters.kinds == SYMBOL)
        symbol_bounds = np.searchsorted(symbols, words.characters.bounds)
        text_idx = np.concatenate(
            [np.tile(word_text_idx, 3), owners(symbol_bounds) + rows.start]
        )
        token_counts = np.zeros(len(texts), np.int64)
        token_counts[rows] = np.diff(words.bounds) + np.diff(symbol_bounds)
        yield text_idx, _hash_features(words, is_repeat, symbols), token_counts


def _hash_features(
    words: Words, is_repeat: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return feature indices for words, word shapes, word lengths and symbols, in that order."""
    starts_upper, ends_upper = words.capitals()
    is_number = words.characters.kinds[words.starts] == DIGIT
    shapes = -1 - (starts_upper + 2 * ends_upper + 4 * is_number + 8 * is_repeat)
    lengths = -16 - np.minimum(words.ends - words.starts, 24)
    codes = np.concatenate([shapes, lengths, words.characters.points[symbols]]).view(
        np.uint64
    )
    features = np.concatenate([words.hashes, mix_hash64(codes)]) >> np.uint64(
        64 - _FEATURE_BITS
    )
    return features.view(np.int64)


def _build_feature_rows(texts: pa.Array) -> Columns:
    partial_counts = []
    token_counts = np.zeros(len(texts))
    for text_idx, feature_idx, chunk_token_counts in _extract_features(texts):
        partial_counts.append(
            np.unique(text_idx << _FEATURE_BITS | feature_idx, return_counts=True)
        )
        token_counts += chunk_token_counts
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    keys, inverse = np.unique(keys, return_inverse=True)
    text_idx, feature_idx = np.divmod(keys, 1 << _FEATURE_BITS)
    values = np.bincount(inverse, counts) / (token_counts[text_idx] + _PRIOR_WORDS)
    feature_idx = feature_idx.astype(np.int32)
    values = values.astype(np.float32)
    return {
        "features": group_structs_by_text(
            text_idx, len(texts), feature=feature_idx, value=values
        )
    }


def _decode_thresholds(params: np.ndarray) -> np.ndarray:
    """Decode thresholds from the first threshold and log gaps, which guarantees ascending order."""
    return np.cumsum(np.r_[params[0], np.exp(params[1:])])


def _make_objective(feature_rows: pa.Array, labels: np.ndarray) -> Callable:
    """Return a function mapping parameters (weights, then thresholds) to the loss and gradient."""
    feature_idx, values = (
        field.to_numpy() for field in feature_rows.flatten().flatten()
    )
    feature_idx, bounds = feature_idx.astype(np.intp), feature_rows.offsets.to_numpy()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, raw_cutpoints = np.split(params, [1 << _FEATURE_BITS])
        cutpoints = np.r_[-np.inf, _decode_thresholds(raw_cutpoints), np.inf]
        scores = np.add.reduceat(weights[feature_idx] * values, bounds[:-1])
        p_ge = _sigmoid(scores - cutpoints[labels])
        p_gt = _sigmoid(scores - cutpoints[labels + 1])
        likelihood = np.maximum(p_ge - p_gt, 1e-300)
        lower = p_ge * (1 - p_ge) / likelihood
        upper = p_gt * (1 - p_gt) / likelihood
        d_scores = np.repeat(p_ge + p_gt - 1, np.diff(bounds))
        d_weights = (
            np.bincount(feature_idx, d_scores * values, len(weights))
            + _REGULARIZATION * weights
        )
        d_cutpoints = np.bincount(labels, lower, len(cutpoints)) - np.bincount(
            labels + 1, upper, len(cutpoints)
        )
        d_raw = (
            np.cumsum(d_cutpoints[-2:0:-1])[::-1] * np.r_[1, np.exp(raw_cutpoints[1:])]
        )
        return (
            _REGULARIZATION / 2 * weights @ weights - np.log(likelihood).sum(),
            np.r_[d_weights, d_raw],
        )

    return objective


def _minimize(objective: Callable, x: np.ndarray) -> np.ndarray:
    """Minimize ``objective`` from ``x`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(x), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        for _ in range(20):
            new_loss, new_gradient = objective(x + direction)
            if new_loss < loss + 1e-4 * gradient @ direction:
                break
            direction /= 2
        else:
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        x = x + direction
        gradient = new_gradient
        improvement = loss - new_loss
        loss = new_loss
        if improvement < 1e-6 * loss:
            break
    return x


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
