"""Toxicity scoring with a weighted finite-state clause grammar.

A lexicon maps tokens to word classes, and ``clause_grammar`` matches and weights the clauses.
Matches are combined with a noisy-OR model, so the score is 1 - exp(-sum of their weights). The
default lexicon is English. ``fit`` learns additional toxic stems in any language from labelled
documents, and fits the weights of all entries.

Surrounding non-toxic text does not lower the score of an abusive clause. The exception is a learned
stem that may have benign uses, which any long text would contain: it is weighted by its density,
unless the labels show that an isolated occurrence is also toxic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    log,
    lower,
    split,
    when,
)

from tillhouse.llm import clause_grammar as grammar
from tillhouse.llm.frames import (
    Columns,
    sample_labelled_texts,
    sanitize_text,
    with_arrow_columns,
)
from tillhouse.llm.stretches import CLAUSE_BOUNDARY, chunk_batch
from tillhouse.llm.texts import Words, hash_words, group_structs_by_text

THRESHOLD = 0.5
MAX_EXAMPLES = 20_000

# English words grouped by grammar word class.
INSULTS = """asshole bastard bitch clown coward cretin degenerate dickhead disgusting dumb dumbass
    fool freak idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic prick
    scum scumbag slut stupid trash twat vermin whore worthless""".split()
VIOLENCE = (
    "behead die hurt kill lynch murder punch rape shoot stab strangle torture".split()
)
FUNCTION_WORDS = {
    grammar.INTENSIFIER: "absolute bloody complete damn filthy fucking such total utter".split(),
    grammar.INTENT: "deserve deserves going gonna hope i'll must shall should we'll will".split(),
    grammar.TARGET: """he he's her him she she's them they they're u ur you you're your yourself
        yourselves""".split(),
    grammar.NEGATION: """ain't aren't didn't doesn't don't hardly isn't never no nobody not
        shouldn't wasn't weren't won't wouldn't""".split(),
    grammar.SPEAKER: "i i've we we've".split(),
    grammar.REPORT: """alleged called claimed claims quoted reported said says shouted testified
        told wrote yelled""".split(),
}
CLAUSE_MARKS = ".!?;\n"
CLAUSE_OPENERS = ["although", "but", "however"]

# Lexicon entries with this suffix match whole words; all other entries match as prefixes.
WORD_END = "$"

_FIRST_WEIGHT, _GREATEST_WEIGHT = 0.3, 3.0
_DENSITY_WORDS = 100
_STEM_LENGTHS = range(4, 11)
# Candidate stems need a minimum count in toxic text and a minimum toxic-to-clean frequency ratio.
_CANDIDATES, _LEAST_USES, _LEAST_ODDS = 5000, 3, 8
# Minimum log-likelihood gain for a candidate to be selected.
_MIN_GAIN = 7.0
# Extra gain required to weight a stem per match, regardless of text length, instead of by density.
_PRESENCE_PENALTY = 0.5


class LexiconWeight(NamedTuple):
    """A lexicon entry's weight per match and per unit of density (matches per 100 words)."""

    per_match: float
    per_density: float = 0.0


def _build_english_lexicon() -> dict[str, LexiconWeight]:
    return {
        word + WORD_END: LexiconWeight(_FIRST_WEIGHT) for word in (*INSULTS, *VIOLENCE)
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights, plus the background weight that applies even when nothing matches."""

    weights: Mapping[str, LexiconWeight] = field(default_factory=_build_english_lexicon)
    background: float = 0.01
    clauses: grammar.Transducer = field(
        default_factory=grammar.clause_grammar, repr=False
    )

    def matches(self, texts: pa.Array) -> pd.DataFrame:
        """Return the ``text``, ``clause``, ``entry``, ``factor`` and ``density`` of each match."""
        chunk_matches = []
        word_counts = np.zeros(len(texts), np.int64)
        for row_slice, chunk in chunk_batch(texts, CLAUSE_BOUNDARY):
            words = Words(chunk)
            chunk_matches.append(
                self._matches(words, row_slice.start, word_counts.sum())
            )
            word_counts[row_slice] += np.diff(words.bounds)
        matches = pd.concat(chunk_matches, ignore_index=True)
        length_norm = np.maximum(word_counts[matches["text"]] / _DENSITY_WORDS, 1)
        return matches.assign(density=matches["factor"] / length_norm)

    def _matches(
        self, words: Words, text_offset: int, clause_offset: int
    ) -> pd.DataFrame:
        word_idx, entry_ids = _match_lexicon(words, list(self.weights))
        clause_starts = _find_clause_boundaries(words)
        clause_ids = np.searchsorted(clause_starts, word_idx, side="right") - 1

        symbols = np.full(len(words.hashes), grammar.OTHER, np.uint8)
        symbols[word_idx] = grammar.INSULT
        word_classes = {
            word: symbol for symbol, terms in FUNCTION_WORDS.items() for word in terms
        }
        word_classes |= dict.fromkeys(VIOLENCE, grammar.VIOLENCE)
        indexer = pd.Index(hash_words(list(word_classes))).get_indexer(words.hashes)
        symbols[indexer >= 0] = np.array(list(word_classes.values()))[
            indexer[indexer >= 0]
        ]

        # Only run the transducer on clauses with a lexicon word, since no others can match.
        factors = np.zeros(len(symbols))
        for clause_id in np.unique(clause_ids):
            span = slice(*clause_starts[clause_id : clause_id + 2])
            factors[span] = self.clauses.match(symbols[span].tolist())
        locations = {
            "text": text_offset + words.owners[word_idx],
            "clause": clause_offset + clause_ids,
        }
        return pd.DataFrame(
            {**locations, "entry": entry_ids, "factor": factors[word_idx]}
        )[factors[word_idx] > 0]

    def score(self, texts: pa.Array) -> Columns:
        matches = self.matches(texts)
        weights = np.array(list(self.weights.values()))[matches["entry"]]
        weights = (weights * matches[["factor", "density"]].to_numpy()).sum(axis=1)
        score = -np.expm1(
            -self.background - np.bincount(matches["text"], weights, len(texts))
        )
        clause_counts = np.bincount(
            matches.drop_duplicates("clause")["text"], minlength=len(texts)
        )
        return {
            "toxicity": score,
            "is_toxic": score >= THRESHOLD,
            "matched_clauses": clause_counts,
        }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``is_toxic`` (score >= 0.5) and ``matched_clauses`` columns.

    Scoring uses only the text, without truncation. Null or empty text gets the model's background
    score. All rows are preserved, including duplicates. Existing columns with these names are
    replaced; all others are kept.
    """
    output_schema = "toxicity double, is_toxic boolean, matched_clauses bigint"
    return with_arrow_columns(
        docs, sanitize_text(text_column), model.score, output_schema
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Learn stems and weights from at most ``max_examples`` documents labelled 0 or 1.

    Stem counting and grammar matching run in Spark; only matches for the top candidates are
    collected to the driver for feature selection. Returns the default English model unless both
    classes are present.
    """
    labels = labels.withColumn(label_column, col(label_column).cast("int"))
    examples = sample_labelled_texts(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    toxic_share_sql = (
        "try_divide(sum(label * (length(text) + 1)), sum(length(text) + 1))"
    )
    base_model = ToxicityModel()
    toxic_share = examples.selectExpr(toxic_share_sql).first()[0]
    if toxic_share in (None, 0, 1):
        return base_model
    entries = list(
        dict.fromkeys(
            [*base_model.weights, *_find_candidate_stems(examples, toxic_share)]
        )
    )
    candidate_model = replace(
        base_model, weights=dict.fromkeys(entries, LexiconWeight(0.0))
    )

    def extract_features(texts: pa.Array) -> Columns:
        sums = (
            candidate_model.matches(texts)
            .groupby(["text", "entry"], as_index=False)
            .sum()
        )
        fields = {
            name: sums[name].to_numpy() for name in ("entry", "factor", "density")
        }
        return {
            "found": group_structs_by_text(
                sums["text"].to_numpy(), len(texts), **fields
            )
        }

    output_schema = (
        "found array<struct<entry: bigint, factor: double, density: double>>"
    )
    features = with_arrow_columns(
        examples, col("text"), extract_features, output_schema
    ).select("turn", "label", "found")
    estimator = _NoisyOr(
        features.toArrow().sort_by("turn"), len(entries), len(base_model.weights)
    )
    while estimator.add_best_entry():
        estimator.refit()
    fitted = zip(entries, estimator.weights.reshape(-1, 2).tolist(), strict=True)
    weights = {entry: LexiconWeight(*pair) for entry, pair in fitted if any(pair)}
    return replace(base_model, weights=weights, background=estimator.background)


def _find_candidate_stems(examples: DataFrame, toxic_share: float) -> list[str]:
    """Return the words and prefixes most strongly associated with toxic documents."""
    words = array_distinct(split(lower("text"), r"\P{L}+"))
    count_aggs = [F.sum("toxic").alias("toxic"), F.sum("all").alias("all")]
    occurrences = examples.select(explode(words), "label", lit(1)).toDF(
        "word", "toxic", "all"
    )
    prefixes = (
        when(F.length("word") >= n, left("word", lit(n))) for n in _STEM_LENGTHS
    )
    stem = explode(array(concat("word", lit(WORD_END)), *prefixes))
    stems = (
        occurrences.where("word != ''")
        .groupBy("word")
        .agg(*count_aggs)
        .withColumn("stem", stem)
    )
    stems = stems.dropna().groupBy("stem").agg(*count_aggs)
    toxic_rate = col("toxic") / col("all")
    min_rate = _LEAST_ODDS * toxic_share / (_LEAST_ODDS * toxic_share + 1 - toxic_share)
    candidates = stems.where((col("toxic") >= _LEAST_USES) & (toxic_rate >= min_rate))
    top_stems = candidates.orderBy(
        desc(col("toxic") * log(toxic_rate / toxic_share)), "stem"
    ).limit(_CANDIDATES)
    # Sort longest first: among stems that match the same documents, selection picks the first.
    return sorted(
        (row.stem for row in top_stems.collect()), key=lambda stem: (-len(stem), stem)
    )


class _NoisyOr:
    """Noisy-OR estimator with greedy forward feature selection.

    Each entry has two adjacent elements in ``weights``: its per-match and its density weight.
    """

    def __init__(self, seen: pa.Table, num_entries: int, given: int):
        matches = seen["found"].combine_chunks()
        self._toxic = seen["label"].to_numpy() > 0
        text_idx = pc.list_parent_indices(matches).to_numpy()
        entry_idx, factor, density = (
            column.to_numpy() for column in matches.flatten().flatten()
        )
        self._text = np.r_[text_idx, text_idx]
        self._entry = np.r_[2 * entry_idx, 2 * entry_idx + 1]
        self._factor = np.r_[factor, density]
        self.weights = np.zeros(2 * num_entries)
        self.weights[: 2 * given : 2] = _FIRST_WEIGHT
        self.background = float(self._toxic.mean())
        self.refit()

    def refit(self) -> None:
        """Refit by expectation-maximisation, weakly regularised towards the initial weight."""
        feature_totals = self._per_entry(self._factor)
        for _ in range(60):
            posterior_scale = self._toxic / -np.expm1(-self._evidence())
            expected_counts = self.weights * self._per_entry(
                self._factor * posterior_scale[self._text]
            )
            fitted = np.minimum(
                (expected_counts + 0.2 * _FIRST_WEIGHT) / (feature_totals + 0.2),
                _GREATEST_WEIGHT,
            )
            self.weights = np.where(self.weights > 0, fitted, 0.0)
            self.background = float(self.background * posterior_scale.sum() + 1) / (
                len(posterior_scale) + 1
            )

    def add_best_entry(self) -> bool:
        evidence = self._evidence()[self._text]
        is_toxic = self._toxic[self._text]
        weight_grid, gains = (0.1, 0.5, 2.5), []
        for weight in weight_grid:
            delta = weight * self._factor
            log_ratio = np.log(np.expm1(-evidence - delta) / np.expm1(-evidence))
            gains.append(
                self._per_entry(np.where(is_toxic, log_ratio, -delta))
                * (self.weights == 0)
            )
            gains[-1][::2] -= _PRESENCE_PENALTY
        grid_idx, feature_idx = np.unravel_index(np.argmax(gains), np.shape(gains))
        if gains[grid_idx][feature_idx] >= _MIN_GAIN:
            self.weights[feature_idx] = weight_grid[grid_idx]
        return gains[grid_idx][feature_idx] >= _MIN_GAIN

    def _evidence(self) -> np.ndarray:
        weighted = self.weights[self._entry] * self._factor
        return self.background + np.bincount(self._text, weighted, len(self._toxic))

    def _per_entry(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._entry, values, len(self.weights)).astype(float)


def _match_lexicon(words: Words, entries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and entry index of every lexicon match, as parallel arrays."""
    codes, unique_hashes = pd.factorize(words.hashes)
    representative_idx = np.empty(len(unique_hashes), np.intp)
    representative_idx[codes] = np.arange(len(codes))
    starts = words.starts[representative_idx]
    ends = words.ends[representative_idx]
    lexicon = pd.DataFrame(
        {
            "hash": hash_words([entry.removesuffix(WORD_END) for entry in entries]),
            "length": [
                0 if entry.endswith(WORD_END) else len(entry) for entry in entries
            ],
        }
    ).reset_index(names="entry")
    matches = []
    for length, group in lexicon.groupby("length"):
        hashes = (
            words.hash_spans(starts, np.minimum(starts + length, ends))
            if length
            else unique_hashes
        )
        matched_codes = np.flatnonzero(pd.Index(hashes).isin(group["hash"]))
        matches.append(
            pd.DataFrame({"code": matched_codes, "hash": hashes[matched_codes]}).merge(
                group
            )
        )
    matches = pd.concat(matches)
    word_idx = np.flatnonzero(np.isin(codes, matches["code"]))
    pairs = pd.DataFrame({"at": word_idx, "code": codes[word_idx]}).merge(matches)
    return pairs["at"].to_numpy(), pairs["entry"].to_numpy()


def _find_clause_boundaries(words: Words) -> np.ndarray:
    """Return the word offset of each clause start, followed by the last clause's end offset."""
    delimiters = words.characters.find(CLAUSE_MARKS)
    next_word_idx = np.searchsorted(words.starts, delimiters)
    between_words = next_word_idx == np.searchsorted(
        words.ends, delimiters, side="right"
    )
    opener_idx = np.flatnonzero(words.among(CLAUSE_OPENERS))
    return np.unique(
        np.concatenate([words.bounds, next_word_idx[between_words], opener_idx])
    )
