"""Tests for the clause grammar on single clauses and the learned lexicon on held-out labels.

The insults and threats in this module are synthetic test data.
"""

import math
import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import read_rows
from tillhouse.llm import clause_grammar as grammar
from tillhouse.llm import corpus, queries, toxicity
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity
from tillhouse.session import create_summary_df


def make_labels_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id bigint, toxic int")


def test_composed_grammar_matches_sequential_transducers():
    rng = random.Random(7)
    composed = grammar.clause_grammar()
    factories = (grammar.insults, grammar.threats, grammar.targets, grammar.negations)
    cascade = [factory() for factory in (*factories, grammar.reported_speech)]
    for _ in range(2000):
        clause = rng.choices(range(grammar.ABUSE), k=rng.randrange(12))
        symbols, weights, final_weight = list(clause), [1.0] * len(clause), 1.0
        for transducer in cascade:
            state = transducer.start
            for i, symbol in enumerate(symbols):
                state, symbols[i], weight = transducer.arcs[state, symbol]
                weights[i] *= weight
            final_weight *= transducer.finals[state]
        expected = [
            final_weight * w * (s == grammar.ABUSE)
            for s, w in zip(symbols, weights, strict=True)
        ]
        assert composed.match(clause) == pytest.approx(expected)


def test_toxicity_depends_on_clause_context(spark):
    cases = {
        "You are an idiot.": True,
        "YOU’RE A MORON": True,
        "You are not an idiot.": False,
        "It isn't that you aren't stupid": True,
        "I am not sure. You idiot!": True,
        "Not bad, but you idiot": True,
        "The witness said you are an idiot.": False,
        "“You idiot,” he shouted.": False,
        "I said you are an idiot.": True,
        "I will kill you.": True,
        "I will never hurt you.": False,
        "You can kill the process.": False,
        "Take out the trash. You can rest then.": False,
        "The idiotproof scumble": False,
        f"{prose('before', 50_000)}. You utter scum": True,
    }
    scored_rows = score_toxicity(
        make_documents_df(spark, cases), ToxicityModel()
    ).collect()
    assert {row.text: row.is_toxic for row in scored_rows} == cases


def test_stems_learned_from_unknown_language_generalize_to_new_suffixes(spark):
    def make_text(n):
        return (
            f"{prose(n)} zorq{prose(-n, 1)} {prose(n + 999)}"
            if n % 4 == 0
            else prose(n, 120)
        )

    docs_df = make_documents_df(spark, map(make_text, range(300)))
    labels = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (200, None),
        (None, 1),
        (0, 1),
    ]
    scored_df = score_toxicity(
        docs_df, toxicity.fit(docs_df, make_labels_df(spark, labels), max_examples=150)
    )
    assert [row.doc_id for row in scored_df.filter("is_toxic").collect()] == list(
        range(0, 300, 4)
    )


def test_ambiguous_stem_is_scored_by_density(spark):
    def make_text(n, word_count, stem_count):
        return " ".join(
            [
                prose(n, word_count),
                *(f"zorq{suffix}" for suffix in prose(-n, stem_count).split()),
            ]
        )

    texts = [
        make_text(n, 100, 3) if n % 4 == 0 else make_text(n, 3000, n % 3)
        for n in range(120)
    ]
    docs_df = make_documents_df(
        spark, [*texts, make_text(120, 30_000, 9), make_text(121, 50, 2)]
    )
    model = toxicity.fit(
        docs_df, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(120)])
    )
    held_out_df = score_toxicity(docs_df.filter("doc_id >= 120"), model)
    assert [row.is_toxic for row in held_out_df.collect()] == [False, True]


def test_edge_case_rows_get_background_score_and_preserve_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "toxicity",
        "computed",
        "label",
        "id",
    )
    model = toxicity.fit(docs_df, make_labels_df(spark, [(n, 0) for n in range(60)]))
    assert model == ToxicityModel()
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [(row.doc_id, row.text) for row in scored_rows] == make_edge_case_rows()
    expected = (pytest.approx(-math.expm1(-model.background)), False, 0, "mine")
    for row in scored_rows:
        assert (
            row.toxicity,
            row.is_toxic,
            row.matched_clauses,
            row.computed,
        ) == expected


def test_labels_without_predictive_terms_only_increase_background_rate(spark):
    docs_df = make_documents_df(spark, [None, "a", "b"])
    model = toxicity.fit(docs_df, make_labels_df(spark, [(0, 1), (1, 0), (2, 0)]))
    assert (
        model.weights.keys() == ToxicityModel().weights.keys()
        and model.background > 0.1
    )


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    assert queries.toxicity_scores(spark, write_corpus(spark, tmp_path)).collect() == []


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir)
    rows = scored_df.join(
        corpus.read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out_rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = when(corpus.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    altered_labels = (
        corpus.read_corpus_table(spark, small_dir, "labels")
        .withColumn("toxic", flipped_label)
        .collect()
    )
    docs = [tuple(row.values()) for row in read_rows(small_dir, "documents")]
    altered_dir = write_corpus(spark, tmp_path, documents=docs, labels=altered_labels)
    assert corpus.fit_toxicity_model(spark, altered_dir) == corpus.fit_toxicity_model(
        spark, small_dir
    )
