"""Tests for the ordinal regression quality model on synthetic five-grade ratings and held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tillhouse.llm import corpus, quality, queries
from tillhouse.llm.frames import sample_labelled_texts
from tillhouse.llm.quality import rate_quality
from tillhouse.session import create_summary_df

GRADES = (1, 2, 3, 5, 8)


def make_ratings_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id bigint, grade int")


def graded_text(n):
    """Generate corrupted text in which lower grades have more words uppercased and suffixed with "!!"."""
    rng = random.Random(n)
    corruption_rate = 0.8 - 0.2 * (n % 5)
    return " ".join(
        f"{word.upper()}!!" if rng.random() < corruption_rate else word
        for word in prose(n, 150).split()
    )


@pytest.fixture(scope="module")
def graded(spark):
    docs = make_documents_df(spark, map(graded_text, range(700)))
    ratings = [*((n, GRADES[n % 5]) for n in range(500)), (500, None), (None, 1)]
    return docs.where("doc_id >= 500"), quality.fit(
        docs, make_ratings_df(spark, ratings)
    )


def test_model_has_increasing_thresholds_and_predicts_held_out_grades(graded):
    held_out_df, model = graded
    assert tuple(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    predictions = rate_quality(held_out_df, model, min_grade=3).toPandas()
    true_grades = np.array(GRADES)[predictions["doc_id"] % 5]
    assert np.abs(predictions["expected_grade"] - true_grades).mean() < 0.3
    assert (predictions["keep"] == (true_grades >= 3)).mean() > 0.97


def test_tail_probabilities_are_monotonic_and_consistent_with_expected_grade(graded):
    held_out_df, model = graded
    predictions = [
        rate_quality(held_out_df, model, grade).toPandas() for grade in (*GRADES, 9)
    ]
    tail_probs = np.array([pdf["tail_probability"] for pdf in predictions])
    grade_probs = -np.diff(tail_probs, axis=0)
    assert (
        (tail_probs[0] == 1).all()
        and (tail_probs[-1] == 0).all()
        and (grade_probs >= 0).all()
    )
    assert np.array(GRADES) @ grade_probs == pytest.approx(
        predictions[0]["expected_grade"].to_numpy()
    )


def test_edge_case_rows_are_preserved_and_blank_texts_get_lowest_grade(spark, graded):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "keep", "computed"
    )
    predictions = rate_quality(docs, graded[1], min_grade=2).collect()
    assert [(row.doc_id, row.text) for row in predictions] == make_edge_case_rows()
    assert {
        (row.expected_grade, row.keep, row.computed) for row in predictions[:3]
    } == {(1, 0, "mine")}
    assert (
        all(row.keep for row in predictions[-5:]) and predictions[-2] == predictions[-3]
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents_df(
        spark, [*((1, prose(n)) for n in range(30)), (2, "same"), (3, "same")]
    )

    def collect_sample(*ratings):
        return sample_labelled_texts(
            docs, make_ratings_df(spark, ratings), "grade", 5, "doc_id", "text"
        ).collect()

    assert len(collect_sample((1, 0))) == 5
    assert [(row.text, row.label) for row in collect_sample((2, 0), (3, 1))] == [
        ("same", 1)
    ]


@pytest.mark.parametrize(
    ("known", "expected"), [([], (None, True)), ([(0, 1)], (1, False))]
)
def test_rate_quality_handles_fewer_than_two_training_grades(spark, known, expected):
    docs = make_documents_df(spark, ["some text"])
    (row,) = rate_quality(
        docs, quality.fit(docs, make_ratings_df(spark, known)), min_grade=2
    ).collect()
    assert (row.expected_grade, row.keep) == expected


def test_quality_grades_handles_empty_corpus(spark, tmp_path):
    assert queries.quality_grades(spark, write_corpus(spark, tmp_path)).collect() == []


def test_rejects_junk_and_keeps_clean_documents_in_held_out_set(spark, large_dir):
    held_out_df = corpus.read_corpus_table(spark, large_dir, "labels").where(
        corpus.held_out()
    )
    predictions = (
        queries.quality_grades(spark, large_dir).join(held_out_df, "doc_id").toPandas()
    )
    keep_rates = predictions.groupby("quality")["keep"].mean()
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.995
