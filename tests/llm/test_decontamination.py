"""Tests that copied and reparameterised benchmark items are detected without false positives."""

import re

import pytest

from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import read_rows
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    OverlapThresholds,
    mark_contaminated,
    find_matching_windows,
)
from tillhouse.operators import frames
from tillhouse.session import create_summary_df

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market while {b} rides {y} {unit} along the river. "
    "How much farther than {c} does {d} travel before they meet?"
)
ORIGINAL_PARAMS = {
    "a": "Mira",
    "b": "Tomas",
    "c": "Mira",
    "d": "Tomas",
    "x": 3,
    "y": 12,
    "unit": "miles",
}
ALTERNATE_PARAMS = {
    "a": "Ravi",
    "b": "Élise",
    "c": "Ravi",
    "d": "Élise",
    "x": 2.5,
    "y": "ten",
    "unit": "km",
}
ITEM = QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS)
SHORT_ITEM = "name the largest moon of saturn"


def make_benchmark_df(spark, *items):
    return create_summary_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_flags_only_copied_and_reparameterised_questions(
    spark, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    copied = ([7], False)
    reparameterised = ([7], True)
    clean = ([], False)
    cases = {
        ITEM: copied,
        ITEM.upper(): copied,
        ITEM.lower().replace(" ", " \n- "): copied,
        ITEM.replace("while", "and meanwhile"): copied,
        " ".join(ITEM.split()[5:19]): copied,
        f"{prose('before', 50_000)} {ITEM}": copied,
        QUESTION_TEMPLATE.format(**ALTERNATE_PARAMS): reparameterised,
        QUESTION_TEMPLATE.format(**ALTERNATE_PARAMS)
        + " "
        + QUESTION_TEMPLATE.format(
            **ALTERNATE_PARAMS | {"a": "Lu", "c": "Lu"}
        ): reparameterised,
        QUESTION_TEMPLATE.format(
            **ALTERNATE_PARAMS | {"a": "Ana Li", "c": "Ana Li", "y": "forty-two"}
        ): reparameterised,
        QUESTION_TEMPLATE.format(**ALTERNATE_PARAMS | {"c": "Noor", "d": "Jun"}): clean,
        QUESTION_TEMPLATE.format(
            **ALTERNATE_PARAMS | {"c": "Élise", "d": "Ravi"}
        ): clean,
        " ".join(ITEM.split()[:9]): clean,
        " ".join(reversed(ITEM.split())): clean,
        SHORT_ITEM.title(): ([8], False),
        f"{SHORT_ITEM} {ITEM}": ([7, 8], False),
        "yes it is": clean,
        " ".join(map(str, range(100, 140))): clean,
    }
    numeric_item = " ".join(map(str, range(20)))
    items = [
        (7, ITEM),
        (7, ITEM),
        (8, SHORT_ITEM),
        (9, "yes it is"),
        (10, numeric_item),
        (11, None),
    ]
    docs = make_documents_df(
        spark, [f"{prose(n)} {text} {prose(-n)}" for n, text in enumerate(cases, 1)]
    )
    marked_rows = (
        mark_contaminated(docs, make_benchmark_df(spark, *items))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_ids, row.reparameterised) for row in marked_rows] == list(
        cases.values()
    )
    assert all(row.contaminated == bool(row.item_ids) for row in marked_rows)
    assert marked_rows[0].matched_words == len(ITEM.split())


def test_detects_item_with_different_name_length_and_pronouns(spark):
    template = "{} sold {} bike because {} needed {} euros, so {} sister lent {} a scooter for work."
    item = template.format("Mary Jane Ott", "her", "she", "two hundred", "her", "her")
    variant = template.format("Tom", "his", "he", 75, "his", "him")
    marked_row = mark_contaminated(
        make_documents_df(spark, [variant]), make_benchmark_df(spark, (1, item))
    ).first()
    assert (marked_row.item_ids, marked_row.reparameterised) == ([1], True)


def test_prefix_shared_by_all_items_does_not_cause_join_explosion(spark):
    prefix = "read the passage below and then choose the best answer"
    benchmark_df = make_benchmark_df(
        spark, *((n, f"{prefix} {prose(n, 20)}") for n in range(200))
    )
    texts = [f"{prefix} {prose(7, 3)}", f"{prefix} {prose(8, 2)}"]
    docs = make_documents_df(
        spark, texts + [f"{prose(n)} {prefix}" for n in range(1000, 1200)]
    )
    assert (
        find_matching_windows(docs, benchmark_df, OverlapThresholds())
        .select("doc", "item")
        .distinct()
        .count()
        == 2
    )
    contaminated_df = mark_contaminated(docs, benchmark_df).filter("contaminated")
    assert contaminated_df.select("doc_id", "item_ids", "matched_words").collect() == [
        (0, [7], 13)
    ]


def test_edge_case_rows_are_preserved_and_flagged_by_text_only(spark):
    midpoint = len(ITEM.split()) // 2
    halves = [
        " ".join(part) for part in (ITEM.split()[1:midpoint], ITEM.split()[midpoint:-2])
    ]
    rows = [
        *make_edge_case_rows(),
        (51, ITEM),
        (None, ITEM),
        (None, ITEM),
        *enumerate(halves, 70),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(1), "contaminated", "found", "text_key"
    )
    marked_rows = mark_contaminated(
        docs, make_benchmark_df(spark, (None, ITEM), (2, ""))
    ).collect()
    assert [(row.doc_id, row.text) for row in marked_rows] == rows
    assert all(
        row.contaminated == (row.text == ITEM) and row.found == "mine"
        for row in marked_rows
    )


def test_mark_contaminated_handles_empty_input(spark):
    assert (
        mark_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, (1, ITEM))
        ).collect()
        == []
    )
    assert (
        not mark_contaminated(
            make_documents_df(spark, [ITEM]), make_benchmark_df(spark)
        )
        .first()
        .contaminated
    )


def test_corpus_contamination_matches_13_gram_overlap(spark, small_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    item_ngrams = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_rows(small_dir, "benchmark")
    }
    doc_ngrams = {
        row["doc_id"]: extract_ngrams(row["text"])
        for row in read_rows(small_dir, "documents")
    }
    expected = {
        doc_id: sorted(
            item_id
            for item_id in item_ngrams
            if item_ngrams[item_id] & doc_ngrams[doc_id]
        )
        for doc_id in doc_ngrams
    }
    actual_df = queries.benchmark_contamination(spark, small_dir).select(
        "doc_id", "item_ids"
    )
    assert any(expected.values()) and dict(actual_df.collect()) == expected
