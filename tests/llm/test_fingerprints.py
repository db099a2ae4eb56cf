"""Tests that the fingerprint match rate estimates weighted Jaccard similarity."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tillhouse.llm.fingerprints import damped_count, fingerprint, estimate_similarity

WEIGHTS = {
    "damped": (damped_count, lambda count: 1 + math.log(count)),
    "counts": (lambda count: count,) * 2,
    "fractions": (lambda count: count / 7,) * 2,
}


@pytest.mark.parametrize("weights", WEIGHTS)
def test_estimated_similarity_approximates_weighted_jaccard(spark, weights):
    (spark_weight_fn, python_weight_fn), num_samples = WEIGHTS[weights], 4096
    pairs = [
        ("a", "a a"),
        ("a " * 50, "a " * 49),
        ("a " * 20 + "b", "a " + "b " * 20),
        ("A a b b b c", "a b\tb d d"),
        (prose(1), f"{prose(1, 30)} {prose(1, 10)} {prose(2, 30)}"),
        ("a b", "c d"),
    ]
    docs = make_documents_df(spark, [text for pair in pairs for text in pair])
    fingerprints = dict(
        fingerprint(docs, samples=num_samples, weight=spark_weight_fn).collect()
    )
    similarity_columns = (
        estimate_similarity(lit(fingerprints[2 * n]), lit(fingerprints[2 * n + 1]))
        for n in range(len(pairs))
    )
    for pair, estimate in zip(
        pairs, spark.range(1).select(*similarity_columns).first(), strict=True
    ):
        term_counts = (Counter(text.lower().split()) for text in pair)
        left, right = (
            Counter({term: python_weight_fn(n) for term, n in counts.items()})
            for counts in term_counts
        )
        jaccard = (left & right).total() / (left | right).total()
        assert (
            abs(estimate - jaccard)
            <= 4 * math.sqrt(jaccard * (1 - jaccard) / num_samples) + 1e-3
        )


def test_fingerprint_preserves_rows_and_depends_only_on_terms(spark, capsys):
    rows = [*make_edge_case_rows(), (60, "WORDS\ntwo")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "term", "weight", "lane"
    )
    fingerprints_df = fingerprint(docs.repartition(3), keys=["doc_id", "text", "lane"])
    assert not uses_python_udf(fingerprints_df, capsys)
    actual_rows = fingerprints_df.filter("lane = 'mine'").collect()
    assert Counter((row.doc_id, row.text) for row in actual_rows) == Counter(rows)
    by_text = {row.text: row.fingerprint for row in actual_rows}
    assert (
        by_text[None] == by_text[""] == by_text[" \t\n"]
        and by_text["Two Words"] == by_text["WORDS\ntwo"]
    )
    assert len(set(by_text.values())) == len(by_text) - 3 and set(
        map(len, by_text.values())
    ) == {256}
    assert dict(fingerprint(docs.coalesce(1), keys=["text"]).collect()) == by_text


def test_prepartitioned_input_avoids_extra_shuffle(spark, capsys):
    docs = make_documents_df(spark, map(prose, range(9))).withColumn(
        "lane", col("doc_id") % 2
    )
    fingerprints_df = fingerprint(docs.repartition("lane"), partitioned_by=["lane"])
    fingerprints_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(fingerprints_df.collect()) == sorted(fingerprint(docs).collect())


def test_start_and_end_of_long_text_are_weighted_equally(spark):
    texts = [
        f"{prose(0, 10_000)} {prose(n, 10_000).replace(' ', f'{n} ')}" for n in (1, 2)
    ]
    left, right = (
        lit(row.fingerprint)
        for row in fingerprint(make_documents_df(spark, texts)).collect()
    )
    assert (
        0.15 < spark.range(1).select(estimate_similarity(left, right)).first()[0] < 0.55
    )


def test_fingerprint_handles_empty_input(spark):
    assert fingerprint(make_documents_df(spark, [])).collect() == []
