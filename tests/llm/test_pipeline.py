"""Integration tests for the corpus pipeline stages."""

import time

import pytest

import corpus_pipeline
from tests.llm.support import make_documents_df, with_conflicting_columns, write_corpus
from tests.support.tables import read_rows
from tillhouse.llm import frames
from tillhouse.session import materialize


def test_each_filter_stage_drops_expected_documents_and_preserves_schema(
    spark, small_dir
):
    labels = read_rows(small_dir, "labels")
    doc_rows = read_rows(small_dir, "documents")
    benchmark_items = [row["text"] for row in read_rows(small_dir, "benchmark")]
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    clean_texts = [
        row["text"]
        for row in doc_rows
        if row["doc_id"] in clean_ids and row["n_chars"] > 3000
    ]
    clean_texts = [
        text
        for text in dict.fromkeys(clean_texts)
        if not any(item[:50] in text for item in benchmark_items)
    ]
    # The insult and the corrupted text are synthetic test data.
    input_rows = [
        (1, clean_texts[0]),
        (1, clean_texts[0]),
        (2, f"{clean_texts[1]} You stupid idiot."),
        (3, clean_texts[2].upper().replace(" ", "!! ")),
        (4, None),
        (5, ""),
        (6, clean_texts[0].replace(" ", "  ")),
        (7, f"{clean_texts[3]} {benchmark_items[0]}"),
        (None, clean_texts[4] * 50),
    ]
    docs = make_documents_df(spark, input_rows)
    input_df = docs = with_conflicting_columns(
        docs, "is_toxic", "keep", "simhash", "contaminated", "row"
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    remaining_ids = []
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.dtypes == input_df.dtypes
        remaining_ids.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert remaining_ids == [
        [0, 1, 1, 3, 4, 5, 6, 7],
        [0, 1, 1, 6, 7],
        [0, 1, 7],
        [0, 1],
    ]
    for row in tokenize(spark, input_df, small_dir).collect():
        assert (
            row.lossless and row.n_tokens == len(row.token_ids) and row.keep == "mine"
        )


def test_pipeline_keeps_most_clean_documents_and_drops_most_others(spark, small_dir):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).filter("lossless").collect()
    }
    labels = read_rows(small_dir, "labels")
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    junk_or_toxic_ids = {row["doc_id"] for row in labels} - clean_ids
    assert len(clean_ids & output_ids) > 0.8 * len(clean_ids) and len(
        junk_or_toxic_ids & output_ids
    ) < 0.1 * len(junk_or_toxic_ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []


def test_prefetch_continues_without_data_loss_when_consumer_stalls(monkeypatch):
    monkeypatch.setattr(frames, "_STALL_SECONDS", 0.01)
    fetched_batches = []

    def generate_batches():
        for batch in range(1, 4):
            fetched_batches.append(batch)
            yield batch
        raise OSError("the connection broke")

    results = frames.map_batches_with_prefetch(
        generate_batches(), lambda batches: (-n for n in batches)
    )
    assert next(results) == -1
    time.sleep(1)
    assert fetched_batches == [1, 2, 3] and [next(results), next(results)] == [-2, -3]
    with pytest.raises(OSError):
        next(results)
