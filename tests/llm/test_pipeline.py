"""End-to-end tests for the corpus pipeline on synthetic documents and edge cases."""

from collections import Counter

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_clashing_columns,
)
from tests.rows import values


def collect_ids_by_stage(spark, documents_df):
    """Run the pipeline stages in order and return the document IDs output by each."""
    ids_by_stage = []
    input_dtypes = documents_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, "unused"))
        ids_by_stage.append(values(documents_df, "doc_id"))
    return ids_by_stage


def test_each_stage_produces_expected_documents(spark):
    clean_rows = [
        (doc_id, prose(doc_id), "en", "big" if doc_id < 90 else "small")
        for doc_id in range(100)
    ]
    long_text = prose(100, 2000)
    injected_rows = [
        (100, "0 1 2 3"),
        (101, clean_rows[0][1].upper()),
        (102, long_text),
        (103, f"{long_text} th"),
    ]
    unlabelled_rows = [(104, "Это простой текст о погоде.", None, "big")]
    documents_df = table(
        spark,
        clean_rows + [(*row, "en", "big") for row in injected_rows] + unlabelled_rows,
    )
    identified, exact_deduped, near_deduped, mixed, encoded = collect_ids_by_stage(
        spark, documents_df
    )
    assert identified == [*range(100), 101, 102, 103]
    assert exact_deduped == identified[1:]
    assert near_deduped == exact_deduped[:-1]
    assert [Counter(mixed)[doc_id] for doc_id in range(90, 100)] == [2] * 10 and set(
        mixed
    ) < set(near_deduped)
    assert encoded == mixed


def test_handles_edge_case_rows(spark):
    # Train on the edge-case texts as their own language so that they reach the later stages.
    training_row = (30, " ".join(EDGE_CASE_TEXTS[1:]), "odd", "web")
    documents_df = with_clashing_columns(table(spark, [*EDGE_CASE_ROWS, training_row]))
    identified, exact_deduped, near_deduped, mixed, encoded = collect_ids_by_stage(
        spark, documents_df
    )
    assert identified == [
        None,
        3,
        *range(5, len(EDGE_CASE_TEXTS)),
        20,
        21,
        21,
        22,
        22,
        30,
    ]
    assert (
        exact_deduped
        == near_deduped
        == [None, 3, *range(5, len(EDGE_CASE_TEXTS)), 20, 21, 22, 22, 30]
    )
    assert set(mixed) == set(near_deduped) and encoded == mixed


def test_handles_empty_input(spark, no_documents, source):
    no_documents.write.parquet(f"{source}/documents.parquet")
    result_df = corpus_pipeline.run(spark, source)
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "ids",
        "n_tokens",
        "round_trips",
    ]
