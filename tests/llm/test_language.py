"""Compare code lengths with a reference PPM implementation and check accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import jobs, language
from tallyhouse.llm.language import LanguageModel, filter_by_language_score
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, SYLLABLES, prose, table
from tests.rows import values

TRAINING_ROWS = [
    (seed, prose(seed, lang=lang), lang)
    for seed in range(100, 110)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(table(spark, TRAINING_ROWS))


def contexts(text, order=3):
    padded = bytes(order) + text.encode()
    for pos in range(order, len(padded)):
        yield [padded[pos - length : pos] for length in range(order, -1, -1)], padded[
            pos
        ]


def compute_reference_bits(training_texts, text):
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for backoff_contexts, byte in contexts(training_text):
            for context in backoff_contexts:
                context_counts[context][byte] += 1
    bits = 0
    for backoff_contexts, byte in contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, backoff_contexts)):
            mass = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / mass)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("run_bytes", [5, 2**21])
def test_code_lengths_match_reference(model, monkeypatch, run_bytes):
    monkeypatch.setattr(language, "SLICE_BYTES", run_bytes)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "t",
        "th",
        *(prose(1, lang=lang) for lang in SYLLABLES),
        "",
    ]
    training_corpora = [
        [text for _, text, lang in TRAINING_ROWS if lang == model_lang]
        for model_lang in model.trees
    ]
    expected = [
        [compute_reference_bits(corpus, text) for corpus in training_corpora]
        for text in texts
    ]
    assert np.allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"ing", b"xth", b"xyz", b"\0\0\0"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp2(-model.trees["en"].bits(ngrams)).sum() == pytest.approx(1)


def test_prediction_does_not_truncate_long_text(spark, model):
    text = prose(1, 50_000) * 6 + prose(2, 50_000, "de") * 12
    assert (
        table(spark, [(1, text)]).select(model.predict(spark)["language"]).first()[0]
        == "de"
    )


def test_breaks_ties_alphabetically(spark):
    documents = table(spark, [(1, "same", "zz"), (2, "same", "aa")])
    assert documents.select(LanguageModel.fit(documents).predict(spark)).first()[0] == (
        "aa",
        0.5,
    )


def test_edge_case_rows(spark, odd_documents):
    model = LanguageModel.fit(odd_documents)
    predictions = values(
        odd_documents.withColumn("best", model.predict(spark)),
        "doc_id",
        "lang",
        "best.*",
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert [
        (doc_id, score)
        for doc_id, _, predicted, score in predictions
        if predicted == "und"
    ] == [(0, 0), (1, 0), (2, 0), (4, 0)]
    assert all(
        predicted == lang and 0.99 < score <= 1
        for _, lang, predicted, score in predictions
        if lang
    )
    filtered_df = filter_by_language_score(odd_documents, model)
    assert filtered_df.dtypes == odd_documents.dtypes
    assert values(filtered_df, "doc_id") == [None, 3, 20, 21, 21, 22, 22]


def test_rejects_unknown_languages_but_keeps_documents_quoting_them(spark, model):
    # Synthetic samples: sentences in two unseen scripts, and Base64-encoded data.
    unknown_texts = [
        "これは天気についての短い文です。",
        "Это простой текст о погоде.",
        "VGhpcyBpcyBtYWRlIHVwIGRhdGEu" * 3,
    ]
    documents = table(
        spark,
        enumerate(
            [*unknown_texts, *(f"{prose(7, 200)} {text}" for text in unknown_texts)]
        ),
    )
    predictions = values(
        documents.withColumn("best", model.predict(spark)), "doc_id", "best.*"
    )
    assert all(
        predicted in SYLLABLES and score < 0.01
        for _, predicted, score in predictions[:3]
    )
    assert values(filter_by_language_score(documents, model), "doc_id") == [3, 4, 5]


def test_empty_training_set_or_input_returns_no_rows(
    odd_documents, no_documents, model
):
    assert filter_by_language_score(
        odd_documents, LanguageModel.fit(no_documents)
    ).isEmpty()
    assert filter_by_language_score(no_documents, model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(spark, sample, source):
    documents = jobs.read_table(spark, sample, "documents")
    masked_df = documents.withColumn(
        "lang", when(jobs.is_held_out(), "leak").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{source}/documents.parquet")
    predictions = (
        jobs.language_predictions(spark, source)
        .join(documents, "doc_id")
        .filter("held_out")
    )
    is_correct = values(predictions, "lang = lang_pred")
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
