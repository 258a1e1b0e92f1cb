"""Tests for toxicity scoring on held-out labels and on texts injected with made-up insults."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import jobs
from tallyhouse.llm.toxicity import ToxicityModel, encode_words
from tests.llm.corpus import EDGE_CASE_ROWS, prose, table, with_clashing_columns
from tests.rows import values

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def insulting(seed):
    return f"{prose(seed, 20)} Blorg, {prose(-seed, 20)} snarfer"


def make_non_toxic_text(seed):
    return f"{prose(seed, 40)} thanks"


@pytest.fixture(scope="module")
def model(spark):
    documents_df = table(
        spark,
        [
            (seed, make_non_toxic_text(seed) if seed % 5 else insulting(seed))
            for seed in range(200)
        ],
    )
    labels = [(seed, int(seed % 5 == 0)) for seed in range(200)]
    return ToxicityModel.fit(
        documents_df,
        table(
            spark, [*labels, *labels[:9], (1, None), (2, 7), (None, 1)], LABEL_SCHEMA
        ),
    )


def scores(spark, model, documents_df):
    return values(documents_df.select("doc_id", model.score(spark)))


def test_each_dictionary_compresses_its_own_class_better(model):
    toxic, non_toxic, neutral = model.dictionaries.savings(
        encode_words(pa.array(["er BLORG an", "er thanks an", "er blorgan"]))
    )
    assert toxic[0] > neutral[0] == 0 > non_toxic[0]


def test_detects_insults_regardless_of_position(spark, model):
    toxic_suffix_text = " ".join([prose(1, 3000), *map(insulting, range(1000, 1100))])
    scores_by_id = dict(
        scores(
            spark,
            model,
            table(
                spark,
                enumerate(
                    [insulting(999), toxic_suffix_text, prose(999), prose(1, 7000)]
                ),
            ),
        )
    )
    assert (
        min(scores_by_id[0], scores_by_id[1]) > 0.9
        and max(scores_by_id[2], scores_by_id[3]) < 0.05
    )


def test_detects_short_toxic_passage_in_long_text(spark, model):
    long_text = " ".join(
        [prose(1, 20_000), *map(insulting, range(1000, 1005)), prose(2, 20_000)]
    )
    scores_by_id = dict(
        scores(spark, model, table(spark, enumerate([long_text, prose(1, 40_000)])))
    )
    assert scores_by_id[0] > 0.9 and scores_by_id[1] < 0.05


def test_detects_single_highly_toxic_sentence_in_long_text(spark):
    insults = ["blorg", "snarfer", "quonk", "zibble", "frump", "gorple"]
    texts = [
        (
            make_non_toxic_text(seed)
            if seed % 5
            else f"{prose(seed, 40)} {insults[seed % 6]}"
        )
        for seed in range(300)
    ]
    labels_df = table(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(300)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(table(spark, enumerate(texts)), labels_df)
    long_texts = [
        f"{prose(1, 10_000)} {sentence}! {prose(2, 10_000)}"
        for sentence in (" an ".join(insults), insults[0], "")
    ]
    scores_by_id = dict(scores(spark, model, table(spark, enumerate(long_texts))))
    assert scores_by_id[0] > 0.9 and max(scores_by_id[1], scores_by_id[2]) < 0.05


def test_matches_unseen_inflection_but_not_partial_prefix(model):
    inflected, partial_prefix = model.dictionaries.savings(
        encode_words(pa.array(["er snarferish an", "er snarfing an"]))
    )
    assert inflected[0] > partial_prefix[0] == 0


def test_handles_edge_case_rows(spark, model, odd_documents, no_documents):
    actual = scores(spark, model, odd_documents)
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for _, score in actual
    )
    assert [score for doc_id, score in actual if doc_id in (0, 1, 2)] == [0, 0, 0]
    assert scores(spark, model, no_documents) == []


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], {0}),
        ([(3, 0), (5, None)], {0}),
        ([(3, 1)], {1}),
        ([(0, 1), (2, 1), (20, 0)], None),
    ],
)
def test_fits_with_few_or_no_labels(spark, odd_documents, labels, expected):
    model = ToxicityModel.fit(
        odd_documents, with_clashing_columns(table(spark, labels, LABEL_SCHEMA))
    )
    actual = {score for _, score in scores(spark, model, odd_documents)}
    assert actual == expected if expected else all(0 <= score <= 1 for score in actual)


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, source):
    documents_df, labels_df = (
        jobs.read_table(spark, f"{data_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    documents_df.write.parquet(f"{source}/documents.parquet")
    inverted_label = when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", inverted_label).write.parquet(
        f"{source}/labels.parquet"
    )
    predictions_df = (
        jobs.toxicity_scores(spark, source).filter("held_out").join(labels_df, "doc_id")
    )
    predicted, is_toxic = np.array(
        values(predictions_df, "predicted = 1", "toxic = 1")
    ).T
    assert predicted[is_toxic].mean() > 0.88 and predicted[~is_toxic].mean() < 0.02
