"""Compare cross-entropy losses with pure-Python reference models refitted for each document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tallyhouse.sources.scratch import materialize
from tests.costs import task_costs
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose, table
from tests.rows import values

TEXTS = [
    *EDGE_CASE_TEXTS[:6],
    *(prose(seed, 30, "en" if seed % 3 else "de") + ". Th, th!" for seed in range(24)),
]
ROWS = [*enumerate(TEXTS), (7, TEXTS[7])]
TARGET_ROWS = [
    *(row for row in ROWS if row[0] % 3 == 1),
    (100, prose(100)),
    (8, "not the same text"),
]


def words(text):
    return re.findall(r"\w+|[^\w\s]+", (text or "").lower())


def count_ngrams(rows, order):
    """Count all n-grams of length 1 through `order`."""
    counts = Counter()
    for _, text in rows:
        tokens = ["<edge>"] * order + words(text) + ["<edge>"]
        counts.update(
            tuple(tokens[pos - context_len : pos + 1])
            for pos in range(order, len(tokens))
            for context_len in range(order)
        )
    return counts


def expected_cross_entropy(row, training_rows, vocabulary, settings):
    doc_counts = count_ngrams([row], settings.order)
    counts = count_ngrams(training_rows, settings.order) - (
        doc_counts if row in training_rows else Counter()
    )
    scale = sum(len(words(text)) + 1 for _, text in TARGET_ROWS) / sum(
        len(words(text)) + 1 for _, text in training_rows
    )

    def estimate_probability(ngram):
        if not ngram:
            return 1 / (len(vocabulary) + 1)
        prior = settings.prior if len(ngram) > 1 else len(vocabulary) + 1
        context_count = sum(
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        )
        return (scale * counts[ngram] + prior * estimate_probability(ngram[1:])) / (
            scale * context_count + prior
        )

    return np.mean(
        [
            -math.log2(estimate_probability(ngram))
            for ngram in doc_counts.elements()
            if len(ngram) == settings.order
        ]
    )


@pytest.mark.parametrize(
    "settings",
    [
        NgramSettings(),
        NgramSettings(order=1),
        NgramSettings(order=3, prior=2.0, block_bytes=500, shard_grams=400),
    ],
)
def test_losses_match_leave_one_out_reference(spark, settings):
    vocabulary = {word for _, text in TARGET_ROWS + ROWS for word in words(text)}
    expected = []
    for row in sorted(ROWS, key=lambda row: row[0]):
        target_loss, background_loss = (
            expected_cross_entropy(row, rows, vocabulary, settings)
            for rows in (TARGET_ROWS, ROWS)
        )
        expected.append(
            (
                row[0],
                row in TARGET_ROWS,
                len(words(row[1])) + 1,
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    assert np.allclose(
        values(
            cross_entropy_difference(
                table(spark, ROWS), table(spark, TARGET_ROWS), settings
            )
        ),
        expected,
    )


@pytest.mark.parametrize("word, filler", [("rare", 3_000_000), ("long" * 20, 10)])
def test_target_model_includes_rare_and_long_words(spark, word, filler):
    target = table(spark, [(10, "a " * filler), (11, f"{word} {word}")])
    documents = table(spark, [(0, word), (1, "other"), (2, "a a a")])
    known, unseen, _ = values(
        cross_entropy_difference(documents, target), "doc_id", "target_bits"
    )
    assert known[1] < unseen[1] - 0.5


def test_distinguishes_words_outside_target_vocabulary(spark):
    documents = table(spark, [(0, "common"), (1, "scarce"), (2, "common " * 50)])
    common, rare, _ = values(
        cross_entropy_difference(documents, table(spark, TARGET_ROWS)),
        "doc_id",
        "difference",
    )
    assert common[1] > rare[1] + 1


def test_shuffles_counts_but_not_text(spark):
    rng = np.random.default_rng(0)
    initial_tables = spark.catalog.listTables()
    documents = table(
        spark,
        [
            (doc_id, " ".join(rng.choice(list("abcdefghijklmnop"), 100_000)))
            for doc_id in range(8)
        ],
    )
    documents = materialize(documents)
    target = materialize(table(spark, TARGET_ROWS))
    with task_costs(spark) as metrics:
        assert (
            values(cross_entropy_difference(documents, target), "n_tokens")
            == [100_001] * 8
        )
    # The text itself would take at least 400,000 bytes, even with optimal compression.
    assert metrics.shuffled_bytes < 100_000
    assert spark.catalog.listTables() == initial_tables


def test_edge_case_rows(odd_documents):
    scores = values(
        cross_entropy_difference(odd_documents, odd_documents.filter("lang = 'en'"))
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        math.isfinite(row[-1]) for row in scores
    )
    assert {(None, True, 61), (0, False, 1), (20, True, 350_001)} < {
        row[:3] for row in scores
    }


def test_empty_input(odd_documents, no_documents):
    assert np.allclose(
        values(cross_entropy_difference(odd_documents, no_documents), "difference"),
        [0] * len(EDGE_CASE_ROWS),
    )
    assert cross_entropy_difference(no_documents, odd_documents).isEmpty()


def test_job_ranks_high_quality_documents_first(spark, sample):
    scored = jobs.quality_likeness(spark, sample).join(
        jobs.read_table(spark, sample, "labels"), "doc_id"
    )
    quality, difference = np.array(values(scored, "quality", "difference")).T
    assert (difference[quality == 1, None] < difference[quality == 0]).mean() > 0.75
