"""Check source mixing weights against their formula and sampled documents against their token quotas."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import MixTarget, mix_sources
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, table
from tests.rows import values

SOURCES = ["hot"] * 800 + ["warm"] * 150 + [None] * 50
ROWS = [
    (doc_id, "word " * (1 + doc_id % 9), "en", source)
    for doc_id, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def documents(spark):
    return table(spark, ROWS)


@pytest.fixture(scope="module")
def mixture(documents):
    return mix_sources(
        documents, MixTarget(entropy=0.9, max_epochs=10, block_tokens=50)
    )


def test_exponent_achieves_target_entropy(mixture):
    tokens, weights = np.array(values(mixture.sources, "tokens", "weight")).T
    assert 0 < mixture.exponent < 1
    assert weights == pytest.approx(
        tokens**mixture.exponent / (tokens**mixture.exponent).sum()
    )
    assert -(weights @ np.log(weights)) / np.log(3) == pytest.approx(0.9, abs=1e-5)


def test_each_source_fills_its_quota_and_repeats_documents_evenly(mixture):
    samples = values(mixture.draws, "document.doc_id", "epoch")
    sample_counts = Counter(doc_id for doc_id, _ in samples)
    assert samples == [
        (doc_id, epoch)
        for doc_id in sorted(sample_counts)
        for epoch in range(sample_counts[doc_id])
    ]
    for source, tokens, quota in values(mixture.sources, "source", "tokens", "quota"):
        token_counts = {
            doc_id: len(text.split())
            for doc_id, text, _, doc_source in ROWS
            if doc_source == source
        }
        assert (
            quota
            <= sum(
                n_tokens * sample_counts[doc_id]
                for doc_id, n_tokens in token_counts.items()
            )
            < quota + 9
        )
        assert {sample_counts[doc_id] for doc_id in token_counts} == {
            quota // tokens,
            quota // tokens + 1,
        }


def test_first_half_of_schedule_matches_source_weights(mixture):
    source_counts = Counter(
        values(mixture.draws.where("progress < 0.5"), "document.source")
    )
    proportions = {
        source: count / source_counts.total() for source, count in source_counts.items()
    }
    assert proportions == pytest.approx(
        dict(values(mixture.sources, "source", "weight")), abs=0.03
    )


def test_output_interleaves_sources(mixture):
    scheduled_ids = [
        row[2] for row in values(mixture.draws, "progress", "turn", "document.doc_id")
    ]
    mixed_rows = mixture.documents.collect()
    weights = dict(values(mixture.sources, "source", "weight"))
    assert [row.doc_id for row in mixed_rows] == scheduled_ids
    for quarter in np.array_split([row.source for row in mixed_rows], 4):
        proportions = {
            source: count / len(quarter) for source, count in Counter(quarter).items()
        }
        assert proportions == pytest.approx(weights, abs=0.08)


def test_sampling_depends_on_seed_not_query_plan(documents, mixture, no_broadcast):
    def sample_doc_ids(seed):
        target = MixTarget(entropy=0.9, max_epochs=10, block_tokens=50, seed=seed)
        return values(mix_sources(documents.repartition(5), target).documents, "doc_id")

    assert sample_doc_ids(0) == values(mixture.documents, "doc_id") != sample_doc_ids(1)


def test_max_epochs_caps_upsampling(documents):
    mixture = mix_sources(documents, MixTarget(entropy=1, max_epochs=1.5, budget=3000))
    assert max(values(mixture.sources, "quota / tokens")) == pytest.approx(
        1.5, abs=0.005
    )
    assert sum(values(mixture.sources, "quota")) == pytest.approx(3000, abs=2)


def test_rejects_budget_exceeding_max_epochs(documents):
    with pytest.raises(ValueError, match="can't be drawn"):
        mix_sources(documents, MixTarget(budget=10**6))


def test_proportional_mix_includes_each_non_blank_edge_case_row_once(odd_documents):
    mixed_df = mix_sources(odd_documents, MixTarget(entropy=0)).documents
    assert mixed_df.dtypes == odd_documents.dtypes
    assert values(mixed_df, "doc_id", "text") == sort_rows(
        row[:2] for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )


def test_empty_input(no_documents):
    assert mix_sources(no_documents).draws.isEmpty()


def test_job_matches_corpus_token_count_without_python_udfs(spark, sample, capsys):
    mixed_df = jobs.source_mix(spark, sample)
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian", capsys.readouterr().out)
    token_counts = [
        len(text.split())
        for text in values(jobs.read_table(spark, sample, "documents"), "text")
    ]
    assert (
        sum(token_counts) - 20
        <= mixed_df.agg(F.sum("n_tokens")).first()[0]
        < sum(token_counts) + 20 * max(token_counts)
    )
    input_rows = values(jobs.read_table(spark, sample, "documents"), "doc_id", "text")
    assert set(values(mixed_df, "doc_id", "text")) <= set(input_rows)
