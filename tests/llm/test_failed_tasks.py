"""Verify that operators that number, sample or write rows are deterministic under task retries."""

import pytest
from pyspark import TaskContext

from tallyhouse.llm import jobs
from tallyhouse.llm.cross_entropy import cross_entropy_difference
from tallyhouse.llm.exact_copies import drop_exact_copies
from tallyhouse.llm.mixing import MixTarget, mix_sources
from tallyhouse.llm.simhash import drop_near_copies
from tallyhouse.llm.token_files import LibraryTokenizer, TokenFiles
from tallyhouse.sources.scratch import new_folder
from tests.llm.corpus import prose, table
from tests.rows import values


def mixed(documents):
    return mix_sources(documents, MixTarget(block_tokens=500)).documents


def scored(documents):
    return cross_entropy_difference(documents, documents.filter("doc_id < 30"))


def written_and_read(documents):
    tokenizer = LibraryTokenizer(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    return TokenFiles.write(
        documents, new_folder(documents.sparkSession, "tokens"), tokenizer, 2
    ).documents()


@pytest.mark.slow
@pytest.mark.parametrize(
    "operator", [drop_exact_copies, drop_near_copies, mixed, scored, written_and_read]
)
def test_results_are_unchanged_after_task_retries(spark, operator):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    rows = [
        (doc_id, prose(doc_id % 80), "en", "big" if doc_id % 9 else "small")
        for doc_id in range(100)
    ]
    documents = table(spark, rows + rows[:5])
    flaky_documents = documents.mapInArrow(
        fail_at_end_of_first_attempt, documents.schema
    )
    assert values(operator(flaky_documents)) == values(operator(documents))
