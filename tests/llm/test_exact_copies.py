"""Compare exact deduplication with a dictionary-based reference implementation."""

from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.exact_copies import (
    PolynomialHash,
    drop_exact_copies,
    find_exact_duplicates,
)
from tallyhouse.sql_definitions import get_sql_definition
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, sort_rows, prose, table
from tests.rows import values


def normalise_text(text):
    return (text or "").encode().lower()


def expected_dedup_results(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normalise_text(text)].append((doc_id,))
    return sort_rows(
        (
            doc_id,
            sort_rows(ids)[-1][0],
            len(ids),
            rank == len(ids),
            sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, (doc_id,) in enumerate(sort_rows(ids), 1)
    )


def collect_dedup_results(df):
    return values(df, "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def test_edge_case_rows(odd_documents):
    assert collect_dedup_results(
        find_exact_duplicates(odd_documents)
    ) == expected_dedup_results(EDGE_CASE_ROWS)


def test_ignores_only_ascii_case_even_at_end_of_long_text(spark):
    texts = [
        LONG_TEXT + "é",
        LONG_TEXT.upper() + "é",
        LONG_TEXT + "É",
        "a b",
        "a  b",
        "A B",
    ]
    rows = [*enumerate(texts), (None, "a b")]
    assert collect_dedup_results(
        find_exact_duplicates(table(spark, rows))
    ) == expected_dedup_results(rows)


def test_combined_chunk_hashes_match_full_text_hash(spark):
    hasher = PolynomialHash(chunk_bytes=7)
    texts = ["", "seven 7", "fourteen bytes", prose(1, lang="fr")]
    rows = [*enumerate(texts), (3, texts[3])]
    expected_hashes = [
        sum(byte * hasher.base**pos for pos, byte in enumerate(text.encode()))
        % hasher.modulus
        for text in texts
    ]
    result = find_exact_duplicates(table(spark, rows), hasher)
    assert values(result, "doc_id", "fingerprint") == [
        (doc_id, expected_hashes[doc_id]) for doc_id, _ in rows
    ]


def test_resolves_hash_collisions_by_comparing_text(spark, no_broadcast):
    rows = list(
        enumerate(
            [
                "aaaabbbb",
                "aaaacccc",
                "AAAAcccc",
                "ddddbbbb",
                "aaaabbbb",
                "ddddeeee",
                "",
                None,
            ]
        )
    )
    constant_hasher = PolynomialHash(modulus=1, chunk_bytes=4)
    assert collect_dedup_results(
        find_exact_duplicates(table(spark, rows), constant_hasher)
    ) == expected_dedup_results(rows)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_deduplication_keeps_one_full_row_per_text(odd_documents, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    deduplicated_df = drop_exact_copies(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert values(deduplicated_df, "doc_id") == [
        doc_id
        for doc_id, _, _, is_kept, _ in expected_dedup_results(EDGE_CASE_ROWS)
        if is_kept
    ]


def test_empty_input(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()


def test_job_matches_sql_definition(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(
            get_sql_definition(jobs.exact_copy_groups)
        ).to_arrow_table()
    assert_same_rows(jobs.exact_copy_groups(spark, sample), expected)
