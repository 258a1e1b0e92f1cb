"""Tests for SimHash against a reference implementation, and for the trie join against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import jobs
from tallyhouse.llm.hamming_trie import Tries, find_spanning_edges
from tallyhouse.llm.simhash import SimHash, drop_near_copies, find_near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, sort_rows, prose, table
from tests.rows import values


def fingerprint(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def make_clustered_fingerprints(seed):
    """Generate signed fingerprints: random values, small clusters, a chain, and one cluster with a third of the total."""
    rng = random.Random(seed)

    def flip_random_bits(centre, num_flips, bits=range(64)):
        return centre ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints += [
        flip_random_bits(centre, rng.randint(1, 6)) for centre in fingerprints
    ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(fingerprints[-1], 4))
    fingerprints += [
        flip_random_bits(fingerprints[5], rng.randint(2, 9), range(40, 64))
        for _ in range(170)
    ]
    return sorted({value - (value >> 63 << 64) for value in fingerprints})


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference(size):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "a b c d e",
        prose(1, 30_000),
        "x " * 70_000,
        "y" * 70_000 + " z",
    ]
    actual = SimHash(size).fingerprints(pa.array(texts)).to_pylist()
    assert [value % 2**64 for value in actual] == [
        fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_traversal_finds_each_pair_within_distance_once(budget):
    fingerprints = make_clustered_fingerprints(budget)
    trie = Tries(np.array(fingerprints), np.arange(len(fingerprints)) == 0)
    actual = [
        tuple(sorted(pair))
        for left, right in trie.close_pairs(budget)
        for pair in zip(left, right)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= budget
    ]


@pytest.mark.parametrize("max_distance, max_leaves", [(4, 1024), (4, 16), (1, 2)])
def test_trie_partitioning_preserves_connected_components(
    spark, configure, max_distance, max_leaves
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    fingerprints = make_clustered_fingerprints(7)
    df = table(
        spark,
        zip(fingerprints + fingerprints[:50]),
        pa.schema({"fingerprint": pa.int64()}),
    )
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_connected_components(
        fingerprints, values(find_spanning_edges(df, max_distance, max_leaves))
    ) == find_connected_components(fingerprints, close_pairs)


def test_job_matches_brute_force(spark, sample):
    texts = values(jobs.read_table(spark, sample, "documents"), "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    components = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, pair)) <= 4
        ),
    )
    assert any(
        len(set(map(fingerprints.get, component))) > 1
        for component in components.values()
    )
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert values(jobs.near_copy_groups(spark, sample)) == expected


def test_handles_edge_case_rows(odd_documents):
    blank_doc_keep_ids = {1: 0, 2: 0}
    expected = sort_rows(
        (doc_id, blank_doc_keep_ids.get(doc_id, doc_id))
        for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert values(find_near_duplicates(odd_documents), "doc_id", "keep_id") == expected
    deduped_df = drop_near_copies(odd_documents)
    assert deduped_df.dtypes == odd_documents.dtypes
    assert values(deduped_df, "doc_id") == [
        None,
        0,
        *range(3, len(EDGE_CASE_TEXTS)),
        20,
        21,
        22,
        22,
    ]


def test_handles_empty_input(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()
