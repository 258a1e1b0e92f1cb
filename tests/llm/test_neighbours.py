"""Tests for blocked nearest-neighbour search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.neighbours import Tile, nearest_neighbours
from tallyhouse.sql_definitions import get_sql_definition
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns
from tests.rows import values

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def brute_force_knn(vectors, query_ids, k):
    vectors_f64 = vectors.astype(np.float64)
    expected = []
    for query_id in query_ids:
        scores = np.cumsum(vectors_f64 * vectors_f64[query_id], axis=1)[:, -1]
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return expected


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_quantisation_error_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(200, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (200, 1)
    )
    tile = Tile.quantise(np.arange(200), vectors)
    estimates, error_bounds = tile.bounds(tile)
    assert (np.abs(estimates - vectors @ vectors.T) <= error_bounds).all()
    assert (error_bounds < 0.03 * np.outer(tile.lengths, tile.lengths)).all()


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
@pytest.mark.parametrize("magnitudes", [0, 30])
def test_pruning_keeps_pairs_at_or_above_threshold(dimensions, magnitudes):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(100, dimensions)) * 10.0 ** rng.uniform(
        -magnitudes, magnitudes, (100, 1)
    )
    tile = Tile.quantise(np.arange(100), vectors)
    exact_scores = vectors @ vectors.T
    for thresholds in exact_scores.T:
        assert tile.may_reach(tile, thresholds)[
            exact_scores >= thresholds[:, None]
        ].all()
    assert (
        magnitudes
        or tile.may_reach(tile, np.quantile(exact_scores, 0.9, axis=1)).mean() < 0.3
    )


@pytest.mark.parametrize("block_bytes", [2**25, 2**18])
def test_matches_brute_force_with_duplicates_and_near_ties(spark, block_bytes):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12_000, 8)).astype(np.float32)
    vectors[::3] = 2 * vectors[0]
    vectors[1::30] = 2 * vectors[1] + rng.normal(scale=1e-5, size=(400, 8))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 37 = 0"), vectors_df, 10, block_bytes
    )
    assert values(neighbours_df) == brute_force_knn(vectors, range(0, 12_000, 37), 10)


def test_identical_vectors_break_ties_by_lowest_id_excluding_self(spark):
    vectors = np.ones((300, 4), np.float32)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    # Use IDs from a single block so that other blocks cannot mask a dropped duplicate.
    vectors_df = vectors_df.filter(
        f"pmod(xxhash64(vec_id), {spark.sparkContext.defaultParallelism}) = 0"
    )
    ids = values(vectors_df, "vec_id")
    expected = [
        (query_id, vec_id)
        for query_id in ids
        for vec_id in [vec_id for vec_id in ids if vec_id != query_id][:3]
    ]
    assert (
        values(nearest_neighbours(vectors_df, vectors_df, 3), "query_id", "vec_id")
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2, 0]),
        (2, [-3, 0]),
        (-(2**63), [0, 1]),
        (4, [1, 1, 1]),
        (None, [1, 1]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, [*enumerate(invalid_vectors, 10), *valid_rows], VECTOR_SCHEMA)
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id IS NULL OR vec_id > 1"), vectors_df, 5
    )
    assert values(neighbours_df) == [(2, 1, -(2**63), 0), (2, 2, 1, -2)]


def test_handles_empty_input(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 3).isEmpty()


def test_job_has_full_recall(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            get_sql_definition(jobs.vector_neighbours)
        ).to_arrow_table()
    assert_same_rows(jobs.vector_neighbours(spark, sample), expected)
