"""Top-k nearest neighbour search by inner product, as a block matrix join on int8-quantised vectors.

Each pair of query and candidate blocks is processed in one task, tile by tile. Multiplying two int8
tiles estimates every score with a known error bound. Only pairs whose upper bound reaches a query's
current k-th best score are rescored in double precision, so the search is exact. Heaps track the
top k within each task and merge the results across tasks.

Error bounds cannot prune duplicate vectors. However, ties are broken by the smaller id, so only the
first few duplicates in a block can appear in any top k, and the rest are dropped before scoring.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm.tasks import map_batches, ship_library
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import get_target_parallelism

MAX_QUANTISED_VALUE = 127
QUERY_TILE, CANDIDATE_TILE = 256, 2048
# Added to each vector's relative error to cover floating-point rounding in the bounds themselves.
ROUNDING_TOLERANCE = 1e-6
TOP_K_SCHEMA = "query_id long, scores array<double>, vec_ids array<long>"


@dataclass(frozen=True)
class Tile:
    """Vectors and their int8 `codes`. `scales[i] * codes[i]` approximates vector i with L2 error <= `errors[i]`."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> Tile:
        exact = vectors.astype(np.float64)
        scales = np.abs(exact).max(axis=1) / MAX_QUANTISED_VALUE
        scaled = exact / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms, errors = (
            scales * np.linalg.norm(matrix, axis=1)
            for matrix in (scaled, scaled - codes)
        )
        return cls(
            ids, vectors, codes, scales, norms, errors + ROUNDING_TOLERANCE * norms
        )

    def bounds(self, other: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner products with the other tile and their absolute error bounds."""
        estimates = self._products(other) * self.scales[:, None] * other.scales
        return estimates, self._error_weights @ np.stack([other.lengths, other.errors])

    def may_reach(self, other: Tile, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose upper bound is at least their row's score threshold.

        Most pairs are pruned by one comparison against a per-row cutoff based on the other tile's
        largest error. Per-pair bounds are computed only for the remainder.
        """
        products = self._products(other)
        weights = self._error_weights
        max_scale = other.scales.max()
        with np.errstate(over="ignore"):
            cutoffs = (
                (thresholds - weights @ [other.lengths.max(), other.errors.max()])
                / self.scales
                / max_scale
            )
            mask = (
                products * (other.scales / max_scale).astype(products.dtype)
                >= cutoffs.astype(products.dtype)[:, None]
            )
        rows, columns = _nonzero_indices(mask)
        estimates = products[rows, columns] * self.scales[rows] * other.scales[columns]
        errors = (
            weights[rows, 0] * other.lengths[columns]
            + weights[rows, 1] * other.errors[columns]
        )
        mask[rows, columns] = estimates + errors >= thresholds[rows]
        return mask

    def scores(self, other: Tile, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute inner products for the given pairs, summing left to right so that equal vectors always tie."""
        scores = np.zeros(len(rows))
        for components, other_components in zip(self.vectors.T, other.vectors.T):
            scores += components[rows].astype(np.float64) * other_components[columns]
        return scores

    def _products(self, other: Tile) -> np.ndarray:
        # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
        exact_type = (
            np.float32
            if self.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        return self.codes.astype(exact_type) @ other.codes.astype(exact_type).T

    @property
    def _error_weights(self) -> np.ndarray:
        """The coefficients of the other vector's norm and quantisation error in an estimate's error bound."""
        return np.column_stack([self.errors, self.lengths + self.errors])


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_bytes: int = 2**25
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own
    id, and ties are broken by the smaller id. Rows are dropped if the id is null or the vector is null,
    empty, zero, or has a null or non-finite component. For duplicate ids, the greatest vector is kept.
    Only vectors of the same dimension are compared. A task holds about `block_bytes` of each input.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    spark = queries.sparkSession
    ship_library(spark)
    queries = _prepare_embeddings(queries)
    candidates = _prepare_embeddings(candidates)
    # All candidates are replicated to every query block. Each neighbour needs space for a score and an id.
    query_blocks = _estimate_block_count(queries, block_bytes, row_bytes=16 * k)
    min_candidate_blocks = math.ceil(
        spark.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(
        _estimate_block_count(candidates, block_bytes, row_bytes=48),
        min_candidate_blocks,
    )

    # Block pairs form a grid in row-major order. A query is replicated across a row, a candidate down a column.
    row_start = pmod(xxhash64("vec_id"), query_blocks) * candidate_blocks
    column = pmod(xxhash64("vec_id"), candidate_blocks)
    last_pair_id = query_blocks * candidate_blocks - 1
    query_groups = _group_by_block_pair(
        queries, sequence(row_start, row_start + (candidate_blocks - 1))
    )
    candidate_groups = _group_by_block_pair(
        candidates, sequence(column, lit(last_pair_id), lit(candidate_blocks))
    )
    block_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k), TOP_K_SCHEMA
    )
    by_query = block_top_k.repartition("query_id").sortWithinPartitions("query_id")
    top_k = map_batches(by_query, partial(_merge_top_k, k), TOP_K_SCHEMA)
    neighbours = top_k.select("query_id", posexplode(arrays_zip("vec_ids", "scores")))
    return neighbours.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_ids AS vec_id", "col.scores AS score"
    )


def _prepare_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    by_id = df.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.max("embedding").alias("embedding")))


def _estimate_block_count(df: DataFrame, block_bytes: int, row_bytes: int) -> int:
    total_bytes = df.agg(F.sum(8 * size("embedding") + row_bytes)).first()[0] or 1
    return math.ceil(total_bytes / block_bytes)


def _group_by_block_pair(df: DataFrame, pair_ids: Column) -> GroupedData:
    group_keys = ["dimensions", "meeting"]
    replicated = df.select(
        "*", size("embedding").alias("dimensions"), explode(pair_ids).alias("meeting")
    )
    return replicated.repartition(
        get_target_parallelism(df.sparkSession), *group_keys
    ).groupBy(*group_keys)


def _vectors_sorted_by_id(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's ids and embedding matrix, sorted by id."""
    block = block.sort_by("vec_id")
    return block["vec_id"].to_numpy(), block[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(block), -1)


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first `k + 1` occurrences of each vector, so that `k` remain even if one is the query itself."""
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(vector_bytes, kind="stable")
    earlier, later = order[: -(k + 1)], order[k + 1 :]
    drop_indices = later[vector_bytes[earlier] == vector_bytes[later]]
    return np.delete(ids, drop_indices), np.delete(vectors, drop_indices, axis=0)


def _build_tiles(ids: np.ndarray, vectors: np.ndarray, tile_rows: int) -> list[Tile]:
    split_indices = range(tile_rows, len(ids), tile_rows)
    return list(
        map(
            Tile.quantise,
            np.split(ids, split_indices),
            np.split(vectors, split_indices),
        )
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [_to_top_k_table({})]
    if len(queries) and len(candidates):
        candidate_tiles = _build_tiles(
            *_prune_duplicate_vectors(*_vectors_sorted_by_id(candidates), k),
            CANDIDATE_TILE,
        )
        for query_tile in _build_tiles(*_vectors_sorted_by_id(queries), QUERY_TILE):
            heaps = [[] for _ in query_tile.ids]
            for candidate_tile in candidate_tiles:
                _update_top_k_heaps(query_tile, candidate_tile, heaps, k)
            results.append(
                _to_top_k_table(
                    dict(
                        zip(
                            query_tile.ids.tolist(),
                            (sorted(heap, reverse=True) for heap in heaps),
                        )
                    )
                )
            )
    return pa.concat_tables(results).combine_chunks()


def _update_top_k_heaps(
    queries: Tile, candidates: Tile, heaps: list[list[tuple[float, int]]], k: int
) -> None:
    """Update each query's heap of (score, -id). Ids increase across tiles, so a tie never evicts an entry."""
    _, self_rows, self_columns = np.intersect1d(
        queries.ids, candidates.ids, assume_unique=True, return_indices=True
    )
    kth_scores = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) > k and np.isneginf(kth_scores).any():
        # Until a heap is full, use the tile's k-th largest lower bound as the pruning threshold.
        estimates, errors = queries.bounds(candidates)
        estimates[self_rows, self_columns] = -np.inf
        thresholds = np.maximum(
            kth_scores, np.partition(estimates - errors, -k, axis=1)[:, -k]
        )
        rescore_mask = estimates + errors >= thresholds[:, None]
    else:
        rescore_mask = queries.may_reach(candidates, kth_scores)
    rescore_mask[self_rows, self_columns] = False

    rows, columns = _nonzero_indices(rescore_mask)
    scores = queries.scores(candidates, rows, columns)
    is_better = scores > kth_scores[rows]
    entries = zip(
        scores[is_better].tolist(),
        (-vec_id for vec_id in candidates.ids[columns[is_better]].tolist()),
    )
    for row, entry in zip(rows[is_better].tolist(), entries):
        (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
            heaps[row], entry
        )


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries. Much faster than `nonzero` for sparse masks."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    results = {}
    for query_id, query_rows in groupby(rows, itemgetter(0)):
        top_k = []
        for _, scores, vec_ids in query_rows:
            top_k = list(
                islice(
                    heapq.merge(
                        top_k,
                        zip(scores, (-vec_id for vec_id in vec_ids)),
                        reverse=True,
                    ),
                    k,
                )
            )
        results[query_id] = top_k
        if len(results) == QUERY_TILE:
            yield from _to_top_k_table(results).to_batches()
            results = {}
    yield from _to_top_k_table(results).to_batches()


def _to_top_k_table(results: dict[int, list[tuple[float, int]]]) -> pa.Table:
    return pa.table(
        {
            "query_id": pa.array(list(results), pa.int64()),
            "scores": pa.array(
                [[score for score, _ in top_k] for top_k in results.values()],
                pa.list_(pa.float64()),
            ),
            "vec_ids": pa.array(
                [[-neg_id for _, neg_id in top_k] for top_k in results.values()],
                pa.list_(pa.int64()),
            ),
        }
    )
