"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Each task traverses pairs of trie nodes. The distance between their prefixes accumulates with depth,
and a pair is pruned, along with its descendants, once that distance exceeds the error budget.

No task holds the whole trie. By the pigeonhole principle, if the unmasked bits are split into
budget + 1 blocks, two matching fingerprints agree on at least one block. An oversized trie is therefore
partitioned by each block in turn, and the resulting subtries are joined independently. Subtries that
are still oversized, such as those full of near duplicates, are split again. No matches are lost.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, from_json, lit, struct

from tallyhouse.llm.tasks import map_batches
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import get_target_parallelism

FINGERPRINT_BITS = 64
PAIRS_PER_STEP = 2**16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of matching `fingerprint` values.

    A pair matches if it differs in at most `max_distance` bits. Tasks emit a spanning forest rather than
    every matching pair. Subtries larger than `max_leaves` are split, which does not affect the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be between 0 and {FINGERPRINT_BITS - 1}")
    # Ensure that any oversized subtrie has at least one unmasked bit per block.
    max_leaves = min(max(max_leaves, 2**max_distance), 2**62)
    subtrie_key = struct(
        "mask", col("fingerprint").bitwiseAND(col("mask")).alias("root")
    ).alias("subtrie")
    pending = materialize(fingerprints.select("fingerprint").distinct()).withColumn(
        "mask", lit(0).cast("long")
    )
    assigned_leaves, masks = [], [0]
    while masks:
        # Masks depend only on bit positions, so their number doesn't grow with the data.
        child_masks_json = json.dumps(
            {mask: _extend_mask(mask, max_distance + 1) for mask in masks}
        )
        child_masks = from_json(lit(child_masks_json), "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        leaves = pending.select(
            "fingerprint", explode(child_masks).alias("mask")
        ).select("fingerprint", subtrie_key)
        oversized = materialize(
            leaves.groupBy("subtrie")
            .count()
            .filter(col("count") > max_leaves)
            .select("subtrie")
        )
        if masks := oversized.agg(collect_set("subtrie.mask")).first()[0]:
            pending = materialize(
                lookup_join(leaves, "left_semi", subtrie=oversized).select(
                    "fingerprint", "subtrie.mask"
                )
            )
            leaves = lookup_join(leaves, "left_anti", subtrie=oversized)
        assigned_leaves.append(leaves.select("subtrie.*", "fingerprint"))

    repartitioned = union_all(assigned_leaves).repartition(
        get_target_parallelism(fingerprints.sparkSession), "mask", "root"
    )
    sorted_leaves = repartitioned.sortWithinPartitions("mask", "root", "fingerprint")
    return map_batches(
        sorted_leaves, partial(_join_subtries, max_distance), "a long, b long"
    )


class Tries:
    """Path-compressed binary tries over runs of sorted, distinct fingerprints; `is_start` marks each run's start.

    Nodes are numbered leaves first. A node's fingerprints match its `prefix` in all but the
    lowest `open_bits` bits.
    """

    def __init__(self, fingerprints: np.ndarray, is_start: np.ndarray):
        self.leaves = len(fingerprints)
        values = fingerprints.view(np.uint64)
        splits = np.flatnonzero(~is_start[1:])
        heights = _bit_lengths(values[splits] ^ values[splits + 1])
        self.prefix = np.concatenate([values, values[splits]])
        self.open_bits = np.concatenate([np.zeros(self.leaves, np.uint8), heights])
        self.children = np.zeros((2, len(self.prefix)), np.intp)

        # Merge adjacent subtrees bottom-up. Each subtree is indexed by its leftmost and rightmost leaves.
        roots = np.arange(self.leaves)
        other_end = np.arange(self.leaves)
        for height in np.unique(heights):
            split_idx = np.flatnonzero(heights == height)
            left = splits[split_idx]
            right = splits[split_idx] + 1
            nodes = self.leaves + split_idx
            self.children[:, nodes] = roots[left], roots[right]
            first, last = other_end[left], other_end[right]
            roots[first] = roots[last] = nodes
            other_end[first], other_end[last] = last, first

    def close_pairs(self, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-trie leaf pair within Hamming distance `budget` exactly once, in bounded batches."""
        stack = [self.children[:, self.leaves :]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            heights = self.open_bits[pairs]
            taller, shorter = np.where(heights[0] >= heights[1], pairs, pairs[::-1])
            suffix_bits = heights.max(axis=0)
            distance = np.bitwise_count(
                (self.prefix[taller] ^ self.prefix[shorter]) >> suffix_bits
            )
            is_match = (distance <= budget) & (suffix_bits == 0)
            should_descend = (distance <= budget) & (suffix_bits > 0)
            if is_match.any():
                yield taller[is_match], shorter[is_match]
            if should_descend.any():
                child_nodes = self.children.take(taller[should_descend], axis=1).ravel()
                stack.append(
                    np.stack([child_nodes, np.tile(shorter[should_descend], 2)])
                )


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Return one extended mask per block of unmasked bits, as signed 64-bit integers."""
    unmasked_bits = [
        1 << bit if bit < FINGERPRINT_BITS - 1 else -1 << bit
        for bit in range(FINGERPRINT_BITS)
        if not mask >> bit & 1
    ]
    return [mask | sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]


def _join_subtries(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fingerprints, is_start in _rebatch_by_subtrie(batches):
        parents = np.arange(len(fingerprints))
        for left, right in Tries(fingerprints, is_start).close_pairs(budget):
            parents = _merge_components(parents, left, right)
        non_roots = np.flatnonzero(parents != np.arange(len(parents)))
        yield pa.record_batch(
            {"a": fingerprints[parents[non_roots]], "b": fingerprints[non_roots]}
        )


def _rebatch_by_subtrie(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to subtrie boundaries, yielding fingerprints and a boolean mask of subtrie starts."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("mask", "root", "fingerprint")],
            ]
        )
        is_start = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        last_start = np.flatnonzero(is_start)[-1]
        yield rows[2, :last_start], is_start[:last_start]
        buffered = rows[:, last_start:]
    yield buffered[2], np.arange(buffered.shape[1]) == 0


def _merge_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the pairs with union-find and return each node's root, the smallest index in its component."""
    while (is_unmerged := parents[left] != parents[right]).any():
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values)
