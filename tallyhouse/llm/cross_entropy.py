"""Score document similarity to a target corpus by cross-entropy difference (Moore and Lewis, 2010).

Two word n-gram models are fitted: a target model on all target texts and a background model on all
documents. They share a vocabulary, order and Dirichlet smoothing, and background counts are scaled to
the target size. Scoring is leave-one-out, so a document does not benefit from its own counts.

The vocabulary includes every word in both inputs, regardless of frequency or length. Words are keyed
by odd 64-bit hashes and longer n-grams by even ones, so no vocabulary table is needed.

The counts grow with the corpus, so they stay distributed. Texts are encoded as blocks of hashed
words. Each block pre-aggregates its n-gram counts and sends them to the owning shards, so a hot key
costs one entry per block. Each shard makes two streaming passes over its input, one to sum the counts
and one to serve lookups, and keeps only its own n-gram totals in memory. A target text that is also a
document is sent only as a document, with counts for both models. Lookup responses are routed to the
bucket that stores each block, so the blocks themselves are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.rows import row_key, prefiltered_join
from tallyhouse.llm.tasks import (
    map_batches,
    lengths_to_offsets,
    segment_sums,
    split_text_batches,
    sanitize_text,
)
from tallyhouse.llm.words import split_words
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_bucketed
from tallyhouse.sources.sizes import get_target_parallelism

# The boundary token marks the start and end of each text. It is the empty string, which never occurs as a word.
BOUNDARY_HASH = np.uint64(xxh3_64_intdigest(b"") | 1).view(np.int64)
RESPONSES_PER_BATCH = 256
# Odd multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class NgramSettings:
    """N-gram model settings. `prior` is the weight, in tokens, of the next lower-order model in each context.

    Block and shard sizes limit per-task memory and do not affect results.
    """

    order: int = 2
    prior: float = 1000.0
    block_bytes: int = 2**21
    shard_grams: int = 2**21

    def __post_init__(self):
        if self.order < 1 or self.prior <= 0:
            raise ValueError(f"impossible settings: {self}")


def cross_entropy_difference(
    documents: DataFrame, target: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return `doc_id`, `in_target`, `n_tokens`, `target_bits`, `background_bits` and `difference` per document.

    The bits columns hold mean loss per token; a lower `difference` means greater similarity to the target.
    Both inputs need `doc_id` and `text`, and a document is `in_target` if a target row matches on both.
    End of text counts as a token, so a null or empty text has one token. Duplicate rows are all counted.
    If the target is empty, every difference is 0. Other columns are ignored.
    """
    corpus_texts, target_texts = (
        df.select(col("doc_id").cast("long"), "text").select(
            row_key(), sanitize_text().alias("text")
        )
        for df in (documents, target)
    )
    corpus_blocks = _build_blocks(corpus_texts, settings)
    membership, unmatched_keys = _find_target_members(corpus_blocks, target_texts)
    target_blocks = _build_blocks(
        prefiltered_join(target_texts, unmatched_keys, "row", "left_semi"), settings
    )

    aggs = F.sum(F.size("rows")), F.sum("tokens"), F.sum(F.size("words"))
    target_only_stats, corpus_stats = (
        np.array(df.agg(*aggs).fillna(0).first())
        for df in (target_blocks, corpus_blocks)
    )
    overlap_stats = membership.agg(F.sum("texts"), F.sum("tokens")).fillna(0).first()
    text_counts, token_counts = np.array(
        [target_only_stats[:2] + overlap_stats, corpus_stats[:2]]
    ).T
    _, total_tokens, max_words = (target_only_stats + corpus_stats).tolist()
    max_ngrams = sum(
        min(total_tokens, (max_words + 1) ** order)
        for order in range(1, settings.order + 1)
    )
    models = _ModelStats(
        settings,
        max(ceil(max_ngrams / settings.shard_grams), 1),
        text_counts,
        token_counts,
    )

    num_partitions = get_target_parallelism(documents.sparkSession)
    counts_schema = "shard long, block long, keys binary, counts binary"
    members = membership.select("block", "members").repartition(num_partitions, "block")
    labeled_blocks = corpus_blocks.join(members.hint("shuffle_hash"), "block", "left")
    target_counts = map_batches(
        target_blocks.withColumn("block", lit(None).cast("long")).drop("rows"),
        models.tally,
        counts_schema,
    )
    corpus_counts = map_batches(labeled_blocks, models.tally, counts_schema)
    two_pass_rows = (
        target_counts.union(corpus_counts)
        .repartition(num_partitions, "shard")
        .withColumn("is_question", explode(lit([False, True])))
    )
    by_shard = two_pass_rows.filter(
        "block IS NOT NULL OR NOT is_question"
    ).sortWithinPartitions("shard", "is_question")
    response_schema = "shard long, block long, words long, totals binary"
    responses = map_batches(
        by_shard, partial(_lookup_ngram_totals, settings.shard_grams), response_schema
    )

    by_block = labeled_blocks.groupBy("block")
    scores = by_block.cogroup(
        responses.repartition(num_partitions, "block").groupBy("block")
    ).applyInArrow(
        lambda block, totals: models.score(block, totals),
        "doc_id long, in_target boolean, n_tokens long, target_bits double, background_bits double",
    )
    return scores.withColumn("difference", col("target_bits") - col("background_bits"))


def _find_target_members(
    blocks: DataFrame, target: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each block's target `members` with their `texts` and `tokens` counts, and the unmatched target keys.

    `place` is a member's index in its block. `times` is the row's count in the target for its first
    occurrence in the corpus, and 0 for later duplicates.
    """
    target_counts = materialize(target.groupBy("row").count())
    exploded = blocks.select(
        "block", posexplode(arrays_zip("rows", "lengths")).alias("place", "text")
    )
    positions = materialize(
        exploded.selectExpr(
            "block", "place", "text.rows AS row", "text.lengths AS tokens"
        )
    )
    position = struct("block", "place")
    first_positions = materialize(
        target_counts.join(
            positions.groupBy("row").agg(F.min(position).alias("first")), "row", "left"
        )
    )
    weight = when(position == col("first"), col("count")).otherwise(0)
    by_block = lookup_join(positions, row=first_positions).groupBy("block")
    membership = by_block.agg(
        collect_list(struct("place", weight.alias("times"))).alias("members"),
        F.sum(weight).alias("texts"),
        F.sum(weight * col("tokens")).alias("tokens"),
    )
    return materialize(membership), materialize(
        first_positions.filter(isnull("first")).select("row")
    )


def _build_blocks(texts: DataFrame, settings: NgramSettings) -> DataFrame:
    """Encode texts as blocks and materialize them so that block IDs and contents are stable across task retries."""
    encode = partial(_encode_blocks, settings.block_bytes)
    rows_type = "array<struct<doc_id: long, text_hash: long>>"
    schema = f"rows {rows_type}, tokens long, lengths array<long>, words array<long>, ids binary"
    blocks = map_batches(texts, encode, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    return materialize_bucketed(
        blocks, "block", get_target_parallelism(texts.sparkSession)
    )


def _encode_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode blocks. `ids` are 1-based indices into the distinct hashes in `words`; 0 is the boundary."""
    for batch in split_text_batches(batches, size):
        words = split_words(batch["text"])
        hashes = (
            np.fromiter(
                map(xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            | 1
        )
        # Assign small IDs to frequent words for better compression.
        frequency_order = np.argsort(-np.bincount(words.places), kind="stable")
        ids = np.insert(
            (np.argsort(frequency_order) + 1)[words.places], words.offsets[1:], 0
        )
        yield pa.record_batch(
            {
                "rows": pa.ListArray.from_arrays([0, len(batch)], batch["row"]),
                "tokens": [len(ids)],
                "lengths": pa.ListArray.from_arrays(
                    [0, len(batch)], np.diff(words.offsets) + 1
                ),
                "words": pa.ListArray.from_arrays(
                    [0, len(hashes)], hashes[frequency_order].view(np.int64)
                ),
                "ids": [_compress_ints(ids)],
            }
        )


@dataclass(frozen=True)
class _ModelStats:
    """Model statistics shared by all tasks. `texts` and `tokens` are (target, background) count pairs."""

    settings: NgramSettings
    shards: int
    texts: np.ndarray
    tokens: np.ndarray

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count n-grams in each block and emit one row per shard. Keys are sorted and delta-encoded."""
        for block in (block for batch in batches for block in batch.to_struct_array()):
            ngrams = self._gram_keys(block)
            keys, occurrences = np.unique(ngrams, return_counts=True)
            counts = np.outer(
                [not block["block"].is_valid, block["block"].is_valid], occurrences
            )
            if block["block"].is_valid:
                weights = np.repeat(
                    _target_membership(block)[1], _document_lengths(block)
                )
                for order_keys in ngrams[:, weights > 0]:
                    np.add.at(
                        counts[0],
                        np.searchsorted(keys, order_keys),
                        weights[weights > 0],
                    )
            # Range-partition the key space evenly across shards.
            splits = np.searchsorted(
                ((keys >> 32) + 2**31) * self.shards >> 32, np.arange(1, self.shards)
            )
            yield pa.record_batch(
                {
                    "shard": np.arange(self.shards),
                    "block": pa.repeat(block["block"], self.shards),
                    "keys": [
                        _compress_ints(np.diff(part, prepend=0))
                        for part in np.split(keys, splits)
                    ],
                    "counts": [
                        _compress_ints(part.ravel())
                        for part in np.split(counts, splits, axis=1)
                    ],
                }
            )

    def score(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute per-document losses for one block, given its n-gram totals in request order."""
        (block,) = blocks.to_struct_array()
        lengths = _document_lengths(block)
        vocabulary_size = responses["words"].to_numpy().sum()
        offsets = lengths_to_offsets(lengths)
        doc_idx = np.repeat(np.arange(len(lengths)), lengths)
        keys, key_indices = np.unique(self._gram_keys(block), return_inverse=True)
        shard_totals = [
            _decompress_ints(blob.as_py()).reshape(2, -1)
            for blob in responses.sort_by("shard")["totals"]
        ]
        totals = np.hstack(shard_totals)
        in_doc_counts = [
            _count_occurrences(doc_idx * len(keys) + order_indices)
            for order_indices in key_indices
        ]

        in_target = _target_membership(block)[0]
        scores = {
            "doc_id": block["rows"].values.field("doc_id"),
            "in_target": in_target,
            "n_tokens": lengths,
        }
        for model, (name, is_member) in enumerate(
            {"target_bits": in_target[doc_idx], "background_bits": 1}.items()
        ):
            scale = self.tokens[0] / max(self.tokens[model], 1)
            probability = 1 / vocabulary_size
            prior = vocabulary_size
            context_counts = self.tokens[model] - is_member * lengths[doc_idx]
            for order_indices, held_out_counts in zip(key_indices, in_doc_counts):
                counts = totals[model][order_indices] - is_member * held_out_counts
                probability = (scale * counts + prior * probability) / (
                    scale * context_counts + prior
                )
                # The n-gram ending just before a token is its context at the next order. Each text has one start context.
                context_counts = np.roll(counts, 1)
                prior = self.settings.prior
                context_counts[offsets[:-1]] = self.texts[model] - (
                    in_target if model == 0 else 1
                )
            scores[name] = -segment_sums(np.log2(probability), offsets) / lengths
        return pa.table(scores)

    def _gram_keys(self, block: pa.StructScalar) -> np.ndarray:
        """Return the key of the n-gram ending at each token, with one row per n-gram order."""
        words = np.append(BOUNDARY_HASH, block["words"].values.to_numpy())[
            _decompress_ints(block["ids"].as_py())
        ]
        starts = lengths_to_offsets(_document_lengths(block))[:-1]
        keys = [words]
        start_context = np.array([BOUNDARY_HASH])
        for _ in range(1, self.settings.order):
            contexts = np.roll(keys[-1], 1)
            contexts[starts] = start_context
            keys.append(_extend_ngram_keys(contexts, words))
            start_context = _extend_ngram_keys(start_context, BOUNDARY_HASH)
        return np.stack(keys)


def _document_lengths(block: pa.StructScalar) -> np.ndarray:
    return block["lengths"].values.to_numpy()


def _target_membership(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each document in a block is in the target, and how many target rows it represents."""
    in_target = np.zeros(len(block["lengths"]), bool)
    weights = np.zeros(len(block["lengths"]), np.int64)
    for member in block["members"].as_py() or []:
        in_target[member["place"]], weights[member["place"]] = True, member["times"]
    return in_target, weights


def _extend_ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend n-gram keys by one word. The context is rehashed so that keys depend on word order."""
    mixed = contexts.view(np.uint64)
    for _ in range(2):
        mixed = (mixed ^ mixed >> 32) * HASH_MULTIPLIER
    return (mixed.view(np.int64) ^ words) & ~1


def _lookup_ngram_totals(
    shard_grams: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield both models' totals for each document block's n-grams, with the shard's vocabulary size in `words`."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (shard, is_lookup), shard_rows in groupby(
        rows, itemgetter("shard", "is_question")
    ):
        if not is_lookup:
            keys, totals = _sum_counts(shard_rows, shard_grams)
            num_words = np.count_nonzero(keys & 1)
            continue
        while requests := list(islice(shard_rows, RESPONSES_PER_BATCH)):
            key_indices = (
                np.searchsorted(keys, np.cumsum(_decompress_ints(request["keys"])))
                for request in requests
            )
            yield pa.record_batch(
                {
                    "shard": [shard] * len(requests),
                    "block": [request["block"] for request in requests],
                    "words": [num_words] * len(requests),
                    "totals": [
                        _compress_ints(totals.take(indices, axis=1).ravel())
                        for indices in key_indices
                    ],
                }
            )


def _sum_counts(
    rows: Iterable[dict], merge_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate a shard's partial counts into sorted keys and one row of totals per model."""
    partials, num_unmerged = [], 0
    for row in rows:
        counts = _decompress_ints(row["counts"]).reshape(2, -1)
        partials.append((np.cumsum(_decompress_ints(row["keys"])), counts))
        num_unmerged += counts.shape[1]
        if num_unmerged > merge_threshold:
            partials = [_merge_counts(partials)]
            num_unmerged = 0
    return _merge_counts(partials)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    all_keys, counts = (np.hstack(arrays) for arrays in zip(*partials))
    keys, key_indices = np.unique(all_keys, return_inverse=True)
    return keys, np.stack([np.bincount(key_indices, row) for row in counts])


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times it occurs in `values`."""
    indices = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(indices)[indices]


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle integers and compress them with Zstandard. Small values leave most byte planes all zeros."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), level=1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()
