"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from every longer one (method C, with exclusions). The model is static, so a
byte's cost depends only on the preceding bytes and is computed once per distinct n-gram in a chunk.
A text is assigned the language that encodes it in the fewest bits. If even that encoding is much
larger than the raw bytes, the text is considered to be in none of the trained languages.

N-grams are packed into integers with the most recent byte lowest. Texts are left-padded with zero bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.llm.rows import text_key, sample_training_texts
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    flatten_bytes,
    map_batches,
    segment_sums,
    make_text_udf,
    split_text_batches,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_ORDER = 6
BYTE_VALUES = 256
# Penalty on the unknown-language hypothesis, so that a few unusual bytes can't trigger it.
UNTRAINED_COST_BITS = 64


@dataclass(frozen=True)
class _Level:
    """The contexts of one length and the n-grams that extend them by one byte. Both are sorted.

    `excluded` is the parent (one byte shorter) context's total count for the bytes observed in this context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    branches: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language, built from counts of n-grams of `order` + 1 bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_Level] = []
        for length in range(order + 1):
            suffixes, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            contexts, starts, branches = np.unique(
                suffixes >> 8, return_index=True, return_counts=True
            )
            parent_counts = np.zeros_like(suffix_counts)
            if self.levels:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(suffixes, length))
                ]
            totals = np.add.reduceat(suffix_counts, starts)
            excluded = np.add.reduceat(parent_counts, starts)
            self.levels.append(
                _Level(suffixes, suffix_counts, contexts, totals, branches, excluded)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending)
            context_idx, has_context = _search_sorted_keys(
                level.contexts, _last_bytes(ngrams[rows] >> 8, length)
            )
            rows = rows[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, is_seen = _search_sorted_keys(
                level.grams, _last_bytes(ngrams[rows], length + 1)
            )
            denominator = (
                level.totals[context_idx] - excluded[rows] + level.branches[context_idx]
            )
            bits[rows] -= np.log2(
                np.where(is_seen, level.counts[ngram_idx], level.branches[context_idx])
                / denominator
            )
            excluded[rows] = level.excluded[context_idx]
            is_pending[rows] = ~is_seen
        bits[is_pending] += np.log2(max(BYTE_VALUES - len(self.levels[0].grams), 1))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 3, max_training_bytes: int = 2**24
    ) -> LanguageModel:
        """Train on `text` and `lang`. Documents missing either are skipped, and duplicates count once.

        Whole texts are sampled up to `max_training_bytes`, split equally across languages, which also
        bounds the model size. Allow about a megabyte or more per language.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
        labelled = documents.select(
            col("lang").cast("string").alias("label"), text_key()
        )
        sample = sample_training_texts(documents, labelled, max_training_bytes)
        partial_counts = map_batches(
            sample,
            partial(_count_ngrams, order=order),
            "label string, gram long, count long",
        )
        counts = (
            partial_counts.groupBy("label", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        trees = {}
        for language in sorted(counts["label"].unique().to_pylist()):
            language_counts = counts.filter(pc.field("label") == language)
            trees[language] = ContextTree(
                language_counts["gram"].to_numpy(),
                language_counts["count"].to_numpy(),
                order,
            )
        return cls(trees, order)

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of the most likely `language` for the full text and its posterior probability, `score`.

        Ties are broken by language name. Text in an unseen script, or encoded data, gets the nearest
        language with a score near 0. Returns 'und' with score 0 if the text is null or has no letters,
        or if the model has no trained languages.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("language"), lit(0.0).alias("score")
        )
        if not self.trees:
            return undetermined
        predict_udf = make_text_udf(
            spark, self._best_languages, "language string, score double"
        )
        return when(sanitize_text(text).rlike(r"\p{L}"), predict_udf(text)).otherwise(
            undetermined
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngram_chunks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            for language_idx, tree in enumerate(self.trees.values()):
                lengths[:, language_idx] += segment_sums(
                    tree.bits(unique_ngrams)[inverse], offsets
                )
        return lengths

    def _best_languages(self, texts: pa.Array) -> pa.Array:
        lengths = self.code_lengths(texts)
        candidate_lengths = np.column_stack(
            [lengths, 8.0 * pc.binary_length(texts).to_numpy() + UNTRAINED_COST_BITS]
        )
        odds = np.exp2(candidate_lengths.min(axis=1, keepdims=True) - candidate_lengths)
        score = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        language = pa.array(list(self.trees)).take(lengths.argmin(axis=1))
        return pa.StructArray.from_arrays([language, score], ["language", "score"])


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score` for a trained language, with all their columns."""
    scored = documents.select(
        struct("*").alias("document"),
        model.predict(documents.sparkSession).alias("best"),
    )
    is_identified = (col("best.language") != UNDETERMINED) & (
        col("best.score") >= min_score
    )
    return scored.filter(is_identified).select("document.*")


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte in bounded chunks, with the text offsets relative to each chunk."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    windows = np.ndarray(len(data), ">i8", padded, strides=1)
    for start in range(0, len(data), SLICE_BYTES):
        ngrams = _last_bytes(
            windows[start : start + SLICE_BYTES].astype(np.int64), order + 1
        )
        for position in range(order):
            boundary_idx = offsets + (position - start)
            boundary_idx = boundary_idx[
                (boundary_idx >= 0) & (boundary_idx < len(ngrams))
            ]
            ngrams[boundary_idx] = _last_bytes(ngrams[boundary_idx], position + 1)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for label in batch["label"].unique():
            for ngrams, _ in _iter_ngram_chunks(
                batch["text"].filter(pc.equal(batch["label"], label)), order
            ):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(unique_ngrams)),
                        "gram": unique_ngrams,
                        "count": counts,
                    }
                )


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (BYTE_VALUES**count - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted keys, returning an in-bounds index for each query and whether it was found."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
