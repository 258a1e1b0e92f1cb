"""Score toxicity by comparing a text's compressed size under toxic and non-toxic dictionaries.

Two preprocessing steps make the difference informative. First, each word is replaced by fixed-length
hashes of the word and its stem, so dictionaries match words and their inflections rather than
arbitrary substrings. Second, each dictionary is trained only on words distinctive of its class, so
its capacity isn't wasted on shared vocabulary.

Each text is split into windows. A window is flagged if the bytes saved by the toxic dictionary reach
a threshold, and is weighted by its saving as a multiple of the median flagged saving, so several
insults in one window all count. A text is scored both as a whole and by its most toxic span, so
surrounding clean text doesn't mask a toxic passage. The threshold, median saving and score are
calibrated on labelled texts using out-of-fold savings.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, xxhash64
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.rows import text_key, sample_training_texts
from tallyhouse.llm.tasks import (
    lengths_to_offsets,
    slice_by_bytes,
    segment_sums,
    make_text_udf,
)
from tallyhouse.llm.words import split_words

WINDOW_WORDS = 16
# Prefix stemming needs no language-specific rules. The word and its stem each get an 8-byte hash.
STEM_LETTERS = 6
WORD_BYTES = 16
# Zstandard leaves a block uncompressed if the gain is too small. Leading zero padding makes every saving measurable.
LEAD_CODES = 4
DICTIONARY_BYTES = 2**17
# Minimum frequency ratio and log-likelihood ratio (in nats) for a word to be distinctive of a class.
DISTINCTIVE_WORD_RATIO = 8
DISTINCTIVE_WORD_EVIDENCE = 5
NUM_FOLDS = 5
THRESHOLDS = (1, 2, 4, 8, 12, 16)
# Windows are not independent, so log-likelihood ratios beyond roughly this value are damped logarithmically.
DAMPING = 4
RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the non-toxic and toxic Zstandard dictionaries. Methods take texts as arrays of word hashes."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(cls, texts: list[np.ndarray], is_toxic: np.ndarray) -> Dictionaries:
        vocabularies = [np.unique(hashes) for hashes in texts]
        non_toxic = list(compress(vocabularies, ~is_toxic))
        toxic = list(compress(vocabularies, is_toxic))
        return cls(
            _train_dictionary(_extract_distinctive_words(non_toxic, toxic)),
            _train_dictionary(_extract_distinctive_words(toxic, non_toxic)),
        )

    def savings(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Return the bytes saved by the toxic dictionary over the non-toxic one, per window of each text."""
        compress_non_toxic = _make_compressor(self.ordinary).compress
        compress_toxic = _make_compressor(self.toxic).compress
        padding = bytes(8 * LEAD_CODES)
        window_bytes = WORD_BYTES * WINDOW_WORDS
        savings = []
        for encoded in map(np.ndarray.tobytes, texts):
            windows = (
                padding + encoded[start : start + window_bytes]
                for start in range(0, len(encoded), window_bytes)
            )
            savings.append(
                np.fromiter(
                    (
                        len(compress_non_toxic(window)) - len(compress_toxic(window))
                        for window in windows
                    ),
                    np.int16,
                )
            )
        return savings


@dataclass(frozen=True)
class Calibration:
    """Convert per-window savings to a toxicity probability.

    `rates` holds the fractions of flagged windows in non-toxic and toxic text. `step` is the median
    saving of flagged windows in toxic text.
    """

    threshold: int
    step: float
    rates: tuple[float, float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, savings: list[np.ndarray], is_toxic: np.ndarray, toxic_share: float
    ) -> Calibration:
        """Select the threshold and logistic fit that minimise log loss, using `toxic_share` as the class prior."""
        sample_weights = np.where(
            is_toxic,
            toxic_share / is_toxic.mean(),
            (1 - toxic_share) / (~is_toxic).mean(),
        )
        candidates = []
        toxic_savings = np.concatenate(list(compress(savings, is_toxic)))
        for threshold in THRESHOLDS:
            flag_counts, window_counts = _count_flags(savings, threshold)
            rates = tuple(
                (flag_counts[mask].sum() + 0.5) / (window_counts[mask].sum() + 1)
                for mask in (~is_toxic, is_toxic)
            )
            median_saving = (
                np.median(toxic_savings[toxic_savings >= threshold])
                if flag_counts[is_toxic].any()
                else np.inf
            )
            features = _build_features(savings, threshold, median_saving, rates)
            weights = _fit_logistic_regression(features, is_toxic, sample_weights)
            loss = sample_weights @ np.logaddexp(
                0, np.where(is_toxic, -1, 1) * (features @ weights)
            )
            candidates.append((loss, cls(threshold, median_saving, rates, weights)))
        return min(candidates, key=lambda candidate: candidate[0])[1]

    def probabilities(self, savings: list[np.ndarray]) -> np.ndarray:
        has_words = [len(text_savings) > 0 for text_savings in savings]
        features = _build_features(savings, self.threshold, self.step, self.rates)
        return np.where(has_words, _sigmoid(features @ self.weights), 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression-based toxicity classifier. If the training data lacks either class, only `toxic_share` is set."""

    toxic_share: float
    dictionaries: Dictionaries | None = None
    calibration: Calibration | None = None

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_training_bytes: int = 2**24
    ) -> ToxicityModel:
        """Train on documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`; other values are ignored.

        Training uses at most `max_training_bytes` of deduplicated, untruncated texts, half per class.
        """
        valid_labels = (
            labels.select("doc_id", col("toxic").cast("int").alias("label"))
            .filter("label IN (0, 1)")
            .distinct()
        )
        toxic_share = valid_labels.agg(avg("label")).first()[0] or 0.0
        labelled = documents.select("doc_id", text_key()).join(valid_labels, "doc_id")
        sample = sample_training_texts(
            documents, labelled, max_training_bytes
        ).withColumn("draw", xxhash64("text"))
        examples = sample.toArrow().sort_by(
            [("label", "ascending"), ("draw", "ascending")]
        )
        is_toxic = examples["label"].to_numpy() == 1
        if is_toxic.all() or not is_toxic.any():
            return cls(toxic_share)

        raw_texts = examples["text"].combine_chunks()
        texts = [
            hashes
            for row_slice in slice_by_bytes(raw_texts)
            for hashes in encode_words(raw_texts[row_slice])
        ]
        savings = [None] * len(texts)
        for fold in range(NUM_FOLDS):
            train_mask = np.arange(len(texts)) % NUM_FOLDS != fold
            fold_dictionaries = Dictionaries.train(
                list(compress(texts, train_mask)), is_toxic[train_mask]
            )
            savings[fold::NUM_FOLDS] = fold_dictionaries.savings(texts[fold::NUM_FOLDS])
        return cls(
            toxic_share,
            Dictionaries.train(texts, is_toxic),
            Calibration.fit(savings, is_toxic, toxic_share),
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that all or part of a text is toxic, or 0 for null or blank text.

        A model trained on fewer than two classes returns the prior, `toxic_share`, for every text.
        """
        if self.dictionaries is None:
            return lit(self.toxic_share)
        return make_text_udf(spark, self._probabilities, "double")(text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration.probabilities(
                self.dictionaries.savings(encode_words(texts))
            )
        )


def encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as interleaved word and stem hashes, ignoring punctuation."""
    words = split_words(texts, with_marks=False)
    stems = pc.utf8_slice_codeunits(
        words.distinct.cast(pa.large_string()), 0, STEM_LETTERS
    ).cast(pa.large_binary())
    hashes = np.column_stack(
        [_hash_strings(words.distinct, seed=0), _hash_strings(stems, seed=1)]
    )
    return [
        text_hashes.ravel()
        for text_hashes in np.split(hashes[words.places], words.offsets[1:-1])
    ]


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False), repeat(seed)),
        np.uint64,
    )


def _extract_distinctive_words(
    class_vocabs: list[np.ndarray], other_vocabs: list[np.ndarray]
) -> list[bytes]:
    """Filter each text's vocabulary in `class_vocabs` to the words distinctive of that class, dropping empty results."""
    if not class_vocabs or not other_vocabs:
        return []
    offsets = lengths_to_offsets([len(vocab) for vocab in class_vocabs])
    words, word_indices = np.unique(
        np.concatenate(class_vocabs + other_vocabs), return_inverse=True
    )
    class_counts, other_counts = (
        np.bincount(indices, minlength=len(words))
        for indices in np.split(word_indices, offsets[-1:])
    )
    pooled_rate = (class_counts + other_counts) / (
        len(class_vocabs) + len(other_vocabs)
    )
    log_ratios = sum(
        counts * np.log(np.maximum(counts, 1) / (len(vocabs) * pooled_rate))
        for counts, vocabs in (
            (class_counts, class_vocabs),
            (other_counts, other_vocabs),
        )
    )
    is_distinctive = (
        class_counts * len(other_vocabs)
        >= DISTINCTIVE_WORD_RATIO * other_counts * len(class_vocabs)
    ) & (log_ratios >= DISTINCTIVE_WORD_EVIDENCE)
    samples = (
        words[indices[is_distinctive[indices]]].tobytes()
        for indices in np.split(word_indices[: offsets[-1]], offsets[1:-1])
    )
    return [sample for sample in samples if sample]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated samples if there are too few to train on."""
    try:
        content = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        content = b"".join(samples)[:DICTIONARY_BYTES]
    # Pad the end because the compressor doesn't index the last bytes of a dictionary.
    return content + b"\xff" * 16


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, since entropy tables would also affect windows with no match."""
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    search_options = {
        "strategy": zstandard.STRATEGY_DFAST,
        "min_match": 7,
        "hash_log": 19,
        "chain_log": 18,
        "window_log": 18,
    }
    parameters = zstandard.ZstdCompressionParameters(**search_options)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _count_flags(
    savings: list[np.ndarray], threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    window_counts = np.array([len(text_savings) for text_savings in savings])
    return (
        segment_sums(
            np.concatenate(savings) >= threshold, lengths_to_offsets(window_counts)
        ),
        window_counts,
    )


def _build_features(
    savings: list[np.ndarray],
    threshold: int,
    median_saving: float,
    rates: tuple[float, float],
) -> np.ndarray:
    """Build the feature matrix: an intercept and the damped log-likelihood ratio of each text's flags."""
    non_toxic_rate, toxic_rate = rates
    flagged_llr = np.log(toxic_rate / non_toxic_rate)
    unflagged_llr = np.log((1 - toxic_rate) / (1 - non_toxic_rate))
    window_llrs = (
        np.where(
            text_savings >= threshold,
            np.rint(text_savings / median_saving).clip(1) * flagged_llr,
            unflagged_llr,
        )
        for text_savings in savings
    )
    text_llrs = np.array([_aggregate_log_ratios(llrs) for llrs in window_llrs])
    return np.column_stack([np.ones(len(text_llrs)), np.arcsinh(text_llrs / DAMPING)])


def _aggregate_log_ratios(log_ratios: np.ndarray) -> float:
    """Return the total over all windows or, if larger, the maximum subarray sum less a multiple-comparisons penalty."""
    prefix_sums = np.append(0, log_ratios.cumsum())
    num_spans = max(len(log_ratios) * (len(log_ratios) + 1) // 2, 1)
    return max(
        prefix_sums[-1],
        (prefix_sums - np.minimum.accumulate(prefix_sums)).max() - np.log(num_spans),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimise the weighted log loss with a small L2 penalty using Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (sample_weights * (probs - labels)) + ridge @ weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
