"""SimHash near-duplicate detection. Documents are grouped transitively by the Hamming distance of their fingerprints."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from tallyhouse.llm.hamming_trie import FINGERPRINT_BITS, find_spanning_edges
from tallyhouse.llm.rows import (
    select_representatives,
    filter_kept_documents,
    with_serial_ids,
    row_key,
)
from tallyhouse.llm.tasks import make_text_udf
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Matches a chunk of text that ends on a word boundary and is short enough for its shingle count to fit in 16 bits.
CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHash:
    """Computes SimHash fingerprints. A bit is 1 if it is set in more than half of a text's XXH64 shingle hashes.

    A-Z is lower-cased and words are split on ASCII whitespace. A shingle is `shingle_words` words joined
    by spaces, and every occurrence counts. A shorter text is one shingle. A text without words has fingerprint zero.
    """

    shingle_words: int = 4
    seed: int = 42

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's fingerprint as a signed 64-bit integer."""
        majority_bits = np.array(
            [
                self._majorities(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
        return pa.array(np.packbits(majority_bits).view(np.int64))

    def _majorities(self, text: bytes) -> np.ndarray:
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        shingle_count = 0
        for shingles in self._shingles(text):
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)),
                np.uint64,
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            shingle_count += len(hashes)
        return 2 * bit_counts > shingle_count

    def _shingles(self, text: bytes) -> Iterator[Iterator[tuple[bytes, ...]]]:
        """Yield shingles as word tuples, one chunk at a time to avoid splitting a large text all at once."""
        words, is_short = [], True
        for chunk in CHUNK_PATTERN.finditer(text):
            words += chunk[0].lower().split()
            if len(words) >= self.shingle_words:
                yield zip(*(words[offset:] for offset in range(self.shingle_words)))
                words, is_short = words[len(words) - self.shingle_words + 1 :], False
        if words and is_short:
            yield iter([tuple(words)])


def find_near_duplicates(
    documents: DataFrame, hashing: SimHash = SimHash(), max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `row`, `doc_id`, `fingerprint`, `keep_id` (the group's smallest id),
    `group_size` and `kept`. Null and blank texts have fingerprint zero and are linked like any other.
    Null ids sort last. Duplicate rows are all counted, and exactly one row per group is kept.
    Other columns are ignored.
    """
    fingerprint_udf = make_text_udf(
        documents.sparkSession, hashing.fingerprints, "long"
    )
    fingerprints = with_serial_ids(
        documents.select(row_key(), fingerprint_udf("text").alias("fingerprint"))
    )
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    members = lookup_join(fingerprints, "left", fingerprint=components).withColumn(
        "group", coalesce("group", "fingerprint")
    )
    return select_representatives(materialize(members), largest_id=False)


def drop_near_copies(
    documents: DataFrame, hashing: SimHash = SimHash(), max_distance: int = 4
) -> DataFrame:
    """Drop near-duplicates, returning the documents kept by `find_near_duplicates` with all their columns."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, hashing, max_distance)
    )
