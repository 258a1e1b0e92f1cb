"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the sum of byte[i] * base**i, modulo a prime. Each chunk contributes its hash
times base**offset, so the chunks of a large document can be hashed in parallel and summed in any
order. Text is shuffled for comparison only when documents share a fingerprint and a length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from tallyhouse.llm.rows import (
    select_representatives,
    filter_kept_documents,
    with_serial_ids,
    row_key,
    prefiltered_join,
)
from tallyhouse.llm.tasks import (
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    make_text_udf,
    split_text_batches,
    sanitize_text,
)
from tallyhouse.operators.joins import lookup_join, lookup_join_on, union_all
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import get_target_parallelism

# Powers are split into low and high halves at this bit, so a chunk's dot product cannot overflow 64 bits.
HALF_BITS = 31
MAX_CHUNK_BYTES = 2**24


@dataclass(frozen=True)
class PolynomialHash:
    """Polynomial hash parameters. They do not affect which texts are considered duplicates."""

    base: int = 1_000_000_000_000_000_003
    modulus: int = 2**61 - 1
    chunk_bytes: int = 2**16

    def __post_init__(self):
        if not (
            0 < self.modulus <= 4**HALF_BITS and 0 < self.chunk_bytes <= MAX_CHUNK_BYTES
        ):
            raise ValueError("the modulus or the chunk size is out of range")

    def term(self, chunk: bytes, index: int = 0) -> int:
        """Return the fingerprint contribution of the chunk at position `index`."""
        low, high = (
            self._powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        ).tolist()
        return (
            (low + (high << HALF_BITS))
            * pow(self.base, index * self.chunk_bytes, self.modulus)
            % self.modulus
        )

    @cached_property
    def _powers(self) -> np.ndarray:
        powers = accumulate(
            repeat(self.base),
            lambda power, base: power * base % self.modulus,
            initial=1,
        )
        high, low = np.divmod(
            np.fromiter(powers, np.uint64, self.chunk_bytes), 2**HALF_BITS
        )
        return np.stack([low, high])


def find_exact_duplicates(
    documents: DataFrame, hashing: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Group documents whose full texts are identical after ASCII lowercasing, keeping the largest `doc_id`.

    Returns one row per input row: `row`, `doc_id`, `keep_id`, `group_size`, `kept`, and the normalised text's
    `fingerprint` and `text_sha256`. Null text is treated as empty, and null ids have the lowest priority.
    Duplicate rows are all counted, and exactly one row per group is kept. Other columns are ignored.
    """
    texts = documents.select(row_key(), sanitize_text().alias("text"))
    fingerprints = with_serial_ids(_compute_fingerprints(texts, hashing))
    join_keys = ["fingerprint", "size"]
    duplicate_keys = (
        fingerprints.groupBy(*join_keys)
        .agg(F.max("row").alias("group"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    candidates = lookup_join_on(
        fingerprints.select("row", *join_keys),
        materialize(duplicate_keys.drop("rows")),
        *join_keys,
    )
    groups = _verify_groups(texts, candidates, hashing.chunk_bytes)
    members = lookup_join(fingerprints.drop("size"), "left", row=groups).withColumn(
        "group", coalesce("group", "row")
    )
    return select_representatives(materialize(members), largest_id=True)


def drop_exact_copies(
    documents: DataFrame, hashing: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, with all their columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents, hashing))


def _compute_fingerprints(texts: DataFrame, hashing: PolynomialHash) -> DataFrame:
    """Fingerprint each text, hashing its first chunk map-side and repartitioning the rest across all tasks."""
    large_texts = texts.filter(octet_length("text") > hashing.chunk_bytes)
    tail_chunks = _explode_chunks(large_texts, hashing.chunk_bytes).filter("index > 0")
    repartitioned = tail_chunks.repartition(
        get_target_parallelism(texts.sparkSession), "row", "index"
    )
    terms = map_batches(
        repartitioned,
        partial(_hash_chunks, hashing),
        f"{tail_chunks.drop('chunk').schema.toDDL()}, term long",
    )
    tail_hashes = (
        terms.distinct()
        .groupBy("row")
        .agg(F.sum(col("term").cast("decimal(20, 0)")).alias("tail"))
    )

    summary_udf = make_text_udf(
        texts.sparkSession,
        partial(_summarise_texts, hashing),
        "head long, size long, sha256 string",
    )
    summaries = texts.select("row", summary_udf("text").alias("summary")).select(
        "row", "summary.*"
    )
    fingerprint = ((col("head") + coalesce("tail", lit(0))) % hashing.modulus).cast(
        "long"
    )
    joined = summaries.join(materialize(tail_hashes), "row", "left")
    return joined.select(
        "row",
        fingerprint.alias("fingerprint"),
        "size",
        col("sha256").alias("text_sha256"),
    )


def _verify_groups(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Split the candidate groups (`row`, `group`) until each contains only identical texts.

    Chunks at the same index are compared using min and max with partial aggregation, so a group
    of any size buffers only two chunks. A mismatch means a hash collision: the group is split by
    the content of its first mismatched chunk and verified again.
    """
    verified = []
    while True:
        candidates = materialize(candidates.select("row", "group").distinct())
        chunks = _explode_chunks(
            prefiltered_join(texts, candidates, "row"), chunk_bytes
        )
        compared = chunks.groupBy("group", "index").agg(
            (F.min("chunk") != F.max("chunk")).alias("differs")
        )
        collisions = materialize(
            compared.filter("differs")
            .groupBy("group")
            .agg(F.min("index").alias("index"))
        )
        if collisions.isEmpty():
            return union_all([*verified, candidates])
        verified.append(
            lookup_join(candidates, "left_anti", group=collisions.select("group"))
        )
        mismatched_chunks = materialize(
            lookup_join_on(chunks, collisions, "group", "index")
        )
        representatives = materialize(
            mismatched_chunks.groupBy("group", "chunk").agg(
                F.max("row").alias("leader")
            )
        )
        candidates = lookup_join_on(
            mismatched_chunks, representatives, "group", "chunk"
        ).select("row", col("leader").alias("group"))


def _explode_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each normalised text into one row per `chunk`, with the chunk's `index`."""
    schema = f"{texts.drop('text').schema.toDDL()}, index long, chunk binary"
    return map_batches(texts, partial(_split_chunks, chunk_bytes), schema)


def _split_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = flatten_bytes(pc.ascii_lower(batch["text"]))
        chunk_counts = -(-np.diff(offsets) // chunk_bytes)
        row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_idx = np.arange(len(row_idx)) - lengths_to_offsets(chunk_counts)[row_idx]
        chunks = unflatten_bytes(
            data, np.append(offsets[row_idx] + chunk_idx * chunk_bytes, len(data))
        ).cast(pa.binary())
        yield batch.drop_columns("text").take(row_idx).append_column(
            "index", chunk_idx
        ).append_column("chunk", chunks)


def _hash_chunks(
    hashing: PolynomialHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [
            hashing.term(chunk.as_py(), index)
            for chunk, index in zip(batch["chunk"], batch["index"].to_pylist())
        ]
        yield batch.drop_columns("chunk").append_column(
            "term", pa.array(terms, pa.int64())
        )


def _summarise_texts(hashing: PolynomialHash, texts: pa.Array) -> pa.Array:
    normalised = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    head_hashes = [hashing.term(text[: hashing.chunk_bytes]) for text in normalised]
    digests = [sha256(text).hexdigest() for text in normalised]
    return pa.StructArray.from_arrays(
        [head_hashes, list(map(len, normalised)), digests], ["head", "size", "sha256"]
    )
