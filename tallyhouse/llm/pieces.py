"""SentencePiece encoding and decoding. Encoding is a single-pass Viterbi search over an Aho-Corasick automaton.

The automaton scans the text once. At each position, its output links yield every piece that ends
there, and each match is used to update the best score for that position.

In a unigram model, a path's score is the sum of its pieces' log probabilities. BPE scores are merge
ranks, which are not additive. However, the BPE result is the unique path in which every adjacent
pair of pieces is reproduced by running the merges on that pair's characters alone. A BPE transition
therefore scores 0 if this holds and is disallowed otherwise, so the ids match those used in training.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache, partial
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.segments import SegmentEncoder, exclude_splits_within
from tallyhouse.llm.tasks import map_batches, split_text_batches, sanitize_text

SPACE_MARKER = "▁"
PAIR_CACHE_SIZE = 2**18


class PieceSegmenter:
    """Finds a text's optimal segmentation. `scores` are merge ranks if `by_merges`, otherwise log probabilities."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._may_follow = (
            lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
            if by_merges
            else lambda *pair: True
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if by_merges else score)
            )
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split text into pieces. Every character must be in the vocabulary. Ties prefer the longer last piece."""
        # Both lists are indexed by the position of a path's last character. The extra entry at -1 is the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        last_pieces = [""] * (len(text) + 1)
        is_valid_transition = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(text):
            score += best_scores[end - length]
            if score > best_scores[end] and is_valid_transition(
                last_pieces[end - length], piece
            ):
                best_scores[end], last_pieces[end] = score, piece
        pieces, end = [], len(text) - 1
        while last_pieces[end]:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _survive_merging(self, first: str, second: str) -> bool:
        symbols = list(first + second)
        while ranks := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == -math.inf:
                break
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([first, second] if first else [second])


class PieceCodec:
    """A SentencePiece encoder and decoder. The library is used only to load the model and normalise text.

    Out-of-vocabulary characters use byte fallback if the model supports it, otherwise one unknown id each.
    Control strings in the input are treated as plain text. As in the library, U+2581 decodes as a space.
    """

    def __init__(self, model_file: str | os.PathLike):
        self._model = Path(model_file).read_bytes()

    def __getstate__(self) -> dict:
        return {"_model": self._model}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [self._processor.normalize(text) for text in texts.to_pylist()]
        ids, offsets = self._encoder(pa.array(normalised, pa.large_string()))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids, skipping control ids. Out-of-range ids become the unknown token and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._processor.unk_id(),
        )
        offsets = ids.offsets.to_numpy()
        surfaces = pa.ListArray.from_arrays(
            offsets - offsets[0], self._surfaces.take(valid_ids)
        )
        dummy_prefix = (
            " " if self._processor.normalize("a").startswith(SPACE_MARKER) else ""
        )
        joined = pc.binary_join(surfaces, b"").to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(dummy_prefix)
                for text in joined
            ],
            pa.string(),
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """The piece-to-id mapping, excluding control, unknown, byte and unused pieces."""
        model = self._processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        return {model.id_to_piece(piece_id): piece_id for piece_id in normal_ids}

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self._processor.is_byte, ids)) else []

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self._ids if len(piece) == 1)

    @cached_property
    def _search(self) -> PieceSegmenter:
        scores = {
            piece: self._processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        return PieceSegmenter(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )

    @cached_property
    def _encoder(self) -> SegmentEncoder:
        return SegmentEncoder(
            exclude_splits_within(np.ones((256, 256), bool), self._ids),
            partial(map, self._segment_ids),
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The bytes that each id decodes to."""
        surfaces = [b""] * len(self._processor)
        surfaces[self._processor.unk_id()] = self._processor.decode(
            [self._processor.unk_id()]
        ).encode()
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.binary())

    def _segment_ids(self, segment: str) -> list[int]:
        if self._alphabet.issuperset(segment):
            return list(map(self._ids.get, self._search.split(segment)))
        ids = []
        for is_known, characters in groupby(segment, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                ids += self._segment_ids(run)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in run.encode()]
            else:
                ids += [self._processor.unk_id()] * len(run)
        return ids


def encode_documents(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Tokenize each document in full, returning `doc_id`, `ids`, `n_tokens` and `round_trips` per input row.

    `round_trips` is true if decoding the ids reproduces the text. Null and empty texts produce no ids.
    Other columns are ignored. No shuffle is required.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    schema = f"{texts.drop('text').schema.toDDL()}, ids array<int>, n_tokens long, round_trips boolean"
    return map_batches(texts, partial(_encode_batches, codec), schema)


def decode_documents(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text` per input row. A null array decodes to an empty string."""
    ids = encoded.select(
        "doc_id", coalesce("ids", array()).try_cast("array<int>").alias("ids")
    )
    return map_batches(
        ids,
        partial(_decode_batches, codec),
        f"{ids.drop('ids').schema.toDDL()}, text string",
    )


def _encode_batches(
    codec: PieceCodec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        ids = codec.encode(batch["text"])
        counts = ids.value_lengths().cast(pa.int64())
        round_trips = pc.equal(codec.decode(ids), batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": counts,
                "round_trips": round_trips,
            }
        )


def _decode_batches(
    codec: PieceCodec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
        )
