"""Tests for subword segmentation against exhaustive search, and for the codec against sentencepiece."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import jobs, segments
from tallyhouse.llm.pieces import (
    PieceCodec,
    PieceSegmenter,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, prose
from tests.rows import values


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))
    )


def segmentations(text, pieces):
    if not text:
        yield []
    for piece in filter(text.startswith, pieces):
        yield from (
            [piece, *rest] for rest in segmentations(text[len(piece) :], pieces)
        )


@pytest.mark.parametrize("seed", range(20))
def test_unigram_segmenter_finds_most_likely_segmentation(seed):
    rng = random.Random(seed)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(10)),
    ]
    scores = {piece: -rng.uniform(1, 5) for piece in pieces}
    text = "".join(rng.choices("ab", k=12))
    actual = PieceSegmenter(scores, by_merges=False).split(text)
    best_score = max(
        sum(map(scores.get, segmentation))
        for segmentation in segmentations(text, scores)
    )
    assert "".join(actual) == text and sum(map(scores.get, actual)) == pytest.approx(
        best_score
    )


def test_tie_break_prefers_longer_last_piece():
    assert PieceSegmenter({"a": -1.5, "aa": -1.5}, by_merges=False).split("aaa") == [
        "a",
        "aa",
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text() | st.text("aeinrst .\n▁é", max_size=60), min_size=1, max_size=5)
)
def test_codec_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_full_segment_cache_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(segments, "MEMORY_SEGMENTS", 10)
    for text in map(prose, range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_edge_case_rows_round_trip(odd_documents, codec, library):
    encoded_df = encode_documents(odd_documents, codec)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert values(encoded_df) == sort_rows(
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in texts
    )
    assert values(decode_documents(encoded_df, codec)) == sort_rows(texts)


def test_decodes_null_special_and_invalid_ids(spark, codec):
    rows = [(1, None), (2, [1, 2]), (3, [3 + 0xE2]), (4, [10**6, None])]
    decoded = values(
        decode_documents(
            spark.createDataFrame(rows, "doc_id long, ids array<long>"), codec
        )
    )
    assert decoded == [(1, ""), (2, ""), (3, "�"), (4, "⁇  ⁇ ")]


def test_handles_empty_input(no_documents, codec):
    assert decode_documents(encode_documents(no_documents, codec), codec).isEmpty()


def test_job_matches_sentencepiece(spark, sample, library):
    texts = values(jobs.read_table(spark, sample, "documents"), "doc_id", "text")
    expected = [(doc_id, library.encode(text), True) for doc_id, text in texts]
    assert (
        values(jobs.piece_ids(spark, sample), "doc_id", "ids", "round_trips")
        == expected
    )
