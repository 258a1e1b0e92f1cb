"""Round-trip tests for directly addressable codes, and tests for token files against the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.direct_codes import DirectCodes, optimal_chunk_widths, encode
from tallyhouse.llm.token_files import LibraryTokenizer, TokenFiles
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.rows import values

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def either_tokenizer(request):
    path = jobs.resolve_tokenizer_path(request.param)
    return LibraryTokenizer(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def tokenizer():
    return LibraryTokenizer(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))


def encode_with_reference_tokenizer(texts):
    reference = Tokenizer.from_file(
        str(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    )
    encodings = reference.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, EOS_TOKEN_ID], "<u4") for encoding in encodings]


def compute_offsets(id_lists):
    return accumulate(map(len, id_lists), initial=0)


@pytest.mark.parametrize("count", [0, 1, 7, 255, 256, 257, 5000])
@pytest.mark.parametrize("widths", [None, [32], [8, 8, 8, 8], [1, 3, 11, 17]])
def test_direct_codes_round_trip_by_index_and_range(count, widths):
    rng = np.random.default_rng(count)
    numbers = rng.integers(2**32, size=count) >> rng.integers(33, size=count)
    codes = DirectCodes(encode(numbers, widths))
    indices = rng.permutation(count)
    assert len(codes) == count
    assert np.array_equal(codes.at(indices), numbers[indices])
    assert np.array_equal(codes.between(count // 3, count), numbers[count // 3 :])


def test_optimal_chunk_widths_minimise_encoded_size():
    numbers = np.random.default_rng(0).zipf(1.3, 200_000) % 2**16
    alternative_widths = [
        [16],
        *([low_bits, 16 - low_bits] for low_bits in range(1, 16)),
        [4, 4, 4, 4],
    ]
    assert len(optimal_chunk_widths(numbers)) > 1
    assert len(encode(numbers)) <= min(
        len(encode(numbers, widths)) for widths in alternative_widths
    )


def test_random_access_does_not_decode_preceding_values():
    numbers = np.arange(10_000)
    corrupted = bytearray(encode(numbers, [8, 8]))
    corrupted[100:9000] = bytes(8900)
    assert DirectCodes(corrupted).at([9990]) == [9990]


def test_direct_codes_reject_invalid_input():
    with pytest.raises(ValueError, match="can't hold"):
        encode(np.array([256]), [4, 4])
    with pytest.raises(ValueError, match="cut short"):
        DirectCodes(encode(np.arange(1000))[:-100])
    with pytest.raises(IndexError):
        DirectCodes(encode(np.arange(3))).at([3])


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.text("aSt' .<=|≯́\n1é") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=4,
    )
)
def test_segmented_encoding_matches_full_text_encoding(either_tokenizer, parts):
    wrapper, reference = either_tokenizer
    text = "".join(parts)
    assert (
        wrapper.encode(pa.array([text]))[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_simple_script_encoding_matches_reference(either_tokenizer):
    wrapper, reference = either_tokenizer
    characters = list(map(chr, range(0x500)))
    rng = np.random.default_rng(0)
    text = " ".join(
        characters + ["".join(word) for word in rng.choice(characters, (5000, 3))]
    )
    assert (
        wrapper.encode(pa.array([text]))[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_edge_case_rows_are_written_in_order(odd_documents, tokenizer, tmp_path):
    rows = (
        odd_documents.orderBy("doc_id", xxhash64("text"))
        .select("doc_id", "text")
        .collect()
    )
    id_lists = encode_with_reference_tokenizer(row.text for row in rows)
    files = TokenFiles.write(
        odd_documents, str(tmp_path / "odd name"), tokenizer, EOS_TOKEN_ID
    )
    expected = [
        (start, row.doc_id, len(ids), ids.tobytes())
        for row, ids, start in zip(rows, id_lists, compute_offsets(id_lists))
    ]
    assert values(files.documents(), "start", "doc_id", "n_tokens", "ids") == expected
    with pytest.raises(FileExistsError):
        TokenFiles.write(odd_documents, files.folder, tokenizer, EOS_TOKEN_ID)


def test_looks_up_tokens_by_position_across_files(
    spark, tokenizer, target, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    texts = [prose(seed, seed) for seed in range(60)]
    files = TokenFiles.write(
        table(spark, enumerate(texts)), target, tokenizer, EOS_TOKEN_ID, file_tokens=300
    )
    # Simulate an orphaned file from a task attempt whose executor was lost.
    (tmp_path / "warehouse/codes/abandoned.dac").write_bytes(b"THDAC")
    token_ids = np.concatenate(encode_with_reference_tokenizer(texts)).tolist()
    assert files.index.count() > 8
    assert values(
        files.tokens_at(spark.range(-3, len(token_ids) + 3).toDF("position"))
    ) == list(enumerate(token_ids))


def test_handles_empty_input(no_documents, tokenizer, target):
    assert (
        TokenFiles.write(no_documents, target, tokenizer, EOS_TOKEN_ID)
        .documents()
        .isEmpty()
    )


def test_job_matches_reference_tokenizer(spark, sample):
    doc_ids, texts = zip(
        *values(jobs.read_table(spark, sample, "documents"), "doc_id", "text")
    )
    id_lists = encode_with_reference_tokenizer(texts)
    assert values(jobs.token_file_digests(spark, sample)) == list(
        zip(
            doc_ids,
            compute_offsets(id_lists),
            map(len, id_lists),
            map(zlib.crc32, id_lists),
        )
    )
