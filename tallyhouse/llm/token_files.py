"""Store a tokenized corpus as a single token id sequence in directly addressable code (DAC) files.

The folder contains `codes/*.dac`, written by the tasks, and a Parquet `index` with one row per file:
its `file` name, its `start` offset in the sequence, `n_tokens`, and its documents' `doc_ids` and
`lengths`. Each task attempt writes to unique file names, and only successful attempts are recorded
in the index, which is written last. A lost executor therefore leaves at most orphaned files.

The folder must be on a file system that both Spark and Arrow can access from every executor.
"""

from __future__ import annotations

import json
import os
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, xxhash64
from tokenizers import Tokenizer

from tallyhouse.llm import direct_codes
from tallyhouse.llm.rows import with_prefix_sum
from tallyhouse.llm.segments import SegmentEncoder, exclude_splits_within
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    unflatten_bytes,
    map_batches,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
    sanitize_text,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import get_target_parallelism

READ_BATCH_TOKENS = 2**17
# Positions are matched to files by an equi-join on ranges of this many tokens.
TOKENS_PER_RANGE = 2**22
# Split pattern, pre-tokenizers and normalisers of word tokenizers that drop whitespace and isolate punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin, Greek and Cyrillic, whose letters never combine with each other.
SIMPLE_SCRIPT_CODEPOINTS = range(0x500)


class LibraryTokenizer:
    """Wrapper for any `tokenizers` file that encodes without adding special tokens, truncating or padding.

    Word tokenizers always split on whitespace and between an ASCII letter and punctuation, so each
    distinct word is encoded only once, and words of plain letters are passed directly to the model.
    Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_file: str | os.PathLike):
        self._definition = Path(tokenizer_file).read_text("utf-8")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def encode(self) -> SegmentEncoder:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = json.loads(self._definition)
        model = tokenizer.model
        split_table = np.zeros((256, 256), bool)
        letter_mapping = {}
        if _is_word_tokenizer(definition):
            split_table[:, list(b" \t\r\n")] = split_table[list(b"\t\r\n"), :] = True
            split_table[
                np.ix_(
                    list(string.ascii_letters.encode()),
                    list(string.punctuation.encode()),
                )
            ] = True
            letter_mapping = _build_letter_mapping(tokenizer)
        letters = frozenset(letter_mapping)
        translation_table = str.maketrans(letter_mapping)

        def encode_segment(segment: str) -> list[int]:
            word = segment.removeprefix(" ")
            if word and letters.issuperset(word):
                return [
                    token.id
                    for token in model.tokenize(word.translate(translation_table))
                ]
            return tokenizer.encode_batch_fast([segment], add_special_tokens=False)[
                0
            ].ids

        added_tokens = (token["content"] for token in definition["added_tokens"])
        return SegmentEncoder(
            exclude_splits_within(split_table, added_tokens),
            partial(map, encode_segment),
        )


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus stored in `folder`."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer: LibraryTokenizer,
        end_id: int,
        file_tokens: int = 2**22,
    ) -> TokenFiles:
        """Write each document's token ids followed by `end_id`, in ascending `doc_id` order.

        The folder must not already contain an index. Null or empty text produces only `end_id`. Null
        `doc_id`s sort first, and duplicates are all written, ordered by text hash. Other columns are
        ignored. Files roll over at a document boundary shortly after `file_tokens` tokens. Empty input
        produces an empty index.
        """
        spark = documents.sparkSession
        hadoop_fs = HadoopFileSystem(spark, folder)
        if hadoop_fs.exists(f"{folder}/index"):
            raise FileExistsError(f"{folder} already holds a corpus")
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        sorted_texts = texts.orderBy("doc_id", xxhash64("text"))
        write_partition = partial(
            _write_files,
            hadoop_fs.absolute(f"{folder}/codes"),
            tokenizer,
            end_id,
            file_tokens,
        )
        schema = "task long, number long, file string, n_tokens long, doc_ids array<long>, lengths array<long>"
        written_files = materialize(map_batches(sorted_texts, write_partition, schema))
        index = with_prefix_sum(
            written_files, [], ["task", "number"], "n_tokens", "start"
        )
        index.select("file", "start", "n_tokens", "doc_ids", "lengths").write.parquet(
            f"{folder}/index"
        )
        return cls(spark, folder)

    @property
    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Read back each document's `doc_id`, `start`, `n_tokens`, and `ids` as little-endian uint32."""
        files = self.index.repartition(get_target_parallelism(self.spark), "start")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(files, partial(_read_documents, self._codes_folder), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each `position`, decoding only those tokens. Out-of-range positions are dropped."""
        file_spans = self.index.selectExpr(
            "file", "start", "start + n_tokens - 1 AS last"
        )
        range_ids = expr(
            f"sequence(start div {TOKENS_PER_RANGE}, last div {TOKENS_PER_RANGE})"
        )
        file_ranges = materialize(file_spans.withColumn("stretch", explode(range_ids)))
        requested = positions.selectExpr(
            "bigint(position) AS position",
            f"position div {TOKENS_PER_RANGE} AS stretch",
        )
        matched = (
            lookup_join(requested, stretch=file_ranges)
            .filter("position BETWEEN start AND last")
            .sortWithinPartitions("start")
        )
        return map_batches(
            matched,
            partial(_read_tokens, self._codes_folder),
            "position long, token_id long",
        )

    @property
    def _codes_folder(self) -> str:
        return HadoopFileSystem(self.spark, self.folder).absolute(
            f"{self.folder}/codes"
        )


def open_codes(folder: str, file_name: str) -> direct_codes.DirectCodes:
    """Open a DAC file in `folder`, which must include its URI scheme. Locally mounted files are memory-mapped."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{file_name}") as file:
        return direct_codes.DirectCodes(file.read_buffer())


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://"), safe=":/@")
    )
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem
    ), path


def _is_word_tokenizer(definition: dict) -> bool:
    """Return whether a run of letters always reaches the model as a single word, regardless of context."""
    return (
        (definition["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and (definition["normalizer"] or {}).get("normalizers") == WORD_NORMALISERS
        and not any(
            token["normalized"] or token["content"].strip().isalpha()
            for token in definition["added_tokens"]
        )
    )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each context-independent letter to its normalised, pre-tokenized form."""
    normalised = {
        letter: tokenizer.normalizer.normalize_str(letter)
        for letter in map(chr, SIMPLE_SCRIPT_CODEPOINTS)
    }
    return {
        letter: tokenizer.pre_tokenizer.pre_tokenize_str(form)[0][0]
        for letter, form in normalised.items()
        if letter.isalpha() and form.isalpha()
    }


def _write_files(
    folder: str,
    tokenizer: LibraryTokenizer,
    end_id: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    for file_number, chunks in enumerate(
        _iter_file_contents(tokenizer, end_id, file_tokens, batches)
    ):
        doc_ids, lengths, token_ids = zip(*chunks)
        file_name = f"{uuid.uuid4().hex}.dac"
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            file.write(direct_codes.encode(np.concatenate(token_ids)))
        entry = {
            "task": TaskContext.get().partitionId(),
            "number": file_number,
            "file": file_name,
        }
        list_columns = {
            "doc_ids": pa.concat_arrays(doc_ids),
            "lengths": np.concatenate(lengths),
        }
        yield pa.record_batch(
            {
                column: [value]
                for column, value in (
                    entry | {"n_tokens": sum(map(len, token_ids))}
                ).items()
            }
            | {
                column: pa.ListArray.from_arrays([0, len(values)], values)
                for column, values in list_columns.items()
            }
        )


def _iter_file_contents(
    tokenizer: LibraryTokenizer,
    end_id: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield a list of (document ids, lengths, token ids) chunks for each output file."""
    chunks, token_count = [], 0
    for batch in split_text_batches(batches, min(file_tokens, SLICE_BYTES)):
        token_ids, offsets = tokenizer.encode(batch["text"])
        chunks.append(
            (
                batch["doc_id"],
                np.diff(offsets) + 1,
                np.insert(token_ids.view(np.uint32), offsets[1:], end_id),
            )
        )
        token_count += len(token_ids) + len(batch)
        if token_count >= file_tokens:
            yield chunks
            chunks, token_count = [], 0
    if chunks:
        yield chunks


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_struct_array()):
        codes, lengths = (
            open_codes(folder, entry["file"].as_py()),
            entry["lengths"].values.to_numpy(),
        )
        offsets = lengths_to_offsets(lengths)
        for row_slice in slice_by_size(lengths, READ_BATCH_TOKENS):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            token_ids = np.concatenate(
                [
                    codes.between(*span)
                    for span in pairwise(
                        [*range(bounds[0], bounds[-1], READ_BATCH_TOKENS), bounds[-1]]
                    )
                ],
                dtype="<u4",
            )
            yield pa.record_batch(
                {
                    "doc_id": entry["doc_ids"].values[row_slice],
                    "start": entry["start"].as_py() + bounds[:-1],
                    "n_tokens": lengths[row_slice],
                    "ids": unflatten_bytes(
                        token_ids, token_ids.itemsize * (bounds - bounds[0])
                    ).cast(pa.binary()),
                }
            )


def _read_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name in batch["file"].unique():
            requested = batch.filter(pc.equal(batch["file"], file_name))
            token_ids = open_codes(folder, file_name.as_py()).at(
                pc.subtract(requested["position"], requested["start"]).to_numpy()
            )
            yield pa.record_batch(
                {
                    "position": requested["position"],
                    "token_id": token_ids.astype(np.int64),
                }
            )
