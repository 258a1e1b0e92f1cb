"""Jobs that run each corpus operator with production settings on the Parquet tables in a `source` directory.

The jobs report digests of the operators' output. See each operator's docstring for how it handles
null, empty and duplicate values.
"""

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    crc32,
    flatten,
    format_string,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    when,
)

from tallyhouse.llm.chat_layouts import normalize_turns
from tallyhouse.llm.chat_template import ChatTemplate
from tallyhouse.llm.cross_entropy import cross_entropy_difference
from tallyhouse.llm.exact_copies import find_exact_duplicates
from tallyhouse.llm.language import LanguageModel
from tallyhouse.llm.mixing import mix_sources, word_count
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.pieces import PieceCodec, encode_documents
from tallyhouse.llm.rows import (
    filter_by_doc_ids,
    prefiltered_join,
    prefiltered_anti_join,
)
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.tasks import map_batches
from tallyhouse.llm.token_files import LibraryTokenizer, TokenFiles
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.sources.scratch import materialize, new_folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def vector_neighbours(
    spark: SparkSession, source: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each embedding whose id is divisible by `every`."""
    embeddings = read_table(spark, source, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % every == 0), embeddings, k
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Fit a toxicity model on the training split and return a `score` for every document."""
    documents = read_table(spark, source, "documents")
    model = ToxicityModel.fit(
        documents, read_table(spark, source, "labels").filter(~is_held_out())
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def token_file_digests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to `target`, then read back each document's `start`, `n_tokens` and `ids_crc32`."""
    tokenizer = LibraryTokenizer(resolve_tokenizer_path(WORD_TOKENIZER, tokenizers))
    documents = read_table(spark, source, "documents")
    files = TokenFiles.write(
        documents, target or new_folder(spark, "tokens"), tokenizer, end_id
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def format_chats(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each variant `record`, returning `layout`, `formatted` and `loss_spans` per `conv_id` and `part`."""
    turns = normalize_turns(records, col("record"), ["conv_id", "part"])
    output_columns = {
        "formatted": template.render("turns"),
        "loss_spans": template.loss_spans("turns"),
    }
    return turns.withColumns(output_columns).select(
        "conv_id", "part", "layout", *output_columns
    )


def format_chat_files(spark: SparkSession, source: str) -> DataFrame:
    """Format chats from JSON Lines files whose layouts may differ from line to line.

    Returns `file`, `layout`, `formatted` and `loss_spans` for each non-blank line. If a line is invalid
    JSON or matches no known layout, the last three are null and `unread` holds the raw line.
    """
    template = ChatTemplate()
    lines = spark.read.text(source).withColumn("file", col("_metadata.file_path"))
    turns = normalize_turns(
        lines.filter(col("value").rlike(r"\S")),
        try_parse_json("value"),
        ["file", "value"],
    )
    return turns.select(
        "file",
        "layout",
        template.render("turns").alias("formatted"),
        template.loss_spans("turns").alias("loss_spans"),
        when(isnull("layout"), col("value")).alias("unread"),
    )


def compute_chat_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate(), row_chars: int = 2**23
) -> DataFrame:
    """Materialize the formatted chats, read them back, and hash each conversation's turns and masked text.

    Partial digests can't be merged, so this check, unlike formatting, has to shuffle multipart
    conversations. Those up to `row_chars` are aggregated into one row, and larger ones are streamed
    through a single task. Single-part conversations are hashed map-side.
    """
    formatted = materialize(format_chats(records, template)).withColumn(
        "chat", struct("conv_id")
    )
    masked = template.masked_text(col("formatted"), "loss_spans")
    chars = length("formatted").cast("long")
    parsed_part = struct(
        isnull("part"),
        "part",
        template.parse("formatted").alias("turns"),
        masked.alias("masked"),
    )
    sizes = formatted.groupBy("chat").agg(
        count("*").alias("count"), F.sum(chars).alias("chars")
    )
    sizes = materialize(sizes.filter("count > 1").fillna(0))
    is_oversized = col("chars") > row_chars
    multipart_keys = sizes.select("chat")
    oversized_keys = sizes.filter(is_oversized).select("chat")
    by_chat = prefiltered_join(
        formatted, sizes.filter(~is_oversized).select("chat"), "chat"
    ).groupBy("conv_id")
    aggregated = by_chat.agg(
        sort_array(collect_list(parsed_part)).alias("parts"),
        F.sum(chars).alias("formatted_chars"),
    )
    conversations = aggregated.union(
        prefiltered_anti_join(formatted, multipart_keys, "chat").select(
            "conv_id", array(parsed_part), chars
        )
    )
    turns = flatten("parts.turns")
    loss_text = array_join("parts.masked", "")
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    digests = conversations.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
    if oversized_keys.isEmpty():
        return digests
    parts = prefiltered_join(formatted, oversized_keys, "chat").select(
        "conv_id", "part", parsed_part.alias("read"), chars.alias("chars")
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return digests.union(
        map_batches(sorted_parts, _stream_digests, digests.schema.simpleString())
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash conversations incrementally from sorted parts. The turn count and hash are null if any part fails to parse."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, parts in groupby(rows, lambda row: row["conv_id"].as_py()):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        chars = 0
        all_parsed = True
        for part in parts:
            turns, masked = (
                part["read"]["turns"].as_py(),
                part["read"]["masked"].as_py(),
            )
            if turns is None:
                all_parsed = False
                continue
            turns_hash.update(
                "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns).encode()
            )
            loss_hash.update(masked.encode())
            n_turns = n_turns + len(turns)
            loss_chars = loss_chars + len(masked)
            chars = chars + part["chars"].as_py()
        yield pa.record_batch(
            {
                "conv_id": pa.repeat(part["conv_id"], 1),
                "n_turns": pa.array([n_turns if all_parsed else None], pa.int64()),
                "turns_sha256": pa.array(
                    [turns_hash.hexdigest() if all_parsed else None], pa.string()
                ),
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [chars],
            }
        )


def quality_likeness(spark: SparkSession, source: str) -> DataFrame:
    """Score each document by cross-entropy difference between the labelled high-quality subset and the full corpus."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    high_quality_ids = (
        read_table(spark, source, "labels").filter("quality = 1").select("doc_id")
    )
    return cross_entropy_difference(
        documents, filter_by_doc_ids(documents, high_quality_ids)
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Build a corpus-sized temperature mixture, with one row per sample, including its text, in sampling order."""
    documents = read_table(spark, source, "documents").select(
        "doc_id", "source", "text", word_count().alias("n_tokens")
    )
    draws = mix_sources(documents, tokens=col("n_tokens")).draws
    return draws.select("document.*", *draws.drop("document").columns)


def piece_ids(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode_documents(
        read_table(spark, source, "documents"),
        PieceCodec(resolve_tokenizer_path(PIECE_MODEL, tokenizers)),
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    documents = read_table(spark, source, "documents")
    prediction = LanguageModel.fit(documents.filter(~is_held_out())).predict(spark)
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("best")
    )
    return scored.select(
        "doc_id", "held_out", col("best.language").alias("lang_pred"), "best.score"
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash `fingerprint` in hex and the smallest id in its connected component."""
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    groups = find_near_duplicates(read_table(spark, source, "documents"))
    return groups.select("doc_id", fingerprint, col("keep_id").alias("component_id"))


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the representative kept for its exact-duplicate group."""
    groups = find_exact_duplicates(read_table(spark, source, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% of document ids whose labels are excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir) / name
