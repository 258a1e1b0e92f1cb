"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage takes the Spark session, the previous stage's output and the source directory. All stages
except the last preserve the input schema, and each output is materialized in the shared scratch
directory before the next stage reads it. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_copies import drop_exact_copies
from tallyhouse.llm.jobs import PIECE_MODEL, read_table, resolve_tokenizer_path
from tallyhouse.llm.language import LanguageModel, filter_by_language_score
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.pieces import PieceCodec, encode_documents
from tallyhouse.llm.simhash import SimHash, drop_near_copies
from tallyhouse.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the `lang` labels and keep documents with over 50% probability for a known language.

    Drops texts that are null, empty, contain no letters or cannot be compressed by any learned language.
    Unlabeled documents can pass the filter, but identification requires at least one document with a `lang`.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID. Ignores ASCII case and treats null as empty."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per SimHash near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_copies(docs, SimHash(shingle_words=4), max_distance=4)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones up to 2x. Null is its own source; drops texts with no words."""
    return mix_sources(docs).documents


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, SentencePiece `ids`, `n_tokens` and `round_trips` per row. Null or empty text has no tokens."""
    return encode_documents(docs, PieceCodec(resolve_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_by_temperature),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
