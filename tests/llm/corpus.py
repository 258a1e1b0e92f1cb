"""Small test corpora. All text is synthetic, including the insults and corrupted samples."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.scratch import materialize

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th er an ing ou st",
    "de": "sch ung ei keit ü ver",
    "fr": "eau qu é oi ment ai",
}
# Column names that the operators use internally.
CLASHING_COLUMNS = "row group serial document score kept fingerprint tokens block epoch weight label index _salt _word a.b"


def prose(seed: int, words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


LONG_TEXT = " ".join([prose(1, 70_000)] * 5)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 + 34 = 46",
    "  Don't  SHOUT,\tit's 3.5%...\n\n",
    "École ÉCOLE école İstanbul ΟΔΟΣ  x y",
    "日本語のテキスト 😀🦄 \U00020000 \x00\x01",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|startoftext|>",
    "a" * 300 + " " * 40 + "=" * 50,
]
# Covers nulls in every column, a very long text, a duplicate row, and two texts with the same ID.
EDGE_CASE_ROWS = [
    *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (20, LONG_TEXT, "en", "books"),
    (None, prose(2), "en", "web"),
    (21, prose(3, lang="de"), "de", "web"),
    (21, prose(3, lang="de"), "de", "web"),
    (22, prose(4), "en", "web"),
    (22, prose(5), "en", None),
]


def table(spark: SparkSession, rows, schema: pa.Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Materialize the rows as a DataFrame backed by a few files. Missing trailing values are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return materialize(spark.createDataFrame(arrow_table).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS.split()))


def sort_rows(rows) -> list:
    """Sort tuples with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
