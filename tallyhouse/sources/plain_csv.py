"""Read plain UTF-8 CSV files of any size with Spark's built-in reader.

A path is a single file or a directory of files with the same header. Columns are resolved by name, and
a header mismatch fails the job so the file is not misread. Spark's reader can't distinguish an empty
field from one missing in a short record; both become empty strings.

A file is read in parallel splits unless it contains a multiline quoted field.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dense_rank,
    lit,
    monotonically_increasing_id,
    regexp_count,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse import schemas
from tallyhouse.sources.records import LINES, RecordKind
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_file_stream

CSV_OPTIONS = {"encoding": "UTF-8", "quote": '"', "escape": '"'}
HEADER_VALIDATION_OPTIONS = {"header": True, "enforceSchema": False}
GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
# Schema of Spark's binaryFile source. Only `path` is read.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_master(spark: SparkSession, path: str, kind: RecordKind) -> DataFrame:
    """Read raw master data records, with a `file_id` ordered by file name and an increasing `line_no`.

    `line_no` is the split's starting byte offset plus the record's index within the split, so records
    in later splits never get a lower number.
    """
    split_cols = ["file_path", "file_block_start"]
    records = materialize(
        _read_numbered_records(
            spark, [path], kind, _read_header_schema(spark, path, kind), split_cols
        )
    )
    offsets = records.groupBy(*split_cols).agg(
        (col("file_block_start") - F.min("line_no")).alias("shift")
    )
    # The unpartitioned window processes only one row per split.
    file_id = dense_rank().over(Window.orderBy("file_path")).cast("bigint")
    joined_df = records.join(offsets.withColumn("file_id", file_id), split_cols)
    return joined_df.select(
        "file_id", (col("line_no") + col("shift")).alias("line_no"), *kind.fields
    )


def stream_lines(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream of transaction file paths and a function that reads the raw lines for a micro-batch of paths.

    `file_id` is the `xxhash64` of the file name, and `arrived_at` is the file's modification time.
    """
    schema = _read_header_schema(spark, path, LINES)

    def read_lines(files: DataFrame) -> DataFrame:
        paths = [GLOB_CHARACTER.sub(r"\\\g<0>", file.path) for file in files.collect()]
        records = _read_numbered_records(
            spark, paths, LINES, schema, ["file_name", "file_modification_time"]
        )
        lineage_exprs = [
            "xxhash64(file_name) AS file_id",
            "line_no",
            "file_modification_time AS arrived_at",
        ]
        return records.selectExpr(*lineage_exprs, *LINES.fields)

    return (
        read_file_stream(spark, path, "binaryFile", BINARY_FILE_SCHEMA).select("path"),
        read_lines,
    )


def _read_numbered_records(
    spark: SparkSession,
    paths: list[str],
    kind: RecordKind,
    schema: StructType,
    metadata_cols: list[str],
) -> DataFrame:
    """Read records with file metadata and a `line_no` that increases monotonically, with gaps, within each split."""
    file_path = col("_metadata.file_path")
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    multiline_paths = (
        spark.read.text(paths)
        .filter(has_unbalanced_quotes)
        .agg(collect_set(file_path))
        .first()[0]
    )

    def read_csv(multiline: bool) -> DataFrame:
        df = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS, **HEADER_VALIDATION_OPTIONS)
            .csv(paths, multiLine=multiline)
        )
        filtered_df = df.filter(file_path.isin(multiline_paths) == multiline)
        return filtered_df.select(
            *_build_field_columns(kind),
            *(f"_metadata.{name}" for name in metadata_cols),
        )

    records = (
        read_csv(False).union(read_csv(True)) if multiline_paths else read_csv(False)
    )
    return records.withColumn("line_no", monotonically_increasing_id())


def _read_header_schema(spark: SparkSession, path: str, kind: RecordKind) -> StructType:
    header = [
        name or "" for name in spark.read.options(**CSV_OPTIONS).csv(path).first() or ()
    ]
    missing_cols = [name for name in kind.csv_header if name not in header]
    if missing_cols:
        raise ValueError(f"the {kind.name} in {path} lack the columns {missing_cols}")
    return StructType([StructField(name, schemas.TEXT) for name in header])


def _build_field_columns(kind: RecordKind) -> list[Column]:
    return [
        coalesce(f"`{header}`", lit("")).alias(name)
        for header, name in zip(kind.csv_header, kind.fields)
    ]
