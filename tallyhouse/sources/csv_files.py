"""Parse CSV files that are stored one per row, each with its own header.

A row has `file_id`, `file_kind`, `file_name` and `csv_text`. Files are parsed in the task that reads them.
Only the records of very large files are repartitioned, to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.sources.records import RecordKind
from tallyhouse.sources.sizes import get_target_parallelism

LARGE_FILE_BYTES = 2**20


def validate_headers(files: DataFrame, *kinds: RecordKind) -> DataFrame:
    """Return the files of the given kinds with their `header`, a `missing_columns` count and a `status`.

    The status is 'empty' if the file has no records at all, 'missing_column' if the header lacks a
    required column, and 'ok' otherwise.
    """
    required_cols = coalesce(
        *[when(col("file_kind") == kind.name, lit(kind.csv_header)) for kind in kinds]
    )
    header = transform(
        csv_text.fields(csv_text.extract_first_record(col("csv_text"))),
        csv_text.unquote,
    )
    missing_count = size(coalesce(array_except(required_cols, "header"), required_cols))
    status = (
        when(isnull("header"), "empty")
        .when(col("missing_columns") > 0, "missing_column")
        .otherwise("ok")
    )
    return (
        files.filter(col("file_kind").isin([kind.name for kind in kinds]))
        .withColumn("header", header)
        .withColumn("missing_columns", missing_count)
        .withColumn("status", status)
    )


def get_rejected_files(files: DataFrame, *kinds: RecordKind) -> DataFrame:
    """Return the files of the given kinds that fail header validation, in the quarantine schema."""
    invalid_files = validate_headers(files, *kinds).filter(col("status") != "ok")
    return invalid_files.select(
        "file_id", "file_kind", "file_name", col("status").alias("reason")
    )


def extract_data_records(text: Column) -> Column:
    """Extract the records that follow the header."""
    return F.slice(csv_text.extract_records(text), 2, length(text))


def read_records(files: DataFrame, kind: RecordKind) -> DataFrame:
    """Read the raw records of all valid files of a kind; `line_no` starts at 1 in each file.

    Fields are resolved by header name. Empty fields are empty strings; fields missing from a short record are null.
    """
    positions = array(
        *[array_position("header", name) for name in kind.csv_header]
    ).cast("array<int>")
    valid_files = (
        validate_headers(files, kind)
        .filter(col("status") == "ok")
        .withColumn("places", positions)
    )
    is_large = octet_length("csv_text") > LARGE_FILE_BYTES
    exploded = posexplode(extract_data_records(col("csv_text"))).alias(
        "index", "record"
    )
    small_df, large_df = (
        valid_files.filter(cond).select("file_id", "places", exploded)
        for cond in (~is_large, is_large)
    )
    records = small_df.union(
        large_df.repartition(
            get_target_parallelism(files.sparkSession), "file_id", "index"
        )
    )
    tokenized_df = records.withColumn("fields", csv_text.fields(col("record")))
    field_cols = [
        try_element_at("fields", col("places")[i]).alias(name)
        for i, name in enumerate(kind.fields)
    ]
    projected_df = tokenized_df.select(
        "file_id", (col("index") + 1).cast("bigint").alias("line_no"), *field_cols
    )
    return projected_df.withColumns(
        {name: csv_text.unquote(col(name)) for name in kind.fields}
    )
