"""Validate incoming CSV files and load master data from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, transform

from tallyhouse.functions import csv_text
from tallyhouse.operators.dimensions import (
    CUSTOMER,
    PRODUCT_LOOKUP,
    Dimension,
    find_new_rows,
)
from tallyhouse.sources.csv_files import (
    extract_data_records,
    validate_headers,
    read_records,
    get_rejected_files,
)
from tallyhouse.sources.records import RECORD_KINDS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import spread
from tallyhouse.sources.tables import Source, open_tables
from tallyhouse.sources.warehouse import Warehouse


def csv_file_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each file's header before a load, and count records with fewer or more fields than the header."""
    files = validate_headers(
        spread(open_tables(spark, source)["csv_files"]), *RECORD_KINDS
    )
    records = extract_data_records(coalesce("csv_text", lit("")))
    with_widths = files.withColumn(
        "widths", transform(records, lambda record: size(csv_text.fields(record)))
    )
    widths_by_metric = {
        "record_count": col("widths"),
        "short_records": F.filter("widths", lambda width: width < size("header")),
        "long_records": F.filter("widths", lambda width: width > size("header")),
    }
    counts = [
        size(widths).cast("bigint").alias(name)
        for name, widths in widths_by_metric.items()
    ]
    return with_widths.select(
        "file_id", "file_kind", "status", "missing_columns", *counts
    )


def customer_csv_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from CSV files, keeping each customer's first record and its file ID."""
    return _rebuild_dimension(spark, source, target, CUSTOMER).select(
        *CUSTOMER.schema.names, "file_id"
    )


def product_csv_lookup_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the order line price lookup from CSV files, keeping each product's last record and its file ID."""
    return _rebuild_dimension(spark, source, target, PRODUCT_LOOKUP)


def _rebuild_dimension(
    spark: SparkSession, source: Source, target: str | None, dim: Dimension
) -> DataFrame:
    files = open_tables(spark, source)["csv_files"]
    records = materialize(read_records(spread(files), dim.kind))
    with Warehouse(spark, target).transaction(f"load {dim.table} from files") as tx:
        tx.clear(dim.table, dim.quarantine)
        tx.append(
            **find_new_rows(tx, dim.kind.parse(records), [dim]),
            rejected_files=get_rejected_files(files, dim.kind).subtract(
                tx["rejected_files"]
            ),
        )
    return tx[dim.table]
