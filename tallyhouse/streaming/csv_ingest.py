"""Ingest transaction CSV files as they arrive. Invalid files are recorded in `rejected_files`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.operators.calendar import FIRST_YEAR, LAST_YEAR, Period
from tallyhouse.operators.dimensions import merge_masters
from tallyhouse.operators.facts import load_lines, retry_pending
from tallyhouse.operators.star import AMOUNT, Star
from tallyhouse.sources.csv_files import read_records, get_rejected_files
from tallyhouse.sources.plain_csv import read_master, stream_lines
from tallyhouse.sources.records import CUSTOMERS, LINES, PRODUCTS
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.deliveries import run_on_path_change
from tallyhouse.streaming.fact_stream import reload_dimensions, summarize_star_schema
from tallyhouse.streaming.runner import run_stream


def plain_csv_load(
    spark: SparkSession,
    customers: str,
    products: str,
    transactions: str,
    target: str,
    resume: bool = False,
    every: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build the warehouse from three CSV files or directories. Returns a summary of each table.

    With `resume`, the existing warehouse is loaded incrementally: master data is merged, pending lines
    are retried, and only unprocessed transaction files are loaded. Master files that change during
    the load are merged in the same way.
    """
    warehouse, needs_reset = Warehouse(spark, target), not resume
    file_stream, read_lines = stream_lines(spark, transactions)

    def merge_master_files() -> None:
        nonlocal needs_reset
        masters = read_master(spark, customers, CUSTOMERS), read_master(
            spark, products, PRODUCTS
        )
        with warehouse.transaction("load master files") as tx:
            if needs_reset:
                tx.reset(*schemas.STAR_TABLES)
            merge_masters(tx, *masters, Period.of_years(first_year, last_year))
            retry_pending(tx)
        needs_reset = False

    def load_batch(tx: Transaction, batch: DataFrame) -> None:
        load_lines(tx, read_lines(batch))

    merge_if_changed = run_on_path_change(
        warehouse, [customers, products], merge_master_files
    )
    merge_if_changed()
    run_stream(
        file_stream,
        warehouse,
        "plain_csv",
        load_batch,
        every,
        chores=[merge_if_changed],
    )
    return summarize_star_schema(warehouse.snapshot())


def csv_warehouse_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from CSV files: load the dimensions, then stream the transaction files.

    Returns the facts, each with its source file ID and record number.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    master_files = tables["csv_files"].filter(
        col("file_kind").isin(CUSTOMERS.name, PRODUCTS.name)
    )
    with warehouse.transaction("full reload") as tx, cached(master_files):
        reload_dimensions(
            tx,
            read_records(master_files, CUSTOMERS),
            read_records(master_files, PRODUCTS),
        )
        tx.append(rejected_files=get_rejected_files(master_files, CUSTOMERS, PRODUCTS))
    run_stream(_stream_transaction_files(tables), warehouse, "csv_facts", _load_files)
    return warehouse["sales_fact"].select(
        "file_id", col("line_no").alias("record_no"), *schemas.SALES_FACT.names[1:]
    )


def transaction_csv_stream_read(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Store all records from new transaction files as raw text for reprocessing, including malformed ones."""
    warehouse = Warehouse(spark, target)
    run_stream(
        _stream_transaction_files(TableFolder(spark, source)),
        warehouse,
        "raw_lines",
        _store_raw_records,
        every=every,
    )
    return warehouse["raw_lines"].withColumnRenamed("line_no", "record_no")


def get_denormalized_facts(warehouse: Warehouse) -> DataFrame:
    """Return facts with free-text customer, store and supplier attributes, for validation against the source files."""
    key_columns = [
        "date_id",
        "order_id",
        "customer_id",
        "product_id",
        "store_id",
        "supplier_id",
    ]
    text_columns = ["occupation", "store_name", "supplier_name"]
    return Star(warehouse.spark, warehouse).rows(
        [*key_columns, "quantity", AMOUNT, *text_columns]
    )


def _stream_transaction_files(tables: TableFolder) -> DataFrame:
    """Stream transaction files, filtering here because predicates in a batch step aren't pushed down to the scan."""
    return tables.stream("csv_files").filter(col("file_kind") == LINES.name)


def _load_files(tx: Transaction, files: DataFrame) -> None:
    with cached(files):
        tx.append(rejected_files=get_rejected_files(files, LINES))
        load_lines(tx, read_records(files, LINES))


def _store_raw_records(tx: Transaction, files: DataFrame) -> None:
    with cached(files):
        newly_rejected = get_rejected_files(files, LINES).subtract(tx["rejected_files"])
        tx.append(raw_lines=read_records(files, LINES), rejected_files=newly_rejected)
