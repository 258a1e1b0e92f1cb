"""Streaming loads for late-arriving customers and their pending order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhouse.operators.dimensions import (
    CUSTOMER,
    merge_customer_arrivals,
    merge_master,
)
from tallyhouse.operators.facts import matched_at
from tallyhouse.sources.tables import TableFolder, bootstrap_tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.deliveries import (
    make_arrival_merge_task,
    make_master_merge_task,
)
from tallyhouse.streaming.fact_stream import load_feed

ARRIVALS_TABLE = "customer_arrivals"


def late_customer_stream_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load the order line and customer streams. Returns all facts with their match times.

    A line stays pending until its customer arrives, with no timeout, and is loaded exactly once. Only
    pending lines are kept as state, whereas a stream-stream join would retain every line indefinitely.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    customer_task = make_arrival_merge_task(
        tables, warehouse, ARRIVALS_TABLE, merge_customer_arrivals
    )
    load_feed(
        tables,
        warehouse,
        [make_master_merge_task(tables, warehouse), customer_task],
        every,
    )
    return warehouse["sales_fact"].select(
        *["line_no", "date_id", "customer_id", "product_id", "total_sales_amount"],
        matched_at().alias("matched_at"),
        isnotnull("waited_until").alias("waited"),
    )


def stream_customer_dim_insert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert the first record of each streamed customer missing from the dimension. Returns the inserted rows."""
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.transaction("start from stored customers") as tx:
        bootstrap_tables(tx, tables, CUSTOMER.table)
    insert_arrivals = make_arrival_merge_task(
        tables,
        warehouse,
        ARRIVALS_TABLE,
        lambda tx, rows: merge_master(tx, rows, CUSTOMER),
    )
    insert_arrivals()
    inserted = warehouse[CUSTOMER.table].filter(isnotnull("arrived_at"))
    return inserted.select(*CUSTOMER.schema.names, "line_no", "arrived_at")
