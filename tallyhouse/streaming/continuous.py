"""Streaming loads with changing prices. Each line is joined to the product version in effect at its match time.

`target` is the warehouse directory that each job resumes from. If the trigger interval `every` is set,
the job runs continuously. `first_year` and `last_year` define the range that the calendar must cover.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse import schemas
from tallyhouse.operators.calendar import FIRST_YEAR, LAST_YEAR, Period
from tallyhouse.operators.dimensions import (
    DIMENSIONS,
    merge_customer_arrivals,
    merge_product_arrivals,
)
from tallyhouse.operators.facts import LINE_TABLES, matched_at, union_line_outcomes
from tallyhouse.sources.tables import TableFolder, bootstrap_tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.deliveries import (
    make_arrival_merge_task,
    make_master_merge_task,
)
from tallyhouse.streaming.fact_stream import load_feed


def stream_price_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Load the order line and product streams. Returns all facts, each with the time its price took effect."""
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    maintenance_tasks = [
        make_master_merge_task(
            tables, warehouse, Period.of_years(first_year, last_year)
        ),
        make_arrival_merge_task(
            tables, warehouse, "product_arrivals", merge_product_arrivals
        ),
    ]
    load_feed(tables, warehouse, maintenance_tasks, every)
    return warehouse["sales_fact"].select(
        "line_no", *schemas.SALES_FACT.names[1:], "price_since"
    )


def continuous_warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Incrementally load the existing star schema from the order line, customer and product streams.

    Existing fact and dimension rows are left unchanged. Returns one row per well-formed streamed line
    with its outcome, its customer match time and, for facts, the sales ID, store, supplier and amount.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.transaction("start from the stored star") as tx:
        bootstrap_tables(tx, tables, "sales_fact", *(dim.table for dim in DIMENSIONS))
    maintenance_tasks = [
        make_master_merge_task(
            tables, warehouse, Period.of_years(first_year, last_year)
        ),
        make_arrival_merge_task(
            tables, warehouse, "customer_arrivals", merge_customer_arrivals
        ),
        make_arrival_merge_task(
            tables, warehouse, "product_arrivals", merge_product_arrivals
        ),
    ]
    load_feed(tables, warehouse, maintenance_tasks, every)

    snapshot = warehouse.snapshot()
    lines = union_line_outcomes(*(snapshot[table] for table in LINE_TABLES)).filter(
        "line_no IS NOT NULL AND outcome != 'parse'"
    )
    match_time = when(col("outcome") != "pending", matched_at()).alias("matched_at")
    return lines.select(
        "line_no",
        "outcome",
        match_time,
        "sales_id",
        "store_id",
        "supplier_id",
        "total_sales_amount",
    )
