"""The core streaming job: load order lines into the fact table as they arrive.

`source` is a directory of input tables, whose feed is read in place as a file stream. `target` is the
warehouse directory; if omitted, a new warehouse is created in the shared scratch directory. A job stops
when the feed is exhausted, even with lines pending, unless the trigger interval `every` is set.

All jobs that load the feed share one checkpoint and one batch step, so they can run one after another
on the same warehouse in any order without loading a line twice or omitting it from the audit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tallyhouse import schemas
from tallyhouse.functions.measures import total
from tallyhouse.operators.calendar import (
    DEFAULT_CALENDAR,
    FIRST_YEAR,
    LAST_YEAR,
    Period,
)
from tallyhouse.operators.dimensions import merge_masters
from tallyhouse.operators.facts import load_lines, retry_pending
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.star import AMOUNT, sum_by
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tallyhouse.streaming.deliveries import make_master_merge_task
from tallyhouse.streaming.runner import MaintenanceTask, run_stream

FEED_TABLE = "transaction_feed"


def warehouse_full_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Rebuild the star schema from both master tables and the order line stream. Returns a summary of each table."""
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    period = Period.of_years(first_year, last_year)
    with warehouse.transaction("full reload") as tx:
        reload_dimensions(
            tx, tables["customer_master"], tables["product_master"], period
        )
    load_feed(tables, warehouse)
    return summarize_star_schema(warehouse.snapshot())


def sales_fact_stream_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Match, price and append unprocessed order lines. Returns all facts in the warehouse.

    The master tables are merged at startup and whenever their files change. When a merge or another
    job adds a customer, that customer's pending lines are retried during the load. Each batch logs its
    row counts and the cumulative fact count, and records them in its commit.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    load_feed(
        tables,
        warehouse,
        [
            make_master_merge_task(
                tables, warehouse, Period.of_years(first_year, last_year)
            )
        ],
        every,
    )
    return warehouse["sales_fact"].select("line_no", *schemas.SALES_FACT.names)


def stream_load_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load the stream and return line counts per arrival date, broken down by outcome at ingestion time.

    Each batch commits its counts to `arrival_audit` atomically with its facts, so the two stay consistent.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    load_feed(tables, warehouse, [make_master_merge_task(tables, warehouse)], every)

    count_columns = ["fact_lines", "pending_lines", "rejected_lines"]
    daily = sum_by(
        warehouse["arrival_audit"].select("arrival_date", *count_columns), count_columns
    )
    # The unpartitioned window is safe: there is one row per day regardless of input volume.
    running_total = F.sum("fact_lines").over(Window.orderBy("arrival_date"))
    lines_in = expr(" + ".join(count_columns))
    return daily.select(
        "arrival_date",
        lines_in.alias("lines_in"),
        *count_columns,
        running_total.alias("facts_to_date")
    )


def load_feed(
    tables: TableFolder,
    warehouse: Warehouse,
    tasks: Sequence[MaintenanceTask] = (),
    every: str | None = None,
    parts: int = 1,
    derive: Callable[[Transaction], object] = lambda tx: None,
) -> None:
    """Load and audit the feed's new lines. Between batches, run the maintenance `tasks` and retry pending lines.

    `derive` keeps a derived table in sync with the facts. It is called in every transaction that may add facts.
    """

    def load_batch(tx: Transaction, lines: DataFrame) -> None:
        load_lines(tx, lines, audited=True)
        derive(tx)

    def retry_lines() -> None:
        with warehouse.transaction("release pending lines") as tx:
            retry_pending(tx)
            derive(tx)

    run_stream(
        tables.stream(FEED_TABLE),
        warehouse,
        FEED_TABLE,
        load_batch,
        every,
        chores=[*tasks, retry_lines],
        parts=parts,
    )


def reload_dimensions(
    tx: Transaction,
    customers: DataFrame,
    products: DataFrame,
    period: Period = DEFAULT_CALENDAR,
) -> None:
    """Drop all tables, recreate the six star schema tables, and populate the dimensions."""
    tx.reset(*schemas.STAR_TABLES)
    merge_masters(tx, customers, products, period)


def summarize_star_schema(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each star schema table, plus the total sales amount for the fact table."""
    null_amount = lit(None).cast(schemas.TOTAL)
    total_amount = coalesce(total(AMOUNT), lit(0))
    return union_all(
        snapshot[table].agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            (total_amount if table == "sales_fact" else null_amount).alias(
                "total_amount"
            ),
        )
        for table in schemas.STAR_TABLES
    )
