"""Batch-load a feed of order lines.

`target` is the warehouse directory; if omitted, a new warehouse is created in the shared working directory.
Lines with an unknown customer go to `pending_lines`; other lines that can't be loaded go to `rejected_lines`.
`first_year` and `last_year` set the range of years that the calendar must cover.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyhouse import schemas
from tallyhouse.operators.calendar import (
    DEFAULT_CALENDAR,
    FIRST_YEAR,
    LAST_YEAR,
    Period,
    extend_calendar,
)
from tallyhouse.operators.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT_LOOKUP,
    merge_master,
    merge_masters,
    merge_product_arrivals,
)
from tallyhouse.operators.facts import (
    LINE_TABLES,
    feed_fingerprint,
    load_lines,
    union_line_outcomes,
    retry_pending,
    retry_rejected,
    triage,
)
from tallyhouse.plans.reports import REPORT_YEAR, top_products_by_month_day_type
from tallyhouse.sources.sizes import spread
from tallyhouse.sources.tables import Source, Tables, open_tables, bootstrap_tables
from tallyhouse.sources.warehouse import (
    ReconciliationError,
    Snapshot,
    Transaction,
    Warehouse,
)


def sales_fact_batch_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Overwrite the warehouse with a backfill of master data and feed. Returns the same facts as the streaming load."""
    snapshot = _backfill(
        Warehouse(spark, target),
        open_tables(spark, source),
        Period.of_years(first_year, last_year),
    )
    return snapshot["sales_fact"].select("line_no", *schemas.SALES_FACT.names[1:])


def sales_fact_append(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed_id: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Append a feed to the warehouse, inserting new dimension rows before the facts. Returns the feed's facts.

    Existing facts are not rewritten. The job is idempotent: each feed is appended only once, and is
    identified by `feed_id` or, if omitted, by a fingerprint of its contents.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    idempotency_key = (
        f"append feed {feed_id or feed_fingerprint(tables['transaction_feed'])}"
    )
    with warehouse.transaction(idempotency_key) as tx:
        if idempotency_key not in tx.commit.marks:
            bootstrap_tables(
                tx, tables, "sales_fact", *(dim.table for dim in DIMENSIONS)
            )
            _load_feed(tx, tables, Period.of_years(first_year, last_year))
            tx.commit.marks[idempotency_key] = tx.commit.version
    return (
        warehouse.snapshot(tx.commit.marks[idempotency_key])
        .added("sales_fact")
        .select("line_no", *schemas.SALES_FACT.names)
    )


def transaction_triage(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Dry-run the load and return each line's outcome: fact, pending on its customer, or a rejection reason.

    The star schema is not modified. Lines that would not load are written with their raw fields to
    `triage_pending` and `triage_rejected`.
    """
    tables = open_tables(spark, source)
    outcome = col("outcome")
    triaged = triage(
        spread(tables["transaction_feed"]),
        CUSTOMER.delivered(tables),
        PRODUCT_LOOKUP.delivered(tables),
    )
    with Warehouse(spark, target).transaction("triage") as tx:
        tx.replace(
            triage=triaged.select(
                "line_no", "outcome", when(outcome != "fact", col("raw")).alias("raw")
            )
        )
        rejected = tx["triage"].filter(~outcome.isin("fact", "pending"))
        tx.replace(
            triage_pending=tx["triage"]
            .filter(outcome == "pending")
            .select("line_no", "raw.*"),
            triage_rejected=rejected.select(
                "line_no", outcome.alias("reason"), "raw.*"
            ),
        )
    return tx["triage"].drop("raw")


def pending_redrive(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load late-arriving customers and retry pending lines. Returns the outcome of each retried line.

    A warehouse without a fact table is backfilled from the source first.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    if "sales_fact" not in warehouse.snapshot():
        _backfill(warehouse, tables)
    with warehouse.transaction("retry pending lines") as tx:
        merge_master(tx, tables["customer_arrivals"], CUSTOMER)
        retry_pending(tx)
    retried = union_line_outcomes(
        tx.added("sales_fact"), tx["pending_lines"], tx.added("rejected_lines")
    )
    return retried.select("line_no", "customer_id", "outcome", "total_sales_amount")


def rejected_line_redrive(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    extend_to: int = LAST_YEAR + 1,
) -> DataFrame:
    """Load corrected products, extend the calendar, and retry lines rejected because of their product or date.

    Returns each line's original rejection reason and new outcome. Loaded lines are removed from
    quarantine, so retries are idempotent. A warehouse without a fact table is backfilled first.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    if "sales_fact" not in warehouse.snapshot():
        _backfill(warehouse, tables, Period.of_years(first_year, last_year))
    with warehouse.transaction("retry rejected lines") as tx:
        merge_product_arrivals(tx, tables["product_arrivals"])
        tx.append(
            **extend_calendar(
                tx, Period.of_years(first_year, max(last_year, extend_to))
            )
        )
        retried = retry_rejected(tx)
    lineage_key = struct(*schemas.LINEAGE_FIELDS.names).alias("origin")
    reasons = retried.select(
        lineage_key, col("reason").alias("first_reason")
    ).dropDuplicates(["origin"])
    outcomes = (
        union_line_outcomes(*map(tx.added, LINE_TABLES))
        .select("*", lineage_key)
        .join(reasons, "origin")
    )
    return outcomes.select(
        "line_no",
        "first_reason",
        "outcome",
        "date_id",
        "store_id",
        "supplier_id",
        "total_sales_amount",
    )


def feed_to_top_products(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Run the pipeline end to end: backfill from raw inputs, then rank products from the resulting star schema."""
    snapshot = _backfill(Warehouse(spark, target), open_tables(spark, source))
    return top_products_by_month_day_type(spark, snapshot, year)


def _backfill(
    warehouse: Warehouse, tables: Tables, days: Period = DEFAULT_CALENDAR
) -> Snapshot:
    with warehouse.transaction("backfill") as tx:
        tx.reset(*schemas.STAR_TABLES)
        _load_feed(tx, tables, days)
    return tx


def _load_feed(tx: Transaction, tables: Tables, days: Period) -> None:
    feed = tables["transaction_feed"]
    merge_masters(tx, tables["customer_master"], tables["product_master"], days)
    lines_in = feed.count()
    counts = load_lines(tx, spread(feed))
    if lines_in != counts.lines_out:
        raise ReconciliationError(f"read {lines_in} lines but wrote {counts}")
