"""Transform raw order lines into facts. Shared by batch loads, streaming loads and retries."""

import logging
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
    year,
)

from tallyhouse import schemas
from tallyhouse.functions.dates import date_id, quarter_label, to_utc_date
from tallyhouse.functions.measures import line_amount
from tallyhouse.functions.parsing import as_date
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.calendar import DEFAULT_CALENDAR, Period, get_calendar_period
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.records import LINES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction

log = logging.getLogger(__name__)

LINE_TABLES = ("sales_fact", "pending_lines", "rejected_lines")
FACTS_LOADED_KEY = "facts loaded"
_LAST_SALES_ID_KEY = "last sales_id"
_PENDING_RETRY_VERSION_KEY = "pending lines tried up to version"


@dataclass(frozen=True)
class LoadCounts:
    """The number of lines that a load wrote to each of its three output tables."""

    fact_lines: int
    pending_lines: int
    rejected_lines: int

    @property
    def lines_out(self) -> int:
        return self.fact_lines + self.pending_lines + self.rejected_lines


def matched_at() -> Column:
    """Return the time a line was matched to its customer: the later of their two arrival times."""
    return coalesce("waited_until", "arrived_at")


def triage(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    period: Period = DEFAULT_CALENDAR,
    changes: DataFrame | None = None,
    latest_prices: bool = False,
) -> DataFrame:
    """Enrich and price each raw line, and assign the first `outcome` that applies.

    'parse': a number can't be parsed. 'pending': the customer is not known yet. 'product': the product
    is unknown. 'date': the date is invalid or outside the calendar. 'range': the amount overflows its
    type. Otherwise 'fact'. `waited_until` is the customer's arrival time, if later than the line's.

    `customers` and `products` are the customer dimension and the product lookup. `changes` holds later
    product versions. The version in effect when a line is matched, or the latest one if `latest_prices`
    is set, overrides the lookup, and `price_since` records its arrival time.
    """
    enriched = lookup_join(
        LINES.parse(lines).withColumn("order_date", as_date(col("order_date"))),
        "left",
        customer_id=customers.select(
            "customer_id", col("arrived_at").alias("known_at"), lit(True).alias("known")
        ),
        product_id=products.select("product_id", "price", "store_id", "supplier_id"),
    )
    enriched = enriched.withColumn(
        "waited_until", when(col("known_at") > col("arrived_at"), col("known_at"))
    )
    enriched = _apply_price_changes(
        enriched,
        changes,
        lit(None).cast(schemas.TIME) if latest_prices else matched_at(),
    )
    order_date = col("order_date")
    priced = enriched.withColumns(
        {
            "date_id": when(period.holds(order_date), date_id(order_date)),
            "unit_price": col("price").cast(schemas.AMOUNT),
            "total_sales_amount": line_amount(col("quantity"), col("price")),
        }
    )
    outcome = (
        when(isnotnull("reason"), "parse")
        .when(isnull("known"), "pending")
        .when(isnull("price"), "product")
        .when(isnull("date_id"), "date")
        .when(isnull("total_sales_amount"), "range")
        .otherwise("fact")
    )
    return priced.withColumn("outcome", outcome).drop(
        "reason", "known", "known_at", "price"
    )


def store_sales(triaged: DataFrame) -> DataFrame:
    """Select the store, quarter and amount of fact lines, for marts that need only these columns."""
    quarter = quarter_label(col("order_date")).alias("quarter")
    return triaged.filter(col("outcome") == "fact").select(
        "store_id", quarter, "total_sales_amount"
    )


def load_lines(
    tx: Transaction,
    lines: DataFrame,
    latest_prices: bool = False,
    audited: bool = False,
) -> LoadCounts:
    """Append each raw line to the fact, pending or rejected table in a single pass.

    New facts get IDs above all existing ones. IDs are generated per partition, so they have gaps.
    Facts are partitioned by year, so that yearly reports benefit from partition pruning. If `audited`
    is set, row counts per arrival date are appended to `arrival_audit`.
    """
    last_id = _get_max_sales_id(tx)
    is_fact = col("outcome") == "fact"
    changes = tx["product_changes"] if tx.folders("product_changes") else None
    output_df = triage(
        lines,
        tx["customer_dim"],
        tx["product_lookup"],
        get_calendar_period(tx),
        changes,
        latest_prices,
    ).select(
        when(is_fact, monotonically_increasing_id() + (last_id + 1)).alias("sales_id"),
        *schemas.WAREHOUSE_TABLES["sales_fact"].names[1:],
        when(~is_fact, col("outcome")).alias("reason"),
        when(~is_fact, col("raw")).alias("raw"),
        when(is_fact, year("order_date")).alias("year"),
    )
    reason = col("reason")
    routes = dict(
        zip(LINE_TABLES, (reason.isNull(), reason == "pending", reason != "pending"))
    )
    written = tx.append_split(output_df, "year", **routes)
    count_exprs = {
        field.name: count_if(condition)
        for field, condition in zip(fields(LoadCounts), routes.values())
    }
    daily_stats = written.groupBy(
        to_utc_date(col("arrived_at")).alias("arrival_date")
    ).agg(
        F.max("sales_id").alias("last_sales_id"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    if audited:
        tx.append(
            arrival_audit=daily_stats.withColumn(
                "version", lit(tx.commit.version).cast("bigint")
            )
        )
        daily_stats = tx.added("arrival_audit")
    max_id, *row_counts = (
        daily_stats.coalesce(1)
        .agg(F.max("last_sales_id"), *map(F.sum, count_exprs))
        .fillna(0)
        .first()
    )

    counts = LoadCounts(*row_counts)
    tx.commit.marks[_LAST_SALES_ID_KEY] = max_id if counts.fact_lines else last_id
    tx.commit.marks[FACTS_LOADED_KEY] = (
        tx.commit.marks.get(FACTS_LOADED_KEY, 0) + counts.fact_lines
    )
    tx.commit.metrics.update(asdict(counts))
    log.info(
        "%s: %s, %d facts loaded in all",
        tx.commit.action,
        counts,
        tx.commit.marks[FACTS_LOADED_KEY],
    )
    return counts


def retry_pending(tx: Transaction) -> None:
    """Load the pending lines whose customer is now known, and leave the others pending.

    Only customers inserted since the last retry, by any writer, are checked. The backlog is
    rewritten only if at least one line matches them.
    """
    new_folders = tx.folders_since(
        "customer_dim", tx.commit.marks.get(_PENDING_RETRY_VERSION_KEY, 0)
    )
    if new_folders:
        tx.commit.marks[_PENDING_RETRY_VERSION_KEY] = tx.commit.version
    if not new_folders or not tx.folders("pending_lines"):
        return
    backlog = tx["pending_lines"]
    new_customers = tx.read("customer_dim", new_folders).select("customer_id")
    matched = materialize(lookup_join(backlog, "left_semi", customer_id=new_customers))
    if not matched.isEmpty():
        tx.replace(
            pending_lines=lookup_join(
                backlog,
                "left_anti",
                customer_id=matched.select("customer_id").distinct(),
            )
        )
        load_lines(tx, matched.select(*schemas.LINEAGE_FIELDS.names, "raw.*"))


def retry_rejected(tx: Transaction) -> DataFrame:
    """Reprocess lines rejected for their product or date at the latest prices, and return the original rows.

    Lines that fail again are quarantined with their current rejection reason.
    """
    rejected = tx["rejected_lines"]
    is_retryable = col("reason").isin("product", "date")
    tx.replace(rejected_lines=rejected.filter(~is_retryable))
    load_lines(
        tx,
        rejected.filter(is_retryable).select(*schemas.LINEAGE_FIELDS.names, "raw.*"),
        latest_prices=True,
    )
    return rejected.filter(is_retryable)


def consume_new_facts(tx: Transaction, consumer: str) -> DataFrame | None:
    """Return the facts a derived table hasn't processed yet, or None. The commit advances its high-water mark.

    Only newer folders are read. IDs increase across loads, which distinguishes new facts from compacted ones.
    """
    mark_key = f"{consumer} has read up to version and sales_id"
    version, last_id = tx.commit.marks.get(mark_key, (0, None))
    if not (folders := tx.folders_since("sales_fact", version)):
        return None
    tx.commit.marks[mark_key] = [tx.commit.version, _get_max_sales_id(tx)]
    facts = tx.read("sales_fact", folders)
    return facts if last_id is None else facts.filter(col("sales_id") > last_id)


def union_line_outcomes(
    facts: DataFrame, pending: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Union the three line tables and label each row with its `outcome`. Missing columns are filled with null."""
    outcomes = (
        (facts, lit("fact")),
        (pending, lit("pending")),
        (rejected, col("reason")),
    )
    return union_all(
        (df.withColumn("outcome", outcome) for df, outcome in outcomes),
        fill_missing=True,
    )


def feed_fingerprint(feed: DataFrame) -> str:
    """Return a content-based fingerprint of a feed, used to detect duplicate deliveries."""
    row_count, digest = feed.agg(count("*"), bit_xor(xxhash64(*feed.columns))).first()
    return f"{row_count}-{(digest or 0) % 2**64:016x}"


def _apply_price_changes(
    lines: DataFrame, changes: DataFrame | None, as_of_time: Column
) -> DataFrame:
    if changes is None:
        return lines.withColumn("price_since", lit(None).cast(schemas.TIME))
    versioned_cols = ["price", "store_id", "supplier_id"]
    versions = changes.select(
        "product_id", col("arrived_at").alias("valid_from"), "line_no", *versioned_cols
    )
    overrides = {name: coalesce(f"version.{name}", name) for name in versioned_cols}
    priced = as_of_join(lines, versions, "product_id", as_of_time)
    return priced.withColumns(
        overrides | {"price_since": col("version.valid_from")}
    ).drop("version")


def _get_max_sales_id(tx: Transaction) -> int:
    if _LAST_SALES_ID_KEY in tx.commit.marks or not tx.folders("sales_fact"):
        return tx.commit.marks.get(_LAST_SALES_ID_KEY, 0)
    return tx["sales_fact"].agg(F.max("sales_id")).first()[0] or 0
