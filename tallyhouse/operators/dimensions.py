"""The four master-data dimensions: deduplication by key and insertion of new keys.

Dimensions are insert-only. Existing rows are never updated, so loading a master is idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, min_by, struct
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.calendar import DEFAULT_CALENDAR, Period, extend_calendar
from tallyhouse.operators.joins import prune_to_keys
from tallyhouse.sources.records import (
    CUSTOMERS,
    PRODUCTS,
    RecordKind,
    get_valid_records,
    get_rejected_records,
)
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Snapshot, Transaction


@dataclass(frozen=True)
class Dimension:
    """A table with one row per key, taken from the first or last master record for that key."""

    table: str
    schema: StructType
    master: str
    kind: RecordKind
    first_wins: bool
    order: tuple[str, ...] = ("file_id", "line_no")

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[1:]

    @property
    def quarantine(self) -> str:
        return f"rejected_{self.kind.name}"

    def members(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate valid records by key and select the warehouse table's columns.

        Partial aggregation means that each task shuffles only one row per key, even for a hot key.
        """
        agg_fn = min_by if self.first_wins else max_by
        values = struct(*schemas.WAREHOUSE_TABLES[self.table].names[1:])
        deduplicated = valid_df.groupBy(self.key).agg(
            agg_fn(values, struct(*self.order)).alias("winner")
        )
        return deduplicated.select(self.key, "winner.*")

    def delivered(self, tables: Tables) -> DataFrame:
        """Build the dimension's rows from the raw master in `tables`."""
        return self.members(self.kind.well_formed(tables[self.master]))


CUSTOMER = Dimension(
    "customer_dim", schemas.CUSTOMER_DIM, "customer_master", CUSTOMERS, first_wins=True
)
PRODUCT = Dimension(
    "product_dim", schemas.PRODUCT_DIM, "product_master", PRODUCTS, first_wins=False
)
STORE = Dimension(
    "store_dim", schemas.STORE_DIM, "product_master", PRODUCTS, first_wins=False
)
SUPPLIER = Dimension(
    "supplier_dim", schemas.SUPPLIER_DIM, "product_master", PRODUCTS, first_wins=False
)
PRODUCT_DIMENSIONS = (PRODUCT, STORE, SUPPLIER)
DIMENSIONS = (CUSTOMER, *PRODUCT_DIMENSIONS)
ARRIVAL_ORDER = ("arrived_at", "line_no")

# Provides the price, store and supplier for order lines. Unlike a dimension, it is overwritten on each master load.
PRODUCT_LOOKUP = Dimension(
    "product_lookup",
    schemas.WAREHOUSE_TABLES["product_lookup"],
    "product_master",
    PRODUCTS,
    first_wins=False,
)


def find_new_rows(
    snapshot: Snapshot, parsed: DataFrame, dimensions: Sequence[Dimension]
) -> dict[str, DataFrame]:
    """Return the rows to insert from a parsed master, by table: new dimension keys and new rejected records."""
    valid_df = get_valid_records(parsed)
    quarantine_table = dimensions[0].quarantine
    new_rows = {
        quarantine_table: get_rejected_records(parsed).subtract(
            snapshot[quarantine_table]
        )
    }
    for dim in dimensions:
        new_rows[dim.table] = dim.members(valid_df)
        if snapshot.folders(dim.table):
            existing_keys = prune_to_keys(
                snapshot[dim.table].select(dim.key), valid_df, dim.key
            )
            new_rows[dim.table] = new_rows[dim.table].join(
                existing_keys, dim.key, "left_anti"
            )
    return new_rows


def merge_master(tx: Transaction, raw_df: DataFrame, *dimensions: Dimension) -> None:
    """Insert a raw master's new keys into the given dimensions and quarantine its malformed rows."""
    with cached(dimensions[0].kind.parse(raw_df)) as parsed:
        tx.append(**find_new_rows(tx, parsed, dimensions))


def merge_masters(
    tx: Transaction,
    customers: DataFrame,
    products: DataFrame,
    period: Period = DEFAULT_CALENDAR,
) -> None:
    """Update every table that facts reference: the five dimensions and the product lookup."""
    tx.clear("product_lookup")
    with cached(CUSTOMERS.parse(customers)) as parsed_customers, cached(
        PRODUCTS.parse(products)
    ) as parsed_products:
        tx.append(
            **extend_calendar(tx, period),
            **find_new_rows(tx, parsed_customers, [CUSTOMER]),
            **find_new_rows(tx, parsed_products, PRODUCT_DIMENSIONS),
            product_lookup=PRODUCT_LOOKUP.members(get_valid_records(parsed_products)),
        )


def merge_customer_arrivals(tx: Transaction, arrivals: DataFrame) -> None:
    """Insert the earliest record for each new customer, so that `arrived_at` is when they were first seen."""
    merge_master(tx, arrivals, replace(CUSTOMER, order=ARRIVAL_ORDER))


def merge_product_arrivals(tx: Transaction, arrivals: DataFrame) -> None:
    """Insert new products, stores and suppliers, and append every new record to `product_changes` for pricing."""
    with cached(PRODUCTS.parse(arrivals)) as parsed:
        history = tx["product_changes"]
        tx.append(
            **find_new_rows(
                tx,
                parsed,
                [replace(dim, order=ARRIVAL_ORDER) for dim in PRODUCT_DIMENSIONS],
            ),
            product_changes=get_valid_records(parsed)
            .select(history.columns)
            .subtract(prune_to_keys(history, arrivals, "product_id")),
        )
