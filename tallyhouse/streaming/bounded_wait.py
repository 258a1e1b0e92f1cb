"""Match order lines to late-arriving customers, with a timeout that keeps the pending state bounded."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, unix_micros, when

from tallyhouse import schemas
from tallyhouse.operators.dimensions import (
    CUSTOMER,
    merge_customer_arrivals,
    merge_master,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.records import LINES
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.customers import ARRIVALS_TABLE
from tallyhouse.streaming.deliveries import make_arrival_merge_task
from tallyhouse.streaming.fact_stream import FEED_TABLE
from tallyhouse.streaming.runner import run_stream

_WATERMARK_KEY = "latest customer arrival"


@dataclass(frozen=True)
class BoundedWait:
    """Batch steps that route lines between `waiting_lines`, `matched_lines` and `expired_lines`.

    The watermark is the latest arrival time on the customer stream, which must be delivered in order.
    A line expires only once the watermark passes its deadline, so either stream may run ahead.
    """

    limit: timedelta

    def take_lines(self, tx: Transaction, lines: DataFrame) -> None:
        """Match a batch of raw lines to customers. Malformed lines go to `malformed_lines` with a reason."""
        self._match(tx, LINES.parse(lines), self._overdue(tx))

    def take_customers(self, tx: Transaction, arrivals: DataFrame) -> None:
        """Insert a batch of customers, advance the watermark, and retry pending lines."""
        merge_customer_arrivals(tx, arrivals)
        max_arrival = arrivals.agg(F.max(unix_micros("arrived_at"))).first()[0]
        if max_arrival is not None:
            tx.commit.marks[_WATERMARK_KEY] = max(
                max_arrival, tx.commit.marks.get(_WATERMARK_KEY, max_arrival)
            )
        self._match_waiting(tx, self._overdue(tx))

    def close(self, tx: Transaction) -> None:
        """Expire all remaining unmatched lines once the customer stream has ended."""
        self._match_waiting(tx, lit(True))

    @property
    def _limit_micros(self) -> int:
        return self.limit // timedelta(microseconds=1)

    def _overdue(self, tx: Transaction) -> Column:
        return unix_micros("arrived_at") + self._limit_micros < lit(
            tx.commit.marks.get(_WATERMARK_KEY)
        )

    def _match_waiting(self, tx: Transaction, is_overdue: Column) -> None:
        if tx.folders("waiting_lines"):
            pending_lines = tx["waiting_lines"].withColumn(
                "reason", lit(None).cast(schemas.TEXT)
            )
            tx.clear("waiting_lines")
            self._match(tx, pending_lines, is_overdue)

    def _match(self, tx: Transaction, lines: DataFrame, is_overdue: Column) -> None:
        base_columns = [*schemas.LINEAGE_FIELDS.names, "customer_id", "reason"]
        customers = tx[CUSTOMER.table].selectExpr(
            "customer_id", "arrived_at AS known_at", "true AS known"
        )
        joined = lookup_join(
            lines.select(*base_columns, "raw"), "left", customer_id=customers
        )
        wait = expr(
            "CASE WHEN known THEN greatest(unix_micros(known_at) - unix_micros(arrived_at), 0) END"
        )
        within_limit = wait <= self._limit_micros
        is_final = col("known") | is_overdue
        classified = joined.select(
            *base_columns,
            when(wait == 0, "immediate")
            .when(within_limit, "waited")
            .when(is_final, "expired")
            .alias("status"),
            when(within_limit, wait).alias("wait_micros"),
            when(within_limit & isnull("reason"), None)
            .otherwise(col("raw"))
            .alias("raw"),
        )
        status = col("status")
        tx.append_split(
            classified,
            malformed_lines=isnotnull("reason"),
            waiting_lines=status.isNull(),
            expired_lines=status == "expired",
            matched_lines=status != "expired",
        )


def stream_bounded_customer_wait(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    hours: int = 24,
    every: str | None = None,
) -> DataFrame:
    """Match lines to late-arriving customers with a timeout. Returns each well-formed line's status and wait time.

    The status is 'immediate' if the customer already existed, 'waited' if they arrived before the
    timeout, and 'expired' otherwise.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.transaction("merge customer_master") as tx:
        merge_master(tx, tables["customer_master"], CUSTOMER)
    matcher = BoundedWait(timedelta(hours=hours))
    customer_task = make_arrival_merge_task(
        tables, warehouse, ARRIVALS_TABLE, matcher.take_customers
    )
    run_stream(
        tables.stream(FEED_TABLE),
        warehouse,
        "bounded_wait",
        matcher.take_lines,
        every,
        chores=[customer_task],
    )
    with warehouse.transaction("expire waiting lines") as tx:
        matcher.close(tx)
    resolved_lines = tx["matched_lines"].unionByName(tx["expired_lines"])
    return resolved_lines.select("line_no", "customer_id", "status", "wait_micros")
