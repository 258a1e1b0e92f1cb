"""Export the fact table in other layouts. Each run overwrites the previous output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from tallyhouse import schemas
from tallyhouse.functions.measures import total
from tallyhouse.operators.calendar import (
    ALL_DAYS,
    get_calendar_period,
    extend_calendar,
    time_dim,
)
from tallyhouse.operators.dimensions import DIMENSIONS
from tallyhouse.operators.star import AMOUNT, Star
from tallyhouse.sources.tables import Source, open_tables, bootstrap_tables
from tallyhouse.sources.warehouse import ReconciliationError, Warehouse

WIDE_COLUMNS = [
    *["sales_id", "order_id", "full_date", "year", "quarter", "day_type"],
    *schemas.CUSTOMER_DIM.names,
    *schemas.PRODUCT_DIM.names,
    *schemas.STORE_DIM.names,
    *schemas.SUPPLIER_DIM.names,
    *["quantity", "unit_price", AMOUNT],
]


def wide_sales_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the facts denormalized with the attributes of all five dimensions, so that analysts need no joins."""
    with Warehouse(spark, target).transaction("export wide sales") as tx:
        tx.replace(wide_sales=Star(spark, source).rows(WIDE_COLUMNS, ALL_DAYS))
    return tx["wide_sales"]


def sales_fact_compaction(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rewrite the facts partitioned by year and sorted by date, and return control totals per partition.

    Reports on the target can then prune partitions by year. Facts with no matching calendar date share one
    partition. The output is committed only if its control totals match the source's. Source and target
    may be the same warehouse, which compacts the small files from many batches into a few large ones.
    """
    with Warehouse(spark, target).transaction("compact sales_fact") as tx:
        tables = open_tables(spark, source)
        bootstrap_tables(tx, tables, *(dim.table for dim in DIMENSIONS))
        tx.append(**extend_calendar(tx, get_calendar_period(tables)))
        facts = tables["sales_fact"]
        dates = time_dim(spark, get_calendar_period(tables)).select("date_id", "year")
        with_year = facts.join(broadcast(dates), "date_id", "left")
        sort_cols = ["year", "date_id", "sales_id"]
        clustered = (
            with_year.select(*facts.columns, "year")
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        compacted = tx.replace_partitions("sales_fact", clustered, "year")
        expected, actual = (
            df.agg(*_control_totals()).first() for df in (facts, compacted)
        )
        if actual != expected:
            raise ReconciliationError(f"the copy holds {actual}, the source {expected}")
    return compacted.groupBy("year").agg(*_control_totals())


def _control_totals() -> list[Column]:
    return [
        count("*").alias("fact_rows"),
        F.sum("quantity").alias("total_quantity"),
        total(AMOUNT).alias("total_sales"),
        F.min("sales_id").alias("min_sales_id"),
        F.max("sales_id").alias("max_sales_id"),
    ]
