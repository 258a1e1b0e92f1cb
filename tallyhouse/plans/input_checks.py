"""Data quality checks on raw inputs, for reporting issues to upstream producers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from tallyhouse.functions.parsing import as_date
from tallyhouse.operators.dimensions import DIMENSIONS, Dimension
from tallyhouse.operators.findings import find_violations
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.schemas import TEXT_LIMITS
from tallyhouse.sources.records import CUSTOMERS, LINES, PRODUCTS
from tallyhouse.sources.tables import Source, open_tables

TYPED_FIELDS = {
    "customer_master": CUSTOMERS.readers,
    "product_master": {
        name: PRODUCTS.readers[name] for name in ("price", "store_id", "supplier_id")
    },
    "transaction_feed": {**LINES.readers, "order_date": as_date},
}
MANDATORY_FIELDS = {
    "transaction_feed": ["order_date", "customer_id", "product_id"],
    "customer_master": ["customer_id"],
    "product_master": ["product_id", "store_id", "supplier_id"],
}


def parse_error_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report every field that fails to parse as its expected type, with its line number and raw value."""
    tables = open_tables(spark, source)
    return union_all(
        find_violations(
            tables[table],
            [lit(table).alias("source"), "line_no"],
            {
                name: (isnull(parse(col(name))), {"raw_value": col(name)})
                for name, parse in parsers.items()
            },
        )
        for table, parsers in TYPED_FIELDS.items()
    )


def text_length_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report master data values that would exceed their column's character limit in a relational database."""
    tables = open_tables(spark, source)
    return union_all(
        find_violations(
            tables[table],
            [lit(table).alias("source"), "line_no"],
            {name: _max_length_rule(name, limit) for name, limit in limits.items()},
        )
        for table, limits in TEXT_LIMITS.items()
    )


def missing_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls and blanks in each raw column that populates a required key, and report the first affected line."""
    tables = open_tables(spark, source)
    return union_all(
        tables[table]
        .agg(array(*map(_missing_value_stats, columns)).alias("columns"))
        .select(lit(table).alias("source"), inline("columns"))
        for table, columns in MANDATORY_FIELDS.items()
    )


def duplicate_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate keys in valid master rows, with the number of distinct `versions` and the row a load keeps."""
    tables = open_tables(spark, source)
    masters = {dim.master: dim.kind for dim in DIMENSIONS}
    valid_records = {
        master: kind.well_formed(tables[master]) for master, kind in masters.items()
    }
    return union_all(
        _find_duplicate_keys(valid_records[dim.master], dim) for dim in DIMENSIONS
    )


def repeated_line_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate order lines with identical raw fields. Loads don't deduplicate, so each copy becomes a fact."""
    feed = open_tables(spark, source)["transaction_feed"]
    groups = feed.groupBy(*LINES.fields).agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        count("*").alias("copies"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    columns = [
        "first_line_no",
        "last_line_no",
        *LINES.fields,
        "copies",
        "first_arrived_at",
        "last_arrived_at",
    ]
    return groups.filter(col("copies") > 1).select(*columns)


def pending_backlog_age(spark: SparkSession, source: Source) -> DataFrame:
    """Report the size and age of the pending line backlog for each customer missing from the master.

    Age is measured against the feed's latest arrival time, so the result doesn't depend on the wall clock.
    """
    tables = open_tables(spark, source)
    feed = tables["transaction_feed"]
    known_ids = (
        CUSTOMERS.well_formed(tables["customer_master"])
        .select("customer_id")
        .distinct()
    )
    pending = lookup_join(
        LINES.well_formed(feed).drop("order_date", "product_id"),
        "left_anti",
        customer_id=known_ids,
    )
    backlog = pending.groupBy("customer_id").agg(
        count("*").alias("pending_lines"),
        count_distinct("order_id").alias("pending_orders"),
        F.min("line_no").alias("first_line_no"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    age_seconds = expr(
        "(unix_micros(feed_time) - unix_micros(first_arrived_at)) div 1000000"
    )
    with_feed_time = backlog.withColumn(
        "feed_time", feed.agg(F.max("arrived_at")).scalar()
    )
    return with_feed_time.withColumn("waited_seconds", age_seconds).drop("feed_time")


def _max_length_rule(name: str, limit: int) -> tuple[Column, Mapping[str, Column]]:
    return length(name) > limit, {
        "value_length": length(name),
        "max_length": lit(limit),
    }


def _missing_value_stats(name: str) -> Column:
    is_null = isnull(name)
    is_blank = trim(name) == ""
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("total_rows"),
        count_if(is_null).alias("null_rows"),
        count_if(is_blank).alias("blank_rows"),
        F.min(when(is_null | is_blank, col("line_no"))).alias("first_line_no"),
    )


def _find_duplicate_keys(df: DataFrame, dim: Dimension) -> DataFrame:
    agg_fn = F.min if dim.first_wins else F.max
    versions = df.groupBy(*dim.schema.names).agg(
        count("*").alias("copies"), agg_fn("line_no").alias("line_no")
    )
    key_stats = versions.groupBy(col(dim.key).cast("string").alias("member_key")).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        agg_fn("line_no").alias("kept_line_no"),
    )
    return key_stats.filter(col("row_count") > 1).select(
        lit(dim.table).alias("dimension"), "*"
    )
