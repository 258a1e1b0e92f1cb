"""Data quality checks for the stored star schema. Parquet enforces no primary or foreign keys, so these jobs audit them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.measures import total
from tallyhouse.operators.calendar import get_calendar_period, time_dim
from tallyhouse.operators.dimensions import DIMENSIONS, Dimension
from tallyhouse.operators.findings import Test, find_violations
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.star import AMOUNT
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables


def fact_orphan_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, distinct key count and revenue of orphaned facts for each of the five foreign keys.

    Reports silently exclude facts with no matching dimension row; this check quantifies the impact.
    """
    tables = open_tables(spark, source)
    dimensions = {"date_id": time_dim(spark, get_calendar_period(tables))} | {
        dim.key: tables[dim.table] for dim in DIMENSIONS
    }
    # Grouping sets aggregate by each foreign key independently in a single scan.
    grouped_facts = tables["sales_fact"].groupingSets(
        [[key] for key in dimensions], *dimensions
    )
    key_name = coalesce(*(when(grouping(key) == 0, key) for key in dimensions)).alias(
        "key_name"
    )
    totals = materialize(
        grouped_facts.agg(
            key_name, count("*").alias("facts"), F.sum(AMOUNT).alias("amount")
        )
    )
    return union_all(
        _summarise_orphans(totals, key, dimension)
        for key, dimension in dimensions.items()
    )


def fact_amount_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return facts whose total differs from quantity times unit price ('mismatch') or can't be verified ('missing')."""
    amounts = open_tables(spark, source)["sales_fact"].selectExpr(
        "sales_id",
        AMOUNT,
        "quantity * unit_price AS expected_amount",
        f"{AMOUNT} - quantity * unit_price AS difference",
    )
    problem = when(isnull("difference"), "missing").when(
        col("difference") != 0, "mismatch"
    )
    return amounts.withColumn("problem", problem).filter(isnotnull("problem"))


def master_drift_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored dimension values that differ from the master data. An insert-only merge leaves them stale."""
    tables = open_tables(spark, source)
    return union_all(
        _find_drift(tables[dim.table], dim.delivered(tables), dim) for dim in DIMENSIONS
    )


def calendar_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full calendar dimension with daily fact counts and sales, to expose gaps in load coverage."""
    tables = open_tables(spark, source)
    facts = tables["sales_fact"]
    calendar = time_dim(spark, get_calendar_period(tables))
    daily_totals = facts.groupBy("date_id").agg(
        count("*").alias("fact_rows"), total(AMOUNT).alias("total_sales")
    )
    return (
        calendar.join(daily_totals, "date_id", "left")
        .fillna({"fact_rows": 0})
        .orderBy("date_id")
    )


def _summarise_orphans(totals: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    orphans = totals.filter(col("key_name") == key).join(dimension, key, "left_anti")
    return orphans.agg(
        lit(key).alias("key_name"),
        coalesce(F.sum("facts"), lit(0)).alias("orphan_rows"),
        count("*").alias("orphan_keys"),
        coalesce(total("amount"), lit(0)).alias("orphan_amount"),
    )


def _find_drift(
    stored_df: DataFrame, master_df: DataFrame, dim: Dimension
) -> DataFrame:
    def build_drift_check(name: str) -> Test:
        old = col(f"stored.{name}")
        new = col(f"delivered.{name}")
        return ~old.eqNullSafe(new), {
            "stored_value": old.cast("string"),
            "master_value": new.cast("string"),
        }

    joined_df = stored_df.alias("stored").join(master_df.alias("delivered"), dim.key)
    id_cols = [
        lit(dim.table).alias("dimension"),
        col(dim.key).cast("string").alias("member_key"),
    ]
    return find_violations(
        joined_df, id_cols, {name: build_drift_check(name) for name in dim.attributes}
    )
