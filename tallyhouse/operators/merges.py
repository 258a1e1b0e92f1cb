"""Upserts into the warehouse's declared tables. Keys are never null.

Large tables with few changes are stored as changelogs: inserted rows are appended with `change` 1
and deleted rows with -1, so that each batch writes only its changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from tallyhouse.operators.star import sum_by
from tallyhouse.sources.warehouse import Transaction


def upsert(
    tx: Transaction, table: str, updates: DataFrame, key_cols: Sequence[str]
) -> None:
    """Replace the table's rows that match `updates` on `key_cols`, and insert the unmatched updates."""
    if not tx.folders(table):
        tx.append(**{table: updates})
        return
    target = tx[table]
    values = struct(*(name for name in target.columns if name not in key_cols))
    joined = target.select(*key_cols, values.alias("old")).join(
        updates.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    tx.replace(
        **{
            table: joined.select(*key_cols, coalesce("new", "old").alias("row")).select(
                *key_cols, "row.*"
            )
        }
    )


def upsert_sums(
    tx: Transaction, table: str, increments: DataFrame, measures: Sequence[str]
) -> None:
    """Add measures to the table's rows that match on all other columns, and insert the unmatched increments."""
    tx.replace(**{table: sum_by(increments.unionByName(tx[table]), measures)})


def upsert_monthly_sums(
    tx: Transaction,
    table: str,
    increments: DataFrame,
    measures: Sequence[str],
    month_id: Column,
) -> list[int]:
    """Upsert sums into a table partitioned by month, reading and rewriting only the affected partitions.

    Returns the affected months as yyyymm. Their number is bounded by the calendar.
    """
    months = [month for (month,) in increments.select(month_id).distinct().collect()]
    totals = sum_by(
        increments.unionByName(tx.partitions(table, "month_id", months)), measures
    )
    by_month = totals.withColumn("month_id", month_id).hint("rebalance", "month_id")
    tx.replace_partitions(table, by_month, "month_id", months)
    return months


def compute_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changelog entries that transform `old_df` into `new_df`."""
    return net_changes(
        new_df.withColumn("change", lit(1)).unionByName(
            old_df.withColumn("change", lit(-1))
        )
    )


def net_changes(log: DataFrame) -> DataFrame:
    """Compact a changelog, dropping entries that cancel out."""
    return sum_by(log, ["change"]).filter("change != 0")


def replay_changelog(log: DataFrame) -> DataFrame:
    """Reconstruct a table's current state from its full changelog."""
    return net_changes(log).drop("change")
