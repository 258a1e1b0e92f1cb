"""Star schema queries that join facts to their dimensions. Used by all reports, marts and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull
from pyspark.sql.types import DecimalType

from tallyhouse.functions.measures import total
from tallyhouse.operators.calendar import Period, get_calendar_period, time_dim
from tallyhouse.operators.dimensions import DIMENSIONS
from tallyhouse.operators.joins import (
    find_hot_keys,
    lookup_join,
    prune_to_keys,
    salted_join,
)
from tallyhouse.sources.sizes import fits_broadcast
from tallyhouse.sources.tables import Source, open_tables
from tallyhouse.sources.warehouse import Snapshot

AMOUNT = "total_sales_amount"
AMOUNT_COUNT = "amount_count"


class Star:
    """A consistent snapshot of the fact table and its dimensions.

    Requesting a dimension's key or attributes inner-joins that dimension, which drops unmatched facts.
    Calendar columns require a period, and facts outside that period are filtered out.
    """

    def __init__(
        self, spark: SparkSession, source: Source, calendar: Period | None = None
    ):
        self.spark = spark
        self.tables = open_tables(spark, source)
        self.calendar = calendar or get_calendar_period(self.tables)

    def rows(self, columns: Sequence[str], period: Period | None = None) -> DataFrame:
        """Return one row per fact, with the given fact, dimension and calendar columns."""
        dimensions = self._dimensions(columns)
        facts = _select_existing_columns(self.facts(period), [*columns, *dimensions])
        return lookup_join(facts, **dimensions).select(*columns)

    def totals(
        self,
        group_cols: Sequence[str],
        period: Period | None = None,
        **measures: Column | str
    ) -> DataFrame:
        """Sum each measure (a fact column or expression), grouped by `group_cols`.

        Small dimensions are broadcast. Before a large dimension is joined, the facts are pre-aggregated
        by its join key, which reduces shuffle size and the skew from a hot customer or product.
        With two large dimensions, a hot key still has one row per key of the other, so it is also salted.
        """
        dimensions = self._dimensions(group_cols)
        facts = self.facts(period)
        large_dims = {
            key: prune_to_keys(table, facts, key)
            for key, table in dimensions.items()
            if not fits_broadcast(table)
        }
        measure_exprs = {
            name: col(value) if isinstance(value, str) else value
            for name, value in measures.items()
        }
        df = facts.withColumns(measure_exprs)
        for key, table in dimensions.items():
            if key not in large_dims:
                df = df.join(broadcast(table), key)
        hot_hashes = (
            find_hot_keys(facts, [(key,) for key in large_dims])
            if len(large_dims) > 1
            else {}
        )
        while large_dims:
            df = sum_by(
                _select_existing_columns(df, [*group_cols, *large_dims, *measures]),
                measures,
            )
            key, table = large_dims.popitem()
            df = salted_join(df, table, (key,), hot_hashes.get((key,), ()))
        return sum_by(df.select(*group_cols, *measures), measures)

    def facts(self, period: Period | None = None) -> DataFrame:
        """Return all facts or, if `period` is given, the facts in that period with their calendar columns."""
        if period is None:
            return self.tables["sales_fact"]
        period = period.within(self.calendar)
        if isinstance(self.tables, Snapshot):
            facts = self.tables.partitions("sales_fact", "year", period.years)
        else:
            facts = self.tables["sales_fact"]
        return facts.filter(period.bounds(col("date_id"))).join(
            broadcast(time_dim(self.spark, period)), "date_id"
        )

    def amount_count(self) -> Column:
        """Return the number of non-null amounts per fact row: 0 or 1, unless the facts are pre-aggregated."""
        return (
            col(AMOUNT_COUNT)
            if AMOUNT_COUNT in self.facts().columns
            else isnotnull(AMOUNT).cast("int")
        )

    def _dimensions(self, columns: Sequence[str]) -> dict[str, DataFrame]:
        return {
            dim.key: self.tables[dim.table].select(
                dim.key, *(name for name in dim.attributes if name in columns)
            )
            for dim in DIMENSIONS
            if any(name in columns for name in dim.schema.names)
        }


def sum_by(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures, grouped by all other columns. Decimal (monetary) measures are summed with `total`."""
    schema = rows.schema
    sum_exprs = [
        (
            total(name)
            if isinstance(schema[name].dataType, DecimalType)
            else F.sum(name)
        ).alias(name)
        for name in measures
    ]
    return rows.groupBy(*(name for name in schema.names if name not in measures)).agg(
        *sum_exprs
    )


def _select_existing_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*(name for name in rows.columns if name in columns))
