"""Ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.calendar import get_calendar_period, time_dim
from tallyhouse.schemas import STAR_TABLES
from tallyhouse.sources.tables import Source, open_tables
from tallyhouse.sources.warehouse import Snapshot


def sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Register the star schema tables and any other warehouse tables as temp views, then run a Spark SQL statement."""
    tables = open_tables(spark, source)
    warehouse_tables = tables.commit.folders if isinstance(tables, Snapshot) else ()
    for table in {*STAR_TABLES, *warehouse_tables}:
        (
            time_dim(spark, get_calendar_period(tables))
            if table == "time_dim"
            else tables[table]
        ).createOrReplaceTempView(table)
    return spark.sql(statement)
