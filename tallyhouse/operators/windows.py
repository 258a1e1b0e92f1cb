"""Rankings and period-over-period comparisons on pre-aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.functions.measures import percent_change
from tallyhouse.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based rank in `rank_col` if given.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles only a few
    rows per task. `order` must break all ties for the result to be deterministic.
    """
    row_number_col = rank_col or "_place"
    ranked = df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
    )
    return ranked.filter(col(row_number_col) <= limit).drop("_place")


def with_growth(
    totals: DataFrame, series_cols: Sequence[str], period_col: str, output_col: str
) -> DataFrame:
    """Add the percent change in `total_sales` from the previous available period of the same series."""
    previous = lag("total_sales").over(
        Window.partitionBy(*series_cols).orderBy(period_col)
    )
    return totals.withColumn(output_col, percent_change(col("total_sales"), previous))


def number_rows(
    df: DataFrame, group_col: str, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, supporting groups too large for a single window task.

    Rows get per-partition IDs after a distributed sort. Only the per-partition counts go through a window.
    """
    sorted_df = df.orderBy(group_col, *order)
    indexed = materialize(
        sorted_df.withColumns(
            {"_run": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    counts = indexed.groupBy(group_col, "_run").agg(
        count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_run")
    )
    offsets = counts.select(
        group_col, "_run", (cumulative_count - col("_last_id")).alias("_shift")
    )
    return indexed.join(offsets, [group_col, "_run"]).select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )
