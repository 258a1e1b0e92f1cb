"""Sketch-based approximations of aggregates that would need a full shuffle to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
)

from tallyhouse.operators.calendar import ALL_DAYS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import AMOUNT, Star
from tallyhouse.sources.records import LINES
from tallyhouse.sources.tables import Source, open_tables

# 2**14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Count error is below 0.1% of all lines, so keys with a 1% share always meet the threshold and keys with 0.5% never do.
HOT_KEY_COUNTERS = 4096
HOT_KEY_SHARE = 0.0075


def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers and orders per store and year, per store (null year) and overall (both null).

    HyperLogLog sketches are built from the facts once, then merged for the subtotals.
    """
    star = Star(spark, source)
    facts = lookup_join(
        star.facts(ALL_DAYS), "left_semi", store_id=star.tables["store_dim"]
    )
    metric_keys = {"buyers": "customer_id", "order_count": "order_id"}
    sketches = [
        hll_sketch_agg(key, HLL_PRECISION).alias(name)
        for name, key in metric_keys.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metric_keys
    ]
    return (
        facts.groupBy("store_id", "year")
        .agg(*sketches)
        .rollup("store_id", "year")
        .agg(*estimates)
    )


def approx_purchase_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper-tail percentiles of the line amount by gender and years in the current city."""
    group_cols = ["stay_in_current_city_years", "gender"]
    amounts = Star(spark, source).rows([*group_cols, AMOUNT]).filter(isnotnull(AMOUNT))
    stats = amounts.groupBy(*group_cols).agg(
        count("*").alias("fact_rows"),
        percentile_approx(AMOUNT, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return stats.select(
        *group_cols,
        "fact_rows",
        *(get("quantiles", i).alias(name) for i, name in enumerate(QUANTILES)),
    )


def approx_hot_feed_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find, in a single pass, the customer and product keys that appear on roughly 1% or more of valid lines."""
    lines = LINES.well_formed(open_tables(spark, source)["transaction_feed"])
    top_k = int(1 / HOT_KEY_SHARE) + 1
    top_keys = lines.selectExpr(
        "count(*) AS lines",
        f"approx_top_k(cast(customer_id AS string), {top_k}, {HOT_KEY_COUNTERS}) AS customer",
        f"approx_top_k(product_id, {top_k}, {HOT_KEY_COUNTERS}) AS product",
    )
    unpivoted = top_keys.unpivot("lines", ["customer", "product"], "key_kind", "keys")
    keys = unpivoted.select(
        "lines", "key_kind", inline("keys").alias("key_value", "line_count")
    )
    return keys.filter(
        isnotnull("key_value") & (col("line_count") >= HOT_KEY_SHARE * col("lines"))
    ).drop("lines")
