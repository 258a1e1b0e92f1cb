"""Market basket analysis. Each order is treated as a set of distinct products, regardless of its size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, size

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.pair_classes import find_affinity_edges
from tallyhouse.operators.pairs import (
    find_frequent_pairs,
    order_items,
    count_orders_per_product,
    split_orders_by_size,
    with_order_counts,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables

MIN_PAIR_ORDERS = 3


def product_pair_rules(
    spark: SparkSession, source: Source, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Return association rules, in both directions, for product pairs that co-occur in at least `min_orders` orders.

    `support` is the pair's share of all orders, `confidence` is its share of the first product's orders,
    and `lift` is the confidence divided by the other product's share of all orders.
    """
    orders = split_orders_by_size(order_items(open_tables(spark, source)["sales_fact"]))
    pairs = materialize(find_frequent_pairs(orders, min_orders))
    rules = with_order_counts(
        pairs, materialize(count_orders_per_product(orders))
    ).selectExpr(
        "stack(2, product_a, product_b, orders_a, orders_b, product_b, product_a, orders_b, orders_a)"
        " AS (product_id, other_product_id, orders, other_orders)",
        "pair_orders",
    )
    confidence = col("pair_orders") / col("orders")
    return rules.select(
        "product_id",
        "other_product_id",
        "pair_orders",
        (col("pair_orders") / orders.count).alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("other_orders") / orders.count)).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_orders: int = 5,
    min_share: Fraction = Fraction(2, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` products in at least `min_orders` orders and `min_share` of all orders."""
    orders = split_orders_by_size(order_items(open_tables(spark, source)["sales_fact"]))
    itemsets = find_frequent_itemsets(
        orders, max(min_orders, math.ceil(orders.count * min_share)), max_size
    )
    product_cols = [
        get("products", i).alias(f"product_{i + 1}") for i in range(max_size)
    ]
    return itemsets.select(
        *product_cols, size("products").alias("set_size"), "order_count"
    )


def product_affinity_groups(
    spark: SparkSession,
    source: Source,
    min_orders: int = MIN_PAIR_ORDERS,
    min_share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Group products into connected components of the affinity graph, each identified by its lowest product ID.

    Two products have an edge if they co-occur in at least `min_orders` orders and `min_share` of each
    product's orders. A product without edges forms a singleton group.
    """
    facts = open_tables(spark, source)["sales_fact"]
    edges = find_affinity_edges(
        split_orders_by_size(order_items(facts)), min_orders, min_share
    )
    members = connected_components(edges.toDF("a", "b")).toDF("product_id", "component")
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("lowest"), count("*").alias("size")
    )
    products = (
        facts.select("product_id")
        .distinct()
        .join(lookup_join(members, component=groups), "product_id", "left")
    )
    return products.selectExpr(
        "product_id",
        "coalesce(lowest, product_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
