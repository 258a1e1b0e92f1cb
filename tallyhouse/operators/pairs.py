"""Exact co-occurrence counts for product pairs, for orders of any size.

A regular order has at most `BASKET_LIMIT` items, so the cost of enumerating its pairs is bounded. A bulk
order may contain the whole catalogue, which makes enumeration infeasible. Bulk orders use prefix filtering,
as in set-similarity joins: a pair that shares n orders still shares one after each product's n - 1 largest
orders are deferred. The largest orders are therefore only probed for candidate pairs found elsewhere.

All functions take items: rows of `order_id` and `product_id`. Duplicate items don't affect pair counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join, lookup_join_on, union_all
from tallyhouse.operators.windows import top_per_group
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import get_target_parallelism

BASKET_LIMIT = 256
# Maximum deferred orders per product, as each costs one probe per pair. Any further orders are enumerated.
MAX_SET_ASIDE = 32

ITEM_KEY = ["order_id", "product_id"]
PAIR_KEY = ["product_a", "product_b"]


@dataclass(frozen=True)
class Orders:
    """The items of `count` orders, also split by order size. `bulk` is deduplicated, or None if there are no bulk orders."""

    count: int
    items: DataFrame
    regular: DataFrame
    bulk: DataFrame | None

    def only(self, products: DataFrame) -> Orders:
        """Return the same orders with their items filtered to `products`."""
        dfs = (self.items, self.regular, self.bulk)
        filtered = (
            None if df is None else lookup_join(df, "left_semi", product_id=products)
            for df in dfs
        )
        return Orders(self.count, *filtered)


def order_items(facts: DataFrame) -> DataFrame:
    """Return the items of all facts with a non-null `order_id`."""
    return facts.filter(isnotnull("order_id")).select(*ITEM_KEY)


def split_orders_by_size(items: DataFrame) -> Orders:
    """Split orders into regular and bulk by item count, without collecting any order into a single row."""
    sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    order_count, max_size = sizes.agg(F.count("*"), F.max("size")).first()
    if not order_count or max_size <= BASKET_LIMIT:
        return Orders(order_count, items, items, None)
    bulk_orders = materialize(
        sizes.filter(col("size") > BASKET_LIMIT).select("order_id")
    )
    bulk_items = materialize(
        lookup_join(items, "left_semi", order_id=bulk_orders).distinct()
    )
    return Orders(
        order_count,
        items,
        lookup_join(items, "left_anti", order_id=bulk_orders),
        bulk_items,
    )


def count_items_sold(items: DataFrame) -> DataFrame:
    """Count the items `sold` per product, a cheap upper bound on the orders it shares with any other product."""
    return items.groupBy("product_id").agg(F.count("*").alias("sold"))


def build_baskets(items: DataFrame) -> DataFrame:
    """Collect each order's distinct products into a sorted `basket`. The caller must bound the order size."""
    return items.groupBy("order_id").agg(
        sort_array(collect_set("product_id")).alias("basket")
    )


def count_regular_pairs(items: DataFrame) -> DataFrame:
    """Count `pair_orders` for every pair in orders of bounded size, with the lower product ID first."""
    exploded = build_baskets(items).select(
        "basket", posexplode("basket").alias("place", "product_a")
    )
    basket_tail = F.slice("basket", col("place") + 2, size("basket"))
    pairs = exploded.select("product_a", explode(basket_tail).alias("product_b"))
    return pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("pair_orders"))


def find_frequent_pairs(orders: Orders, min_orders: int) -> DataFrame:
    """Return `pair_orders` for every pair that co-occurs in at least `min_orders` orders."""
    return add_bulk_orders(count_regular_pairs(orders.regular), orders.bulk, min_orders)


def count_orders_per_product(orders: Orders) -> DataFrame:
    """Count the distinct `orders` that contain each product."""
    return orders.items.groupBy("product_id").agg(
        count_distinct("order_id").alias("orders")
    )


def with_order_counts(counts: DataFrame, product_counts: DataFrame) -> DataFrame:
    """Add `orders_a` and `orders_b`, the individual order counts of each pair's products."""
    lookups = {
        side: product_counts.toDF(side, side.replace("product", "orders"))
        for side in PAIR_KEY
    }
    return lookup_join(counts, **lookups)


def add_bulk_orders(
    counts: DataFrame, bulk_items: DataFrame | None, min_orders: int
) -> DataFrame:
    """Add bulk order co-occurrences to the regular pair counts, and keep the pairs that reach `min_orders`."""
    if bulk_items is not None:
        max_deferred = min(min_orders - 1, MAX_SET_ASIDE)
        largest_first = [desc("size"), asc("order_id")]
        deferred_items = materialize(
            top_per_group(
                _with_order_size(bulk_items),
                ["product_id"],
                largest_first,
                max_deferred,
            ).select(*ITEM_KEY)
        )
        prefix_items = materialize(
            bulk_items.join(deferred_items, ITEM_KEY, "left_anti")
        )
        partial_counts = sum_pairs(counts, _tiled_pairs(prefix_items))
        candidates = materialize(
            partial_counts.filter(col("pair_orders") + max_deferred >= min_orders)
        )
        counts = sum_pairs(
            candidates,
            probe_shared_orders(
                candidates, deferred_items, "product_a", bulk_items, "product_b"
            ),
            probe_shared_orders(
                candidates, deferred_items, "product_b", prefix_items, "product_a"
            ),
        )
    return counts.filter(col("pair_orders") >= min_orders)


def sum_pairs(*counts: DataFrame) -> DataFrame:
    """Sum partial pair counts."""
    return (
        union_all(counts)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("pair_orders").alias("pair_orders"))
    )


def probe_shared_orders(
    candidates: DataFrame, own: DataFrame, side: str, others: DataFrame, other_side: str
) -> DataFrame:
    """Emit a count of 1 per candidate pair and order with its `side` product in `own` and its `other_side` in `others`."""
    probes = lookup_join(
        candidates, **{side: own.withColumnRenamed("product_id", side)}
    )
    matched = lookup_join_on(
        probes,
        others.withColumnRenamed("product_id", other_side),
        "order_id",
        other_side,
        how="left_semi",
    )
    return matched.select(*PAIR_KEY, lit(1).alias("pair_orders"))


def _with_order_size(items: DataFrame) -> DataFrame:
    return lookup_join(
        items, order_id=items.groupBy("order_id").agg(F.count("*").alias("size"))
    )


def _tiled_pairs(items: DataFrame) -> DataFrame:
    """Enumerate pairs of non-deferred bulk items with a tiled self-join, so that no task processes a whole order."""
    with_tile_counts = _with_order_size(items).withColumn(
        "tiles", ceil(col("size") / BASKET_LIMIT)
    )
    tiles = with_tile_counts.groupBy(
        "order_id", "tiles", pmod(xxhash64("product_id"), "tiles").alias("tile")
    ).agg(collect_list("product_id").alias("products"))
    replicated_tiles = tiles.select(
        "order_id",
        col("tile").alias("partner_tile"),
        col("products").alias("partners"),
        explode(sequence("tile", col("tiles") - 1)).alias("tile"),
    )
    return (
        replicated_tiles.join(tiles, ["order_id", "tile"])
        .repartition(
            get_target_parallelism(items.sparkSession),
            "order_id",
            "tile",
            "partner_tile",
        )
        .withColumn("product", explode("products"))
        .withColumn("partner", explode("partners"))
        .filter((col("partner_tile") < col("tile")) | (col("partner") < col("product")))
        .select(
            least("product", "partner").alias("product_a"),
            greatest("product", "partner").alias("product_b"),
            lit(1).alias("pair_orders"),
        )
    )
