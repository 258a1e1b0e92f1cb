"""Level-wise frequent itemset mining, extending each itemset by one product at a time.

Spark's FP-growth has no maximum itemset size, so a few identical bulk orders would make it enumerate
all their subsets. Instead, the orders containing a frequent itemset are joined to its candidate extensions.
No order is expanded into its subsets, and itemsets start from their rarest product, which has the fewest orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    element_at,
    explode,
    expr,
    lit,
    sort_array,
)

from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.pairs import (
    ITEM_KEY,
    Orders,
    build_baskets,
    find_frequent_pairs,
    count_items_sold,
)
from tallyhouse.sources.scratch import materialize


def find_frequent_itemsets(orders: Orders, min_orders: int, max_size: int) -> DataFrame:
    """Return sorted `products` and `order_count` for itemsets of size 2 to `max_size` in at least `min_orders` orders."""
    frequent_products = materialize(
        count_items_sold(orders.items).filter(col("sold") >= min_orders)
    )
    orders = orders.only(frequent_products)
    pairs = materialize(
        _order_pairs_by_frequency(
            find_frequent_pairs(orders, min_orders), frequent_products
        )
    )
    successors = pairs.selectExpr("products[0] AS last", "products[1] AS product_id")

    items = materialize(_weighted_items(orders))
    singletons = items.select("order_id", array("product_id").alias("products"))
    occurrences = _extend_itemsets(
        singletons,
        successors.select(array("last").alias("products"), "product_id"),
        items,
    )
    levels = [pairs]
    for size in range(3, max_size + 1):
        occurrences = _extend_itemsets(
            occurrences,
            materialize(_find_candidate_extensions(levels[-1], successors)),
            items,
        )
        counts = occurrences.groupBy("products").agg(
            F.sum("copies").alias("order_count")
        )
        levels.append(counts.filter(col("order_count") >= min_orders))
    return union_all(levels).withColumn("products", sort_array("products"))


def _weighted_items(orders: Orders) -> DataFrame:
    """Return items of orders that may contain 3+ products, deduplicating regular baskets with `copies` as the weight."""
    by_basket = (
        build_baskets(orders.regular).filter(F.size("basket") > 2).groupBy("basket")
    )
    distinct_baskets = by_basket.agg(
        F.min("order_id").alias("order_id"), count("*").alias("copies")
    )
    items = distinct_baskets.select(
        "order_id", explode("basket").alias("product_id"), "copies"
    )
    return (
        items
        if orders.bulk is None
        else items.unionByName(orders.bulk.withColumn("copies", lit(1)))
    )


def _order_pairs_by_frequency(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            item_counts.toDF(f"product_{side}", f"sold_{side}"), f"product_{side}"
        )
    return pairs.selectExpr(
        "if(sold_a <= sold_b, array(product_a, product_b), array(product_b, product_a)) AS products",
        "pair_orders AS order_count",
    )


def _find_candidate_extensions(itemsets: DataFrame, successors: DataFrame) -> DataFrame:
    """Return the successors of each itemset's last product that also form a frequent itemset when substituted for it."""
    candidates = itemsets.select(
        "products", element_at("products", -1).alias("last")
    ).join(successors, "last")
    sibling_itemset = expr(
        "array_append(slice(products, 1, size(products) - 1), product_id)"
    )
    pruned = candidates.withColumn("swapped", sibling_itemset).join(
        itemsets.selectExpr("products AS swapped"), "swapped"
    )
    return pruned.select("products", "product_id")


def _extend_itemsets(
    occurrences: DataFrame, extensions: DataFrame, items: DataFrame
) -> DataFrame:
    """Extend each itemset occurrence by each candidate product that appears in the same order."""
    extended = lookup_join(
        occurrences.select("order_id", "products"), products=extensions
    ).join(items, ITEM_KEY)
    products = array_append("products", col("product_id"))
    return materialize(
        extended.select("order_id", products.alias("products"), "copies")
    )
