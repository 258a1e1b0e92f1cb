"""A representation of pair counts that stays compact when bulk orders overlap.

Products that appear in exactly the same bulk orders form an equivalence class. A pair's count is its
shared regular orders plus the bulk orders shared by its classes, so bulk orders only generate pairs
of classes. For example, three identical orders of the whole catalogue yield one class and no pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_xor,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators import pairs
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.pairs import PAIR_KEY, Orders
from tallyhouse.operators.windows import top_per_group
from tallyhouse.sources.scratch import materialize

# Number of best-selling products used to seed the search for the top pairs.
LEADERS = 64


@dataclass(frozen=True)
class PairClasses:
    """Frequent pairs by equivalence class. A class is identified by its `anchor`, the member with the fewest orders.

    `members` holds each bulk product's `anchor` and `orders`. `regular` holds the total `pair_orders` of
    pairs that co-occur in a regular order. `shared` holds the bulk order count for each pair of anchors,
    including self-pairs, which is the count for all remaining pairs of their members.
    """

    members: DataFrame
    regular: DataFrame
    shared: DataFrame


def build_pair_classes(orders: Orders, min_orders: int) -> PairClasses:
    """Build equivalence classes, identifying each set of orders by a 128-bit hash. Requires `orders.bulk`."""
    hash_parts = [bit_xor(xxhash64(lit(seed), "order_id")) for seed in ("low", "high")]
    signatures = orders.bulk.groupBy("product_id").agg(
        array(*hash_parts).alias("held_by"), count("*").alias("bulk_orders")
    )
    product_stats = materialize(
        signatures.join(pairs.count_orders_per_product(orders), "product_id")
    )
    anchors = product_stats.groupBy("held_by").agg(
        F.min(struct("orders", "product_id"))["product_id"].alias("anchor")
    )
    members = materialize(
        lookup_join(product_stats, held_by=materialize(anchors)).drop("held_by")
    )
    classes = members.filter("product_id = anchor")
    anchor_items = materialize(
        lookup_join(orders.bulk, "left_semi", product_id=classes.select("product_id"))
    )

    self_pairs = classes.select("anchor", "anchor", "bulk_orders").toDF(
        *PAIR_KEY, "pair_orders"
    )
    shared = pairs.add_bulk_orders(self_pairs.limit(0), anchor_items, min_orders).union(
        self_pairs
    )
    regular = _with_shared_orders(
        pairs.count_regular_pairs(orders.regular), members, anchor_items, min_orders
    )
    is_frequent = col("pair_orders") >= min_orders
    return PairClasses(
        members,
        materialize(regular.filter(is_frequent)),
        materialize(shared.filter(is_frequent)),
    )


def find_affinity_edges(
    orders: Orders, min_orders: int, min_confidence: Fraction
) -> DataFrame:
    """Return a sparse edge list with the same connected components as the full product affinity graph.

    Two products are linked if they share at least `min_orders` orders and `min_confidence` of each one's orders.
    If bulk orders alone link members of two classes, they also link the two anchors, and each member to
    the other's anchor. Edges between anchors, and from members to their own anchor, are therefore enough.
    """

    def meets_confidence(*count_cols: str) -> Column:
        max_orders = array_max(array(*count_cols))
        return (
            col("pair_orders") * min_confidence.denominator
            >= max_orders * min_confidence.numerator
        )

    product_counts = materialize(pairs.count_orders_per_product(orders))

    def filter_by_confidence(counts: DataFrame) -> DataFrame:
        return pairs.with_order_counts(counts, product_counts).filter(
            meets_confidence("orders_a", "orders_b")
        )

    if orders.bulk is None:
        return filter_by_confidence(
            materialize(pairs.find_frequent_pairs(orders, min_orders))
        ).select(*PAIR_KEY)
    classes = build_pair_classes(orders, min_orders)
    anchor_edges = materialize(filter_by_confidence(classes.shared))
    endpoints = anchor_edges.select(
        explode(array(*PAIR_KEY)).alias("anchor"), "pair_orders"
    )
    max_counts = materialize(
        endpoints.groupBy("anchor").agg(F.max("pair_orders").alias("pair_orders"))
    )
    member_edges = (
        lookup_join(classes.members, anchor=max_counts)
        .filter(meets_confidence("orders"))
        .select("anchor", "product_id")
    )
    return union_all(
        edges.select(*PAIR_KEY)
        for edges in (
            filter_by_confidence(classes.regular),
            anchor_edges,
            member_edges.toDF(*PAIR_KEY),
        )
    )


def find_top_pairs(items: DataFrame, top: int) -> DataFrame:
    """Return the `top` pairs by descending shared order count, breaking ties by lowest product IDs.

    Pairs of best-selling products give a lower bound. A product with fewer items than that bound can't
    be in a better pair, which usually prunes all other products without counting their pairs.
    """
    sort_order = [desc("pair_orders"), *PAIR_KEY]
    item_counts = pairs.count_items_sold(items)
    ranked = item_counts.orderBy(desc("sold"), "product_id").take(LEADERS + 1)
    seed_items = items.filter(
        col("product_id").isin([row.product_id for row in ranked[:LEADERS]])
    )
    top_pairs = materialize(
        pairs.count_regular_pairs(seed_items).orderBy(*sort_order).limit(top)
    )
    top_counts = [row.pair_orders for row in top_pairs.take(top)]
    lower_bound = min(top_counts) if top_counts and len(top_counts) == top else 0

    if len(ranked) > LEADERS and ranked[LEADERS].sold >= lower_bound:
        candidate_items = lookup_join(
            items,
            "left_semi",
            product_id=materialize(item_counts.filter(col("sold") >= lower_bound)),
        )
        candidate_pairs = _top_pair_candidates(
            pairs.split_orders_by_size(candidate_items), max(lower_bound, 2), top
        )
        if lower_bound < 2:
            # A pair that occurs once can only win a tie if its product IDs are among the lowest in its order.
            lowest_id_items = top_per_group(
                items.distinct(), ["order_id"], ["product_id"], top + 1
            )
            candidate_pairs = candidate_pairs.unionByName(
                pairs.count_regular_pairs(lowest_id_items)
            )
        top_pairs = candidate_pairs.groupBy(*PAIR_KEY).agg(
            F.max("pair_orders").alias("pair_orders")
        )
    return top_pairs.orderBy(*sort_order).limit(top)


def _top_pair_candidates(orders: Orders, min_orders: int, top: int) -> DataFrame:
    """Return candidate top pairs. A pair may appear more than once, in which case its highest count is correct.

    For pairs that occur only in bulk orders, only the lowest product IDs of each class can rank in the top.
    """
    if orders.bulk is None:
        return pairs.find_frequent_pairs(orders, min_orders)
    classes = build_pair_classes(orders, min_orders)
    members = classes.members.select("anchor", "product_id")
    lowest_ids = materialize(
        top_per_group(members, ["anchor"], ["product_id"], top + 1)
    )
    member_pairs = lookup_join(
        classes.shared,
        product_a=lowest_ids.toDF("product_a", "one"),
        product_b=lowest_ids.toDF("product_b", "other"),
    )
    ordered_pairs = member_pairs.filter("one != other").select(
        least("one", "other"), greatest("one", "other"), "pair_orders"
    )
    return classes.regular.union(ordered_pairs)


def _with_shared_orders(
    counts: DataFrame, members: DataFrame, anchor_items: DataFrame, min_orders: int
) -> DataFrame:
    """Add shared bulk orders to the regular pair counts, probing from the class with fewer bulk orders."""
    class_lookup = members.select("product_id", struct("bulk_orders", "anchor"))
    lookups = {
        side: class_lookup.toDF(side, name)
        for side, name in zip(PAIR_KEY, ("one", "other"))
    }
    probe_class = least("one", "other")
    other_class = greatest("one", "other")
    upper_bound = col("pair_orders") + probe_class["bulk_orders"]
    is_candidate = isnotnull("one") & isnotnull("other") & (upper_bound >= min_orders)
    anchors = when(
        is_candidate,
        struct(
            probe_class["anchor"].alias("product_a"),
            other_class["anchor"].alias("product_b"),
        ),
    )
    with_anchors = materialize(
        lookup_join(materialize(counts), "left", **lookups).select(
            *counts.columns, anchors.alias("anchors")
        )
    )
    anchor_pairs = materialize(with_anchors.select("anchors.*").dropna().distinct())
    shared = pairs.sum_pairs(
        pairs.probe_shared_orders(
            anchor_pairs, anchor_items, "product_a", anchor_items, "product_b"
        )
    )
    bulk_counts = materialize(
        shared.select(struct(*PAIR_KEY), "pair_orders").toDF("anchors", "more")
    )
    return lookup_join(with_anchors, "left", anchors=bulk_counts).selectExpr(
        *PAIR_KEY, "pair_orders + nvl(more, 0) AS pair_orders"
    )
