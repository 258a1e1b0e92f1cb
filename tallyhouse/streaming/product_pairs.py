"""Incremental product affinity counts that stay correct when an order's lines span multiple micro-batches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, pmod, shiftright

from tallyhouse.operators.joins import lookup_join, build_pushdown_filter
from tallyhouse.operators.merges import compute_changelog, replay_changelog, net_changes
from tallyhouse.operators.pairs import (
    ITEM_KEY,
    PAIR_KEY,
    add_bulk_orders,
    count_regular_pairs,
    split_orders_by_size,
    sum_pairs,
)
from tallyhouse.plans.affinity import MIN_PAIR_ORDERS
from tallyhouse.sources.records import LINES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.fact_stream import FEED_TABLE
from tallyhouse.streaming.runner import with_partition_tuning, run_stream

# Order ID ranges are assigned round-robin to the partitions of the history table.
ORDER_RANGE_BITS = 20
HISTORY_PARTITIONS = 64


def stream_product_pairs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    min_orders: int = MIN_PAIR_ORDERS,
) -> DataFrame:
    """Stream raw order lines to maintain the product pairs that co-occur in at least `min_orders` orders.

    `order_products` stores the products in each order. Each batch appends deltas to `pair_tallies`:
    the new pair counts of the affected orders minus their previous counts. Only totals that change
    are written to the `product_pair_changes` changelog.
    """
    warehouse = Warehouse(spark, target)
    lines = TableFolder(spark, source).stream(FEED_TABLE)
    update_counts = with_partition_tuning(
        partial(_update_pair_counts, min_orders), "pair_tallies", "bulk_order_products"
    )
    run_stream(lines, warehouse, "product_pairs", update_counts, every=every)
    return replay_changelog(warehouse["product_pair_changes"])


def _update_pair_counts(min_orders: int, tx: Transaction, lines: DataFrame) -> None:
    incoming_items = (
        LINES.well_formed(lines).filter(col("product_id") != "").select(*ITEM_KEY)
    )
    # Input splits may be large, so repartition before any task aggregates their rows.
    items = materialize(incoming_items.repartition(*ITEM_KEY).distinct())
    stored_items = tx["order_products"]
    if tx.folders("order_products"):
        stored_items = materialize(_read_stored_items(tx, items))
        items = items.join(stored_items, ITEM_KEY, "left_anti")
    tx.append_partitions(
        "order_products", items.withColumn("shelf", _order_partition_id()), "shelf"
    )
    affected_products = _record_order_changes(
        tx, stored_items, stored_items.unionByName(tx.added("order_products"))
    )
    if not affected_products.isEmpty():
        _publish_pair_changes(tx, affected_products, min_orders)
    tx.fold("pair_tallies", sum_pairs)
    tx.fold("product_pair_changes", net_changes)


def _order_partition_id() -> Column:
    return pmod(shiftright("order_id", ORDER_RANGE_BITS), HISTORY_PARTITIONS)


def _read_stored_items(tx: Transaction, items: DataFrame) -> DataFrame:
    """Read the stored items for a batch's orders. Order IDs tend to increase, so most partitions are pruned."""
    candidates = tx.partitions(
        "order_products",
        "shelf",
        items.agg(collect_set(_order_partition_id())).first()[0],
    )
    return lookup_join(
        candidates.filter(build_pushdown_filter(items, "order_id")),
        "left_semi",
        order_id=items.select("order_id").distinct(),
    )


def _record_order_changes(
    tx: Transaction, old_items: DataFrame, new_items: DataFrame
) -> DataFrame:
    """Append the deltas for changed orders and return the products whose pair counts may be affected.

    When an order exceeds the regular size limit, its pairs are retracted and it is stored as bulk items.
    """
    old = split_orders_by_size(old_items)
    new = split_orders_by_size(new_items)
    retractions = count_regular_pairs(old.regular).withColumn(
        "pair_orders", -col("pair_orders")
    )
    tx.append(
        pair_tallies=sum_pairs(count_regular_pairs(new.regular), retractions).filter(
            "pair_orders != 0"
        )
    )
    products = tx.added("pair_tallies").select(
        explode(array(*PAIR_KEY)).alias("product_id")
    )
    if new.bulk is not None:
        tx.append(
            bulk_order_products=(
                new.bulk
                if old.bulk is None
                else new.bulk.join(old.bulk, ITEM_KEY, "left_anti")
            )
        )
        products = products.union(new.bulk.select("product_id"))
    return materialize(products.distinct())


def _publish_pair_changes(
    tx: Transaction, products: DataFrame, min_orders: int
) -> None:
    """Recompute the pair counts among `products` and append any differences to the changelog."""
    product_lookups = {key: products.toDF(key) for key in PAIR_KEY}
    pushdown_filter = build_pushdown_filter(product_lookups["product_a"], "product_a")
    pair_deltas, changelog = (
        lookup_join(tx[table].filter(pushdown_filter), "left_semi", **product_lookups)
        for table in ("pair_tallies", "product_pair_changes")
    )
    bulk_items = None
    if tx.folders("bulk_order_products"):
        bulk_items = lookup_join(
            tx["bulk_order_products"], "left_semi", product_id=products
        )
    counts = add_bulk_orders(sum_pairs(pair_deltas), bulk_items, min_orders)
    tx.append(
        product_pair_changes=compute_changelog(replay_changelog(changelog), counts)
    )
