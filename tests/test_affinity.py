"""Tests for product pairs, frequent itemsets and affinity groups against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_list, input_file_name, sort_array

from tallyhouse.operators import pair_classes, pairs
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.plans.affinity import product_affinity_groups
from tallyhouse.plans.reports import top_product_pairs
from tallyhouse.sources import warehouse
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming import product_pairs
from tests.rows import write_input_files, line, values


@pytest.fixture
def tiny_baskets(monkeypatch):
    """Lower the limits so that many orders count as bulk orders and few products as top sellers."""
    monkeypatch.setattr(pairs, "BASKET_LIMIT", 4)
    monkeypatch.setattr(pair_classes, "LEADERS", 3)
    monkeypatch.setattr(pairs, "MAX_SET_ASIDE", 3)


def random_orders(seed, count=40, products=14):
    rng = random.Random(seed)
    return [
        [f"p{rng.randrange(products)}" for _ in range(rng.choice([1, 2, 3, 4, 6, 12]))]
        for _ in range(count)
    ]


def items(spark, orders):
    rows = [
        (order_id, product)
        for order_id, products in enumerate(orders)
        for product in products
    ]
    return materialize(
        spark.createDataFrame(rows, "order_id bigint, product_id string")
    )


def count_sets(orders, size):
    return Counter(
        itemset
        for products in orders
        for itemset in combinations(sorted(set(products)), size)
    )


def expected_pairs(orders, min_orders):
    return sorted(
        (*pair, count)
        for pair, count in count_sets(orders, 2).items()
        if count >= min_orders
    )


@pytest.mark.parametrize("min_orders", [1, 2, 3, 6])
def test_frequent_pairs_are_exact_with_bulk_orders(spark, tiny_baskets, min_orders):
    orders = random_orders(min_orders)
    pairs_df = pairs.find_frequent_pairs(
        pairs.split_orders_by_size(items(spark, orders)), min_orders
    )
    assert values(pairs_df) == expected_pairs(orders, min_orders) != []


def test_frequent_pairs_avoid_pair_explosion_on_full_catalogue_orders(spark):
    bulk_items_df = spark.range(400_000).selectExpr(
        "-1 - id % 2 AS order_id", "concat('p', id div 2) AS product_id"
    )
    all_items_df = bulk_items_df.unionByName(items(spark, [["p1", "p2", "new"]]))
    assert values(
        pairs.find_frequent_pairs(pairs.split_orders_by_size(all_items_df), 3)
    ) == [("p1", "p2", 3)]


@pytest.mark.parametrize(
    "orders",
    [
        pytest.param(random_orders(7), id="mixed"),
        pytest.param([["a", "b", "c"]] * 5 + [["d", "e"]], id="leaders suffice"),
        pytest.param(
            [["x"], ["y"], ["z"]] * 5 + [["b", "a"]] * 2 + [list("hgfedcba")],
            id="best sellers sell alone",
        ),
        pytest.param([["a"], ["b", "b"]], id="no pairs"),
    ],
)
def test_top_pairs_match_brute_force(spark, tiny_baskets, orders):
    expected = sorted(expected_pairs(orders, 1), key=lambda pair: -pair[2])[:3]
    assert pair_classes.find_top_pairs(items(spark, orders), 3).collect() == expected


def test_reports_avoid_pair_explosion_on_identical_full_catalogue_orders(spark):
    bulk_items_df = spark.range(300_000).selectExpr(
        "-1 - id % 3 AS order_id", "printf('p%05d', id div 3) AS product_id"
    )
    small_orders = [["p77777", "p88888"], *[["p00001"]] * 28, ["new"]]
    tables = {
        "sales_fact": materialize(bulk_items_df.unionByName(items(spark, small_orders)))
    }
    tied_pairs = [("p00000", f"p0000{i}", 3) for i in range(1, 5)]
    assert top_product_pairs(spark, tables).collect() == [
        ("p77777", "p88888", 4),
        *tied_pairs,
    ]
    groups_df = (
        product_affinity_groups(spark, tables).groupBy("group_id", "group_size").count()
    )
    assert values(groups_df) == [
        ("new", 1, 1),
        ("p00000", 99_999, 99_999),
        ("p00001", 1, 1),
    ]


def test_affinity_groups_match_brute_force(spark, tiny_baskets):
    rng = random.Random(4)
    bundles = [[f"{prefix}{i}" for i in range(5)] for prefix in "abcdefgh"]
    orders = [sum(rng.sample(bundles, rng.randint(1, 2)), []) for _ in range(18)]
    orders += [rng.sample(sum(bundles, []), rng.randint(1, 3)) for _ in range(50)]
    item_support = count_sets(orders, 1)
    groups = {product: {product} for order in orders for product in order}
    for left, right, count in expected_pairs(orders, 2):
        if 5 * count >= 2 * max(item_support[left,], item_support[right,]):
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    assert {1, 5} < set(map(len, groups.values()))
    groups_df = product_affinity_groups(
        spark, {"sales_fact": items(spark, orders)}, 2, Fraction(2, 5)
    )
    assert values(groups_df) == sorted(
        (product, min(members), len(members)) for product, members in groups.items()
    )


def test_frequent_itemsets_match_brute_force(spark, tiny_baskets):
    orders = random_orders(3, count=60, products=9) + [["p1", "x", "y", "z"]] * 5
    itemset_counts = [
        entry for size in (2, 3, 4) for entry in count_sets(orders, size).items()
    ]
    expected = sorted(
        (list(products), count) for products, count in itemset_counts if count >= 5
    )
    assert any(len(products) == 4 for products, _ in expected)
    assert (
        values(
            find_frequent_itemsets(
                pairs.split_orders_by_size(items(spark, orders)), 5, 4
            )
        )
        == expected
    )


def test_connected_components_handle_long_chains(spark):
    chain = list(range(200))
    star = list(range(1000, 1050))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        (-1, -2),
        (-2, -1),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    groups_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(groups_df, "nodes") == [[-2, -1], chain, star]


def test_streaming_pairs_match_brute_force_after_each_batch(
    spark, source, target, tiny_baskets, monkeypatch
):
    monkeypatch.setattr(warehouse, "FOLD_AFTER", 2)
    orders = random_orders(5)
    order_items = [
        (order_id, product)
        for order_id, products in enumerate(orders)
        for product in products
    ]
    random.Random(0).shuffle(order_items)
    ingested_orders = [[] for _ in orders]
    for batch in range(3):
        lines = list(enumerate(order_items))[batch::3]
        feed = [
            line(line_no, "1", product, order_id=str(order_id))
            for line_no, (order_id, product) in lines
        ]
        write_input_files(source, transaction_feed=feed)
        for _, (order_id, product) in lines:
            ingested_orders[order_id].append(product)
        assert values(
            product_pairs.stream_product_pairs(spark, source, target)
        ) == expected_pairs(ingested_orders, 3)


def test_single_line_batch_writes_only_changed_pair(spark, source, target):
    def run_batch_and_get_changes(*lines):
        write_input_files(
            source,
            transaction_feed=[
                line(0, "1", product, order_id=str(order_id))
                for order_id, product in lines
            ],
        )
        product_pairs.stream_product_pairs(spark, source, target)
        return values(
            warehouse.Warehouse(spark, target).snapshot().added("product_pair_changes")
        )

    assert (
        len(
            run_batch_and_get_changes(
                (9, "A"),
                *((order_id, product) for order_id in range(3) for product in "ABCDE"),
            )
        )
        == 10
    )
    assert run_batch_and_get_changes((2**40, "A")) == []
    assert run_batch_and_get_changes((9, "B")) == [("A", "B", 3, -1), ("A", "B", 4, 1)]


def test_large_batch_uses_more_partitions_than_session_default(
    spark, source, target, small_tasks
):
    order_items = [
        (order_id, f"{order_id // 3}/{i}") for order_id in range(6000) for i in range(3)
    ]
    write_input_files(
        source,
        transaction_feed=[
            line(0, "1", product, order_id=str(order_id))
            for order_id, product in order_items
        ],
    )
    original_conf = spark.conf.getAll
    assert (
        product_pairs.stream_product_pairs(spark, source, target)
        .filter("pair_orders = 3")
        .count()
        == 6000
    )
    file_names_df = warehouse.Warehouse(spark, target)["pair_tallies"].select(
        input_file_name().alias("task")
    )
    assert max(values(file_names_df.groupBy("task").count(), "count")) < 6000 / 6
    assert spark.conf.getAll == original_conf
