"""Scalability tests for shuffle skew, broadcast size checks and scan pruning."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    desc,
    row_number,
    spark_partition_id,
    timestamp_seconds,
)

from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.joins import (
    MAX_PUSHDOWN_KEYS,
    find_hot_keys,
    lookup_join,
    build_pushdown_filter,
)
from tallyhouse.operators.windows import number_rows
from tallyhouse.plans import reports
from tallyhouse.plans.suite import REPORTS
from tallyhouse.sources import warehouse as warehouses
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import fits_broadcast
from tallyhouse.sql_definitions import get_sql_definition
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import values


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def table(spark):
    """Return a lookup table of even keys, typed as int rather than the bigint used by `skewed`."""
    return spark.range(0, 60_000, 2).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, table, no_broadcast, how):
    assert values(lookup_join(skewed, how, key=table)) == values(
        skewed.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_batch_prefilters_large_table_with_broadcast_semi_join(
    skewed, table, configure, plan, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    batch_df = materialize(skewed.filter("id < 100"))
    joined_df = lookup_join(batch_df, how, key=table)
    assert "BroadcastHashJoin LeftSemi" in plan(joined_df)
    assert values(joined_df) == values(batch_df.join(table, "key", how))


def test_salted_join_balances_hot_and_null_keys_across_partitions(
    skewed, table, no_broadcast, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    partition_sizes = values(
        lookup_join(skewed, "left", key=table).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, table, no_broadcast, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(60_000, numPartitions=40).selectExpr(
        "id div 60000 AS key"
    )
    partition_sizes = values(
        lookup_join(duplicates_df, key=table).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_hot_key_count_scales_with_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2000"})
    df = spark.range(3_000_000).selectExpr("if(id % 2 = 0, id % 1000, -id) AS key")
    assert len(find_hot_keys(df, [("key",)])["key",]) == 500


def test_as_of_join_is_exact_for_long_and_bursty_histories(spark, no_broadcast):
    start_times = [None, *range(100, 130), 130, 130, 5000, 90_000]
    history = [(0, start, rank) for rank, start in enumerate(start_times)] + [
        (1, 120, 0),
        (2, None, 0),
    ]
    lookups = [
        (key, ts)
        for key in (0, 1, 2, 3)
        for ts in (None, -5, 99, 100, 115, 130, 4999, 40_000, 90_000, 10**9)
    ]
    history_df = spark.createDataFrame(history, "key int, since long, rank int")
    versions_df = history_df.select(
        "key", timestamp_seconds("since").alias("valid_from"), "rank"
    )
    joined_df = as_of_join(
        spark.createDataFrame(lookups, "key int, at long"),
        versions_df,
        "key",
        timestamp_seconds("at"),
    )

    def get_expected_rank(key, ts):
        eligible_ranks = [
            rank
            for k, start, rank in history
            if k == key and (None in (start, ts) or start <= ts)
        ]
        return max(eligible_ranks, default=None)

    assert values(joined_df, "key", "at", "version.rank") == [
        (key, ts, get_expected_rank(key, ts)) for key, ts in lookups
    ]


@pytest.mark.parametrize(
    "threshold, fits", [("10MB", True), ("8000", True), ("7k", False), ("-1", False)]
)
def test_fits_broadcast_respects_session_threshold(spark, configure, threshold, fits):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert fits_broadcast(spark.range(1000)) == fits


def test_rows_are_numbered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(1000).selectExpr(
        "id", "least(id % 10, 2) AS team", "id * 37 % 11 AS score"
    )
    order_by = [desc("score"), "id"]
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert values(number_rows(df, "team", order_by, "place")) == values(expected_df)


def test_yearly_report_prunes_columns_and_pushes_down_date_filter(
    spark, odd_folder, plan
):
    plan_text = plan(reports.top_products_by_month_day_type(spark, odd_folder))
    assert (
        "ReadSchema: struct<date_id:int,product_id:string,total_sales_amount:decimal(10,2)>"
        in plan_text
    )
    assert (
        "GreaterThanOrEqual(date_id,20200101), LessThanOrEqual(date_id,20201231)"
        in plan_text
    )
    assert "WindowGroupLimit" in plan_text


def test_large_dimensions_are_joined_after_aggregating(
    spark, odd_folder, plan, no_broadcast
):
    report = reports.category_sales_by_occupation
    plan_text = plan(report(spark, odd_folder))
    operators = re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)
    assert "BroadcastExchange" not in operators
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert_same_rows(
        report(spark, odd_folder),
        run_duckdb_query(get_sql_definition(report), odd_folder),
    )


@pytest.mark.parametrize("report", dict.fromkeys(REPORTS))
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_folder, plan, report):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan(report(spark, odd_folder))
    )


@pytest.mark.parametrize("folds", [False, True])
def test_selective_pushdown_filter_skips_parquet_pages(
    spark, target, monkeypatch, folds
):
    monkeypatch.setattr(warehouses, "FOLD_AFTER", 2 if folds else 3)
    history_df = spark.range(1_000_000).selectExpr(
        "id * 7919 % 1000000 AS order_id", "'A' AS product_id", "0 AS shelf"
    )
    with warehouses.Warehouse(spark, target).transaction("history") as tx:
        for half in range(2):
            tx.append_partitions(
                "order_products",
                history_df.filter(f"order_id div 500000 = {half}"),
                "shelf",
            )
        tx.fold("order_products")
    assert len(tx.folders("order_products")) == (1 if folds else 2)

    boundary_keys_df = spark.range(-15, 15).selectExpr("pmod(id, 1000000) AS order_id")
    matched_df = tx["order_products"].filter(
        build_pushdown_filter(boundary_keys_df, "order_id")
    )
    assert sorted(row.order_id for row in matched_df.collect()) == values(
        boundary_keys_df
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 200_000


def test_pushdown_filter_keeps_no_rows_without_keys_and_all_rows_above_key_limit(spark):
    df = spark.range(1000)
    key_counts = (0, MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS + 1)
    assert [
        df.filter(build_pushdown_filter(spark.range(count), "id")).count()
        for count in key_counts
    ] == [0, MAX_PUSHDOWN_KEYS, 1000]
