"""Tests for data quality checks, marts and history jobs on small datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans import (
    affinity,
    customer_history,
    dimension_loads,
    exports,
    fact_loads,
    input_checks,
    marts,
    reports,
    warehouse_checks,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.bounded_wait import stream_bounded_customer_wait
from tests.rows import at, customer, write_input_files, fact, line, product, values


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    dim_attributes = {"stay_in_current_city_years": 4, "marital_status": 0}
    write_input_files(
        folder,
        customer_master=[
            customer(1, "01", gender="M"),
            customer(2),
            customer(3, " ", city_category="Ä" * 6),
        ],
        customer_arrivals=[
            customer(1, "1", arrived_at=at(days=-400)),
            *[customer(2, "1", gender="M")] * 2,
            customer(3, "1", gender="X"),
            customer(4, "1", arrived_at=at(days=1)),
            customer(5, "x"),
        ],
        product_master=[
            product(1),
            product(2, store_id="01", store_name="South"),
            product(3, "B", price="1,5"),
        ],
        transaction_feed=[
            line(1, "8"),
            line(2, "8"),
            line(3, " 8", order_id="2"),
            line(10, order_date=None, quantity=""),
        ],
        customer_dim=[
            customer(0) | dim_attributes | {"customer_id": key} for key in (1, 2, 3)
        ],
        product_dim=[{"product_id": "A", "product_category": None}],
        store_dim=[{"store_id": 1, "store_name": "South"}],
        supplier_dim=[{"supplier_id": 1, "supplier_name": "Maker"}],
        sales_fact=[
            *(
                fact(key, "1.00", date_id=20191231, customer_id=key)
                for key in (1, 2, 3)
            ),
            fact(4, "10.00", quantity=2),
            fact(5, "100.00", date_id=20200601, customer_id=2),
            fact(6, None, date_id=20200601, customer_id=3),
            fact(7, "7.00", date_id=20200230, customer_id=9),
        ],
    )
    return folder


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogue"))
    write_input_files(
        folder,
        product_master=[
            product(1),
            product(2, "a", store_id="02", supplier_id="2"),
            product(
                3,
                price="0.125",
                product_category=None,
                store_id=" 1",
                store_name="",
                supplier_name="Renamed",
            ),
            product(
                4,
                price="x",
                product_category="Lost",
                store_name="Lost",
                supplier_name="Lost",
            ),
        ],
        customer_master=[customer(1)],
        transaction_feed=[
            line(1),
            line(2),
            line(3, order_date="2020-3-7", quantity="3"),
            line(4, order_date="2019-03-02"),
            line(5, "8"),
        ],
        product_dim=[{"product_id": "A", "product_category": "Old"}],
        store_dim=[{"store_id": 1, "store_name": "South"}],
        supplier_dim=[{"supplier_id": 9, "supplier_name": "Gone"}],
    )
    return folder


@pytest.fixture(scope="module")
def ten_orders(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("orders"))
    orders = [*enumerate(["ABC"] * 5 + ["ABA", "AD", "AD", "B", "B"]), (None, "AD")]
    items = [(order_id, key) for order_id, basket in orders for key in basket]
    write_input_files(
        folder,
        sales_fact=[
            fact(i, "1", key, order_id=order_id)
            for i, (order_id, key) in enumerate(items)
        ],
    )
    return folder


def test_parse_error_report_lists_unparseable_fields(spark, shop):
    assert values(input_checks.parse_error_report(spark, shop)) == [
        ("customer_master", 3, "customer_id", " "),
        ("product_master", 3, "price", "1,5"),
        ("transaction_feed", 10, "order_date", None),
        ("transaction_feed", 10, "quantity", ""),
    ]


def test_missing_keys(spark, shop):
    results = values(input_checks.missing_key_check(spark, shop))
    assert len(results) == 7 and [row for row in results if row[-1]] == [
        ("customer_master", "customer_id", 3, 0, 1, 3),
        ("transaction_feed", "order_date", 4, 1, 0, 10),
    ]


def test_duplicate_keys(spark, shop):
    assert values(input_checks.duplicate_key_check(spark, shop)) == [
        ("customer_dim", "1", 2, 2, 1),
        ("product_dim", "A", 2, 1, 2),
        ("store_dim", "1", 2, 2, 2),
        ("supplier_dim", "1", 2, 1, 2),
    ]


def test_text_length_is_measured_in_characters(spark, shop):
    assert values(input_checks.text_length_check(spark, shop)) == [
        ("customer_master", 3, "city_category", 6, 5)
    ]


def test_duplicate_lines(spark, shop):
    expected_row = (
        1,
        2,
        "1",
        "2020-03-02",
        "8",
        "A",
        "1",
        2,
        at(minutes=1),
        at(minutes=2),
    )
    assert values(input_checks.repeated_line_report(spark, shop)) == [expected_row]


def test_backlog_age(spark, shop):
    assert values(input_checks.pending_backlog_age(spark, shop)) == [
        (8, 3, 2, 1, at(minutes=1), 540)
    ]


def test_amount_check_flags_mismatched_and_missing_amounts(spark, shop):
    expected_failures = [(4, 10, 20, -10, "mismatch"), (6, None, None, None, "missing")]
    assert values(warehouse_checks.fact_amount_check(spark, shop)) == expected_failures


def test_master_data_drift(spark, shop):
    assert values(warehouse_checks.master_drift_report(spark, shop)) == [
        ("customer_dim", "1", "gender", "F", "M"),
        ("product_dim", "A", "product_category", None, "Toys"),
    ]


def test_calendar_coverage(spark, shop):
    days = values(
        warehouse_checks.calendar_coverage(spark, shop),
        "date_id",
        "fact_rows",
        "total_sales",
    )
    assert len(days) == 4383
    assert [day for day in days if day[1]] == [
        (20191231, 3, 3),
        (20200302, 1, 10),
        (20200601, 2, 100),
    ]


def test_master_data_load_row_counts_reconcile(spark, shop):
    dimensions = ["customer_dim", "product_dim", "store_dim", "supplier_dim"]
    assert values(dimension_loads.master_data_load(spark, shop)) == [
        (name, 3, 1, 1, 1) for name in dimensions
    ]


def test_rollup_distinguishes_null_category_from_subtotal(spark, shop):
    rollup_df = reports.store_supplier_product_rollup(spark, shop)
    expected = [(level, "A" if level > 2 else None, 110) for level in range(5)]
    assert values(rollup_df, "rollup_level", "product_id", "total_revenue") == expected


def test_cube_counts_distinct_buyers(spark, shop):
    cube_rows = values(
        marts.demographic_sales_cube(spark, shop),
        "merged_mask",
        "gender",
        "buyers",
        "total_purchase",
    )
    assert cube_rows == [
        (mask, None if mask & 8 else "F", 3, 113) for mask in range(16)
    ]


def test_trailing_window_crosses_year_boundary_and_spans_empty_months(spark, shop):
    assert values(marts.trailing_six_month_city_sales(spark, shop)) == [
        ("A", 0, 2019, 12, 3, 3, 1),
        ("A", 0, 2020, 3, 10, 13, 2),
        ("A", 0, 2020, 6, 100, 110, 2),
    ]


def test_cohort_retention_includes_inactive_months(spark, shop):
    active_months = {
        0: (3, 100, 3),
        3: (1, Decimal("33.33"), 10),
        6: (2, Decimal("66.67"), 100),
    }
    expected = [
        (date(2019, 12, 1), month, 3, *active_months.get(month, (0, 0, 0)))
        for month in range(7)
    ]
    assert values(customer_history.customer_cohort_retention(spark, shop)) == expected


def test_scd2_version_starting_at_midnight_matches_same_day_facts(spark, shop, target):
    history_df = customer_history.customer_dim_history(spark, shop, target).filter(
        "customer_id = 1"
    )
    assert values(
        history_df,
        "version_no",
        "gender",
        "valid_from",
        "valid_to",
        "fact_rows",
        "total_purchase",
    ) == [
        (1, "F", None, at(), 1, 1),
        (2, "M", at(), at(days=1), 1, 10),
        (3, "F", at(days=1), None, 0, 0),
    ]
    assert values(
        Warehouse(spark, target)["rejected_customers"], "line_no", "reason"
    ) == [(5, "parse:customer_id")]


def test_bounded_wait_quarantines_malformed_lines(spark, shop, target):
    assert (
        values(stream_bounded_customer_wait(spark, shop, target), "status")
        == ["expired"] * 3
    )
    malformed_df = Warehouse(spark, target)["malformed_lines"]
    assert values(malformed_df, "line_no", "reason", "raw.customer_id") == [
        (10, "parse:quantity", "1")
    ]


def test_customer_dim_load_keeps_first_row_per_customer(spark, shop):
    assert values(dimension_loads.customer_dim_load(spark, shop)) == [
        (1, "M", "25-34", "Cook", "A", 4, 0)
    ]


@pytest.mark.parametrize(
    "job, expected",
    [
        (dimension_loads.product_dim_load, [("A", None), ("a", "Toys")]),
        (dimension_loads.store_dim_load, [(1, ""), (2, "North")]),
        (dimension_loads.supplier_dim_load, [(1, "Renamed"), (2, "Maker")]),
    ],
)
def test_dimension_load_keeps_last_valid_product_row_per_key(
    spark, catalogue, job, expected
):
    assert values(job(spark, catalogue)) == expected


def test_merge_inserts_only_new_keys(spark, catalogue):
    assert values(dimension_loads.product_side_dims_merge(spark, catalogue)) == [
        ("product_dim", "A", "Old", False),
        ("product_dim", "a", "Toys", True),
        ("store_dim", "1", "South", False),
        ("store_dim", "2", "North", True),
        ("supplier_dim", "1", "Renamed", True),
        ("supplier_dim", "2", "Maker", True),
        ("supplier_dim", "9", "Gone", False),
    ]


def test_line_amounts_are_rounded_before_ranking(spark, catalogue):
    assert values(fact_loads.feed_to_top_products(spark, catalogue)) == [
        ("A", None, 3, "Weekday", Decimal("0.26")),
        ("A", None, 3, "Weekend", Decimal("0.38")),
    ]


def test_drilldown_totals_reconcile_at_each_level(spark, shop):
    assert values(marts.category_calendar_drilldown(spark, shop)) == [
        (None, "all", None, None, None, 113, 7),
        (None, "month", 2019, "Fall", 12, 3, 3),
        (None, "month", 2020, "Spring", 6, 100, 2),
        (None, "month", 2020, "Winter", 3, 10, 2),
        (None, "season", 2019, "Fall", None, 3, 3),
        (None, "season", 2020, "Spring", None, 100, 2),
        (None, "season", 2020, "Winter", None, 10, 2),
        (None, "year", 2019, None, None, 3, 3),
        (None, "year", 2020, None, None, 110, 4),
    ]


def test_subtotal_growth_uses_prior_year_subtotal(spark, shop):
    yearly_metrics = [(2019, 3, None), (2020, 110, Decimal("3566.67"))]
    expected = [
        (1, supplier_id, *metrics)
        for supplier_id in (None, 1)
        for metrics in yearly_metrics
    ]
    assert values(marts.yearly_store_supplier_trend(spark, shop)) == expected


def test_revenue_shares_preserve_sign(spark, source):
    write_input_files(
        source,
        store_dim=[{"store_id": 1}],
        supplier_dim=[{"supplier_id": key} for key in (1, 2)],
        product_dim=[{"product_id": key} for key in "AB"],
        sales_fact=[
            fact(1),
            fact(2, "3", "B", date_id=0),
            fact(3, "-1", supplier_id=2),
            fact(4, "9", "unknown"),
        ],
    )
    assert values(marts.product_share_of_store(spark, source)) == [
        (1, 1, "A", 1, Decimal("33.3333"), Decimal("133.3333")),
        (1, 1, "B", 3, 100, Decimal("133.3333")),
        (1, 2, "A", -1, Decimal("-33.3333"), Decimal("-33.3333")),
    ]


def test_export_includes_every_matched_fact_with_all_attributes(spark, shop):
    exported_rows = values(exports.wide_sales_export(spark, shop))
    date_attrs = (date(2020, 3, 2), 2020, "Q1", "Weekday")
    customer_attrs = (1, "F", "25-34", "Cook", "A", 4, 0)
    assert [row[0] for row in exported_rows] == [1, 2, 3, 4, 5, 6]
    assert exported_rows[3] == (
        4,
        1,
        *date_attrs,
        *customer_attrs,
        "A",
        None,
        1,
        "South",
        1,
        "Maker",
        2,
        10,
        10,
    )


def test_product_pair_association_rules(spark, ten_orders):
    measures = [f"round({name}, 6)" for name in ("support", "confidence", "lift")]
    rules_df = affinity.product_pair_rules(spark, ten_orders)
    assert values(
        rules_df, "product_id", "other_product_id", "pair_orders", *measures
    ) == [
        ("A", "B", 6, 0.6, 0.75, 0.9375),
        ("A", "C", 5, 0.5, 0.625, 1.25),
        ("B", "A", 6, 0.6, 0.75, 0.9375),
        ("B", "C", 5, 0.5, 0.625, 1.25),
        ("C", "A", 5, 0.5, 1, 1.25),
        ("C", "B", 5, 0.5, 1, 1.25),
    ]


def test_frequent_itemsets(spark, ten_orders):
    assert values(affinity.frequent_product_sets(spark, ten_orders)) == [
        ("A", "B", None, None, 2, 6),
        ("A", "B", "C", None, 3, 5),
        ("A", "C", None, None, 2, 5),
        ("B", "C", None, None, 2, 5),
    ]
