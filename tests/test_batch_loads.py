"""Tests for the warehouse output and idempotency of the batch jobs."""

from decimal import Decimal

import pytest

from tallyhouse.operators import facts
from tallyhouse.operators.star import Star
from tallyhouse.plans import (
    dimension_loads,
    exports,
    fact_loads,
    marts,
    reports,
    warehouse_checks,
)
from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import ReconciliationError, Transaction, Warehouse
from tallyhouse.sql_definitions import load_job_sql
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import customer, write_input_files, fact, line, product, values


@pytest.fixture
def shop(source):
    write_input_files(
        source,
        customer_master=[
            customer(1, " 01"),
            customer(2, "1", gender="M"),
            customer(3, "x"),
        ],
        customer_arrivals=[customer(1, "8")],
        product_arrivals=[],
        csv_files=[],
        product_master=[
            product(1, price="9"),
            product(2, price="1.005", store_id="2"),
            product(3, price="free"),
        ],
        transaction_feed=[
            line(1, quantity="3"),
            line(2, quantity="3"),
            line(3, quantity="three"),
            line(4, "8"),
            line(5, "8", "unknown"),
            line(6, "9"),
            line(7, product_id="a", order_date="never"),
            line(8, order_date="2014-12-31"),
            line(9, quantity="100000000"),
        ],
        customer_dim=[{"customer_id": 9, "gender": "X"}],
        product_dim=[{"product_id": "A", "product_category": "Old toys"}],
        store_dim=[{"store_id": 1, "store_name": "Old north"}],
        supplier_dim=[],
        sales_fact=[
            fact(500, "10.00", customer_id=9),
            fact(7, "5.00", date_id=20170101, customer_id=9),
        ],
    )
    return source


def test_batch_load_routes_each_line_to_one_table_and_keeps_raw_fields(
    spark, shop, target
):
    loaded_df = fact_loads.sales_fact_batch_load(spark, shop, target)
    warehouse = Warehouse(spark, target)
    assert values(
        loaded_df, "line_no", "store_id", "unit_price", "total_sales_amount"
    ) == [
        (1, 2, Decimal("1.01"), Decimal("3.02")),
        (2, 2, Decimal("1.01"), Decimal("3.02")),
    ]
    assert values(warehouse["pending_lines"], "line_no", "raw.product_id") == [
        (4, "A"),
        (5, "unknown"),
        (6, "A"),
    ]
    assert values(warehouse["rejected_lines"], "line_no", "reason", "raw.quantity") == [
        (3, "parse", "three"),
        (7, "product", "1"),
        (8, "date", "1"),
        (9, "range", "100000000"),
    ]
    assert values(warehouse["rejected_customers"], "reason", "raw.customer_id") == [
        ("parse:customer_id", "x")
    ]
    assert values(warehouse["rejected_products"], "reason", "raw.price") == [
        ("parse:price", "free")
    ]
    assert warehouse.history().first().metrics == {
        "fact_lines": 2,
        "pending_lines": 3,
        "rejected_lines": 4,
    }


def test_triage_quarantines_lines_without_writing_star_schema(spark, shop, target):
    fact_loads.transaction_triage(spark, shop, target)
    snapshot = Warehouse(spark, target).snapshot()
    assert values(snapshot["triage_pending"], "line_no", "customer_id") == [
        (4, "8"),
        (5, "8"),
        (6, "9"),
    ]
    assert values(snapshot["triage_rejected"], "reason", "order_date")[0] == (
        "date",
        "2014-12-31",
    )
    assert "sales_fact" not in snapshot and "customer_dim" not in snapshot


def test_backfill_rerun_overwrites_previous_load(spark, shop, target):
    first_run = values(fact_loads.sales_fact_batch_load(spark, shop, target))
    assert values(fact_loads.sales_fact_batch_load(spark, shop, target)) == first_run
    assert Warehouse(spark, target)["pending_lines"].count() == 3


def test_load_is_not_committed_when_reconciliation_fails(
    spark, shop, target, monkeypatch
):
    monkeypatch.setattr(fact_loads, "spread", lambda df: df.filter("line_no > 1"))
    with pytest.raises(ReconciliationError):
        fact_loads.sales_fact_batch_load(spark, shop, target)
    assert Warehouse(spark, target).version == 0


def test_append_is_idempotent_per_feed_and_assigns_new_ids(spark, shop, target):
    appended = values(
        fact_loads.sales_fact_append(spark, shop, target), "line_no", "sales_id"
    )
    assert [line_no for line_no, _ in appended] == [1, 2, 6]
    assert (
        values(fact_loads.sales_fact_append(spark, shop, target), "line_no", "sales_id")
        == appended
    )

    second_feed_ids = values(
        fact_loads.sales_fact_append(spark, shop, target, feed_id="another"), "sales_id"
    )
    ids = [7, 500, *sorted(sales_id for _, sales_id in appended), *second_feed_ids]
    assert ids == sorted(set(ids))
    star_df = Star(spark, target).rows(
        ["sales_id", "gender", "product_category", "store_name", "supplier_name"]
    )
    assert values(star_df, "sales_id") == ids
    assert set(values(star_df, "product_category")) == {"Old toys"}


def test_append_matches_sql_on_edge_case_data(spark, odd_folder):
    appended_df = fact_loads.sales_fact_append(spark, odd_folder).drop("sales_id")
    reference_sql = load_job_sql(
        fact_loads.sales_fact_append, "appended_facts_without_ids"
    )
    assert_same_rows(appended_df, run_duckdb_query(reference_sql, odd_folder))


def test_pending_redrive_is_idempotent(spark, shop, target):
    retried_df = fact_loads.pending_redrive(spark, shop, target)
    assert values(retried_df, "line_no", "outcome") == [
        (4, "fact"),
        (5, "product"),
        (6, "pending"),
    ]
    assert values(
        fact_loads.pending_redrive(spark, shop, target), "line_no", "outcome"
    ) == [(6, "pending")]
    warehouse = Warehouse(spark, target)
    assert [values(warehouse[table], "line_no") for table in facts.LINE_TABLES] == [
        [1, 2, 4],
        [6],
        [3, 5, 7, 8, 9],
    ]


def test_rejected_lines_load_once_when_their_product_and_year_exist(
    spark, shop, target
):
    write_input_files(
        shop,
        product_arrivals=[product(1, "N", price="7", store_id="5"), product(2, "a")],
        transaction_feed=[
            line(10, order_date="2027-03-01"),
            line(11, product_id="N"),
            line(12, product_id="?"),
        ],
    )
    still_rejected = [(8, "date", "date", None), (12, "product", "product", None)]
    columns = ["line_no", "first_reason", "outcome", "total_sales_amount"]
    recovered = [(10, "date", "fact", Decimal("1.01")), (11, "product", "fact", 7)]
    first_run, second_run = (
        values(fact_loads.rejected_line_redrive(spark, shop, target), *columns)
        for _ in range(2)
    )
    assert first_run == sorted(
        [(7, "product", "date", None), *recovered, *still_rejected]
    )
    assert second_run == [(7, "date", "date", None), *still_rejected]
    warehouse = Warehouse(spark, target)
    assert values(warehouse["sales_fact"], "line_no") == [1, 2, 10, 11]
    assert values(warehouse["rejected_lines"], "line_no") == [3, 7, 8, 9, 12]
    assert (
        values(warehouse["store_dim"], "store_id") == [1, 2, 5]
        and warehouse["product_changes"].count() == 2
    )
    assert values(reports.store_quarterly_growth(spark, target, year=2027)) == [
        (2, "Q1", Decimal("1.01"), None)
    ]


def test_load_with_custom_year_range_partitions_by_year(spark, shop, target):
    fact_loads.sales_fact_batch_load(
        spark, shop, target, first_year=2014, last_year=2020
    )
    assert values(Warehouse(spark, target)["time_dim"], "min(year)", "max(year)") == [
        (2014, 2020)
    ]
    report_df = reports.store_quarterly_growth(spark, target, year=2014)
    assert {
        file.split("/")[-2] for file in report_df.inputFiles() if "/lines/" in file
    } == {"year=2014"}
    assert values(report_df) == [(2, "Q4", Decimal("1.01"), None)]


def test_batch_load_and_orphan_check_scan_masters_and_facts_once(spark, shop):
    source_tables = TableFolder(spark, shop)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = {name: source_tables[name] for name in INPUT_TABLES}
    for name in ("customer_master", "product_master", "sales_fact"):
        tables[name] = tables[name].mapInArrow(count_rows, tables[name].schema)
    fact_loads.sales_fact_batch_load(spark, tables)
    assert rows_read.value == 3 + 3
    assert ("supplier_id", 2, 1, 15) in values(
        warehouse_checks.fact_orphan_check(spark, tables)
    )
    assert rows_read.value == 3 + 3 + 2


def test_customer_dim_merge_is_idempotent(spark, shop, target):
    def merge():
        return values(
            dimension_loads.customer_dim_merge(spark, shop, target),
            "customer_id",
            "gender",
            "inserted",
        )

    assert merge() == [(1, "F", True), (9, "X", False)]
    assert merge() == [(1, "F", False), (9, "X", False)]
    assert Warehouse(spark, target)["rejected_customers"].count() == 1


def test_mart_refresh_is_idempotent_per_feed(spark, shop, target):
    def refresh(**options):
        return values(
            marts.store_quarterly_mart_refresh(spark, shop, target, **options)
        )

    delta = Decimal("7.05")
    assert refresh() == refresh() == [(1, "Q1", 15, 0, 15), (2, "Q1", 0, delta, delta)]
    assert refresh(feed_id="another") == [
        (1, "Q1", 15, 0, 15),
        (2, "Q1", delta, delta, 2 * delta),
    ]


def test_yearly_report_prunes_partitions_after_compaction(spark, shop, target):
    fact_loads.sales_fact_append(spark, shop, target)
    rows_before = values(Warehouse(spark, target)["sales_fact"])
    for _ in range(2):
        summary_df = exports.sales_fact_compaction(spark, target, target)
    assert values(summary_df, "year", "fact_rows") == [(2017, 1), (2020, 4)]
    assert values(Warehouse(spark, target)["sales_fact"]) == rows_before

    report_df = reports.store_quarterly_growth(spark, target, year=2017)
    assert {
        file.split("/")[-2] for file in report_df.inputFiles() if "sales_fact" in file
    } == {"year=2017"}
    assert values(report_df) == [(1, "Q1", 5, None)]


def test_report_on_compacted_copy_matches_source(spark, shop, target):
    exports.sales_fact_compaction(spark, shop, target)
    report = reports.seasonal_product_sales
    assert values(report(spark, target)) == values(report(spark, shop)) != []


def test_compaction_is_not_committed_when_reconciliation_fails(
    spark, shop, target, monkeypatch
):
    original_replace = Transaction.replace_partitions

    def replace_with_one_row(tx, table, rows, column):
        return original_replace(tx, table, rows.limit(1), column)

    monkeypatch.setattr(Transaction, "replace_partitions", replace_with_one_row)
    with pytest.raises(ReconciliationError):
        exports.sales_fact_compaction(spark, shop, target)
    assert Warehouse(spark, target).version == 0
