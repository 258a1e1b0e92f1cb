"""Tests for report business rules, using hand-computed results, and for output sort order."""

from decimal import Decimal

import pytest

from tallyhouse.plans import reports
from tests.rows import write_input_files, fact, values

# A leading minus stands for descending order.
SORT_ORDERS = {
    reports.top_products_by_month_day_type: "month day_type -total_revenue",
    reports.purchases_by_gender_age_city: "city_category -total_purchase",
    reports.category_sales_by_occupation: "occupation -total_sales",
    reports.quarterly_purchases_by_gender_age: "quarter gender -total_purchase",
    reports.top_occupations_per_category: "product_category -total_sales",
    reports.recent_purchases_by_city_marital_status: "month city_category -total_purchase",
    reports.avg_purchase_by_stay_gender: "stay_in_current_city_years gender",
    reports.top_cities_per_category: "product_category -total_revenue",
    reports.category_monthly_growth: "product_category month",
    reports.weekend_weekday_sales_by_age: "age day_type",
    reports.store_quarterly_growth: "store_id quarter",
    reports.supplier_sales_by_store_category: "store_id supplier_name -total_sales",
    reports.seasonal_product_sales: "product_id season",
    reports.store_supplier_monthly_volatility: "store_id supplier_name month",
    reports.top_product_pairs: "-pair_orders product_a product_b",
    reports.store_supplier_product_rollup: "store_id supplier_name product_id",
    reports.product_half_year_sales: "product_id",
    reports.product_daily_spikes: "product_id full_date",
    reports.store_quarterly_sales_view: "store_name quarter",
}


@pytest.fixture
def sell(source):
    """Return a function that writes sales facts from (amount, product_id, date_id) tuples."""

    def write_sales(*sales):
        products = [{"product_id": key, "product_category": "Toys"} for key in "ABCD"]
        write_input_files(
            source,
            product_dim=products,
            sales_fact=[fact(i, *sale) for i, sale in enumerate(sales)],
        )
        return source

    return write_sales


@pytest.mark.parametrize("report", SORT_ORDERS)
def test_report_output_is_sorted(spark, odd_folder, report):
    actual = report(spark, odd_folder).collect()
    expected = list(actual)
    for sort_key in reversed(SORT_ORDERS[report].split()):
        column = sort_key.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=sort_key != column,
        )
    assert actual == expected != []


def test_ranking_breaks_ties_by_lowest_product_id_with_null_totals_last(spark, sell):
    source = sell(
        (None, "A"),
        ("-1", "D"),
        ("-1", "C"),
        ("2", "B"),
        ("9", "unknown"),
        ("9", "D", 20200332),
    )
    ranked = reports.top_products_by_month_day_type(spark, source, top=2).collect()
    assert [row.product_id for row in ranked] == ["B", "C"]


def test_growth_skips_gaps_and_is_null_after_zero(spark, sell):
    source = sell(
        ("32", "A", 20190105),
        ("35", "A", 20190405),
        ("0", "A", 20190505),
        ("1", "A", 20190605),
    )
    growth = values(
        reports.category_monthly_growth(spark, source, year=2019),
        "month",
        "mom_growth_percent",
    )
    assert growth == [(1, None), (4, Decimal("9.38")), (5, -100), (6, None)]


def test_spike_must_exceed_twice_the_mean_of_days_with_sales(spark, sell):
    baseline_sales = [
        ("1", product, date_id) for product in "AB" for date_id in (20200101, 20200601)
    ]
    source = sell(*baseline_sales, ("4", "A"), ("4.01", "B"), (None, "B", 20200704))
    spikes_df = reports.product_daily_spikes(spark, source).filter(
        "spike_flag = 'Spike'"
    )
    assert values(spikes_df, "product_id", "daily_avg") == [("B", Decimal("2.003333"))]


def test_report_is_empty_for_year_outside_time_dim(spark, sell):
    assert reports.product_half_year_sales(
        spark, sell(("1", "A", 20300101)), year=2030
    ).isEmpty()


def test_view_can_be_recreated_and_queried(spark, odd_folder):
    reports.store_quarterly_sales_view(spark, odd_folder)
    view_df = reports.store_quarterly_sales_view(spark, odd_folder)
    assert values(spark.sql("SELECT * FROM store_quarterly_sales")) == values(view_df)
