"""Tests that reports return the same results on pre-aggregated summaries as on the full star schema."""

from tallyhouse.operators.star import Star
from tallyhouse.operators.summaries import summarise
from tallyhouse.plans import reports
from tallyhouse.plans.fact_loads import sales_fact_batch_load
from tallyhouse.plans.suite import REPORTS_BY_GRAIN
from tallyhouse.sql_definitions import get_sql_definition
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import customer, write_input_files, line, product, values


def test_summary_reports_match_reference_sql_without_broadcasts_or_fact_scans(
    spark, odd_folder, no_broadcast
):
    for grain, summary in summarise(Star(spark, odd_folder), REPORTS_BY_GRAIN).items():
        for report in REPORTS_BY_GRAIN[grain]:
            result_df = report(spark, summary)
            assert not any("sales_fact" in file for file in result_df.inputFiles())
            assert_same_rows(
                result_df, run_duckdb_query(get_sql_definition(report), odd_folder)
            )


def test_summary_merges_products_with_identical_attributes_and_preserves_calendar(
    spark, source, target
):
    write_input_files(
        source,
        customer_master=[customer(1)],
        product_master=[
            product(1, "A", product_category=None),
            product(2, "B", product_category=None),
        ],
        transaction_feed=[
            line(line_no, "1", key, order_date="2030-05-01")
            for line_no, key in enumerate("ABB")
        ],
    )
    sales_fact_batch_load(spark, source, target, last_year=2030)
    (summary,) = summarise(Star(spark, target), [("product_id", "date_id")]).values()
    assert values(summary["sales_fact"]) == [("A", 20300501, 7.5, 3)]
    assert values(
        reports.category_monthly_growth(spark, summary, year=2030),
        "month",
        "total_sales",
    ) == [(5, 7.5)]
