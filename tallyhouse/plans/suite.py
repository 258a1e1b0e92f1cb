"""Run all standard reports as a post-load check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.operators.dimensions import DIMENSIONS
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.star import Star
from tallyhouse.operators.summaries import summarise
from tallyhouse.plans import reports
from tallyhouse.sources.tables import Source, TableFolder, open_tables
from tallyhouse.sources.warehouse import Warehouse

# Ordered by report number. Reports 1 and 11 are the same.
REPORTS = [
    reports.top_products_by_month_day_type,
    reports.purchases_by_gender_age_city,
    reports.category_sales_by_occupation,
    reports.quarterly_purchases_by_gender_age,
    reports.top_occupations_per_category,
    reports.recent_purchases_by_city_marital_status,
    reports.avg_purchase_by_stay_gender,
    reports.top_cities_per_category,
    reports.category_monthly_growth,
    reports.weekend_weekday_sales_by_age,
    reports.top_products_by_month_day_type,
    reports.store_quarterly_growth,
    reports.supplier_sales_by_store_category,
    reports.seasonal_product_sales,
    reports.store_supplier_monthly_volatility,
    reports.top_product_pairs,
    reports.store_supplier_product_rollup,
    reports.product_half_year_sales,
    reports.product_daily_spikes,
    reports.store_quarterly_sales_view,
]

# Reports that need no customer- or product-level detail, keyed by the grain of the summary table they read.
REPORTS_BY_GRAIN = {
    ("customer_id", "product_id"): [
        reports.purchases_by_gender_age_city,
        reports.category_sales_by_occupation,
        reports.top_occupations_per_category,
        reports.avg_purchase_by_stay_gender,
        reports.top_cities_per_category,
    ],
    ("customer_id", "date_id"): [
        reports.quarterly_purchases_by_gender_age,
        reports.recent_purchases_by_city_marital_status,
        reports.weekend_weekday_sales_by_age,
    ],
    ("store_id", "supplier_id", "product_id", "date_id"): [
        reports.category_monthly_growth,
        reports.store_quarterly_growth,
        reports.supplier_sales_by_store_category,
        reports.store_supplier_monthly_volatility,
        reports.store_quarterly_sales_view,
    ],
}


def report_suite_run(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run all twenty reports concurrently on one snapshot of the star schema and commit the results atomically.

    Thirteen reports share one aggregation of the fact table; only product-level reports rescan it.
    Each result is written to a table named after its report. Returns each report's number, name and row count.
    """
    snapshot = open_tables(spark, source)
    if isinstance(snapshot, TableFolder):
        # A DataFrame caches its file listing, so a concurrent load does not affect the reports.
        snapshot = {
            table: snapshot[table]
            for table in ("sales_fact", *(dim.table for dim in DIMENSIONS))
        }
    sources = dict.fromkeys(REPORTS, snapshot)
    for grain, summary in summarise(Star(spark, snapshot), REPORTS_BY_GRAIN).items():
        sources |= dict.fromkeys(REPORTS_BY_GRAIN[grain], summary)
    with Warehouse(spark, target).transaction("run reports") as tx:
        tx.replace(
            **{
                report.__name__: report(spark, tables)
                for report, tables in sources.items()
            }
        )

    row_counts = (
        tx[report.__name__].agg(
            lit(report_no).alias("report_no"),
            lit(report.__name__).alias("report"),
            count("*").alias("row_count"),
        )
        for report_no, report in enumerate(REPORTS, 1)
    )
    return union_all(row_counts).orderBy("report_no")
