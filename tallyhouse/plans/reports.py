"""The standard sales reports.

`source` is a warehouse, a directory of star schema tables or a mapping of DataFrames. Every report
excludes facts with no match in a dimension it uses, treats null as a regular grouping value, and
ignores null amounts in sums. Rankings sort null totals last and break ties by name for determinism.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bit_count, col, count, desc, grouping_id, when

from tallyhouse import schemas
from tallyhouse.functions.measures import mean, total
from tallyhouse.operators.calendar import ALL_DAYS, Period, subtract_months
from tallyhouse.operators.pair_classes import find_top_pairs
from tallyhouse.operators.pairs import order_items
from tallyhouse.operators.star import AMOUNT, Star
from tallyhouse.operators.windows import top_per_group, with_growth
from tallyhouse.sources.tables import Source

# Defaults for the reporting periods, top-N limit and spike threshold.
REPORT_YEAR = 2020
REPORT_DATE = date(2020, 12, 31)
STORE_GROWTH_YEAR = 2017
TOP_N = 5
SPIKE_FACTOR = 2


def top_products_by_month_day_type(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR, top: int = TOP_N
) -> DataFrame:
    """Return the top products by revenue for each month of a year, split by weekday and weekend."""
    group_cols = ["product_id", "product_category", "month", "day_type"]
    totals = Star(spark, source).totals(
        group_cols, Period.of_years(year), total_revenue=AMOUNT
    )
    return _top_n_report(
        totals, ["month", "day_type"], "total_revenue", "product_id", top
    )


def purchases_by_gender_age_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return total purchases by gender, age bracket and city category."""
    totals = Star(spark, source).totals(
        ["gender", "age", "city_category"], total_purchase=AMOUNT
    )
    return totals.orderBy("city_category", desc("total_purchase"))


def category_sales_by_occupation(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales by occupation and product category."""
    totals = Star(spark, source).totals(
        ["occupation", "product_category"], total_sales=AMOUNT
    )
    return totals.orderBy("occupation", desc("total_sales"))


def quarterly_purchases_by_gender_age(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return total purchases by gender and age bracket for each quarter of a year."""
    totals = Star(spark, source).totals(
        ["gender", "age", "quarter"], Period.of_years(year), total_purchase=AMOUNT
    )
    return totals.orderBy("quarter", "gender", desc("total_purchase"))


def top_occupations_per_category(
    spark: SparkSession, source: Source, top: int = TOP_N
) -> DataFrame:
    """Return the top occupations by sales for each product category."""
    totals = Star(spark, source).totals(
        ["product_category", "occupation"], total_sales=AMOUNT
    )
    return _top_n_report(totals, ["product_category"], "total_sales", "occupation", top)


def recent_purchases_by_city_marital_status(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    months: int = 6,
) -> DataFrame:
    """Return monthly purchases by city category and marital status, starting `months` before `report_date`.

    Dates after the report date are included, and the same month of different years is aggregated into one row.
    """
    period = Period(subtract_months(report_date, months), ALL_DAYS.last)
    totals = Star(spark, source).totals(
        ["city_category", "marital_status", "month"], period, total_purchase=AMOUNT
    )
    return totals.orderBy("month", "city_category", desc("total_purchase"))


def avg_purchase_by_stay_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average order line amount by gender and years lived in the current city."""
    star = Star(spark, source)
    group_cols = ["stay_in_current_city_years", "gender"]
    totals = star.totals(group_cols, spent=AMOUNT, amounts=star.amount_count())
    average = mean(col("spent"), col("amounts"), schemas.MEAN_AMOUNT)
    return totals.select(*group_cols, average.alias("avg_purchase")).orderBy(
        *group_cols
    )


def top_cities_per_category(
    spark: SparkSession, source: Source, top: int = TOP_N
) -> DataFrame:
    """Return the top city categories by revenue for each product category."""
    totals = Star(spark, source).totals(
        ["product_category", "city_category"], total_revenue=AMOUNT
    )
    return _top_n_report(
        totals, ["product_category"], "total_revenue", "city_category", top
    )


def category_monthly_growth(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each category's monthly sales for a year, with growth over its previous month with sales."""
    return _growth_report(
        Star(spark, source), year, ["product_category"], "month", "mom_growth_percent"
    )


def weekend_weekday_sales_by_age(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return weekday and weekend sales by age bracket for a year."""
    totals = Star(spark, source).totals(
        ["age", "day_type"], Period.of_years(year), total_sales=AMOUNT
    )
    return totals.orderBy("age", "day_type")


def store_quarterly_growth(
    spark: SparkSession, source: Source, year: int = STORE_GROWTH_YEAR
) -> DataFrame:
    """Return each store's quarterly sales for a year, with growth over its previous quarter with sales."""
    return _growth_report(
        Star(spark, source), year, ["store_id"], "quarter", "growth_rate_percent"
    )


def supplier_sales_by_store_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales by store, supplier and product category. Suppliers with the same name are grouped together."""
    totals = Star(spark, source).totals(
        ["store_id", "supplier_name", "product_category"], total_sales=AMOUNT
    )
    return totals.orderBy("store_id", "supplier_name", desc("total_sales"))


def seasonal_product_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales by product and season across all years."""
    totals = Star(spark, source).totals(
        ["product_id", "product_category", "season"], ALL_DAYS, total_sales=AMOUNT
    )
    return totals.orderBy("product_id", "season")


def store_supplier_monthly_volatility(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the month-over-month revenue change by store and supplier for a year."""
    return _growth_report(
        Star(spark, source),
        year,
        ["store_id", "supplier_name"],
        "month",
        "revenue_volatility_percent",
    )


def top_product_pairs(
    spark: SparkSession, source: Source, top: int = TOP_N
) -> DataFrame:
    """Return the product pairs that co-occur in the most orders, as bundling candidates."""
    return find_top_pairs(order_items(Star(spark, source).facts()), top)


def store_supplier_product_rollup(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Roll up a year's revenue by store, supplier and product, with subtotals and a grand total.

    `rollup_level` is the number of columns a row is grouped by. It distinguishes a subtotal from a
    group with a null key.
    """
    group_cols = ["store_id", "supplier_name", "product_id", "product_category"]
    totals = Star(spark, source).totals(
        group_cols, Period.of_years(year), total_revenue=AMOUNT
    )
    level = len(group_cols) - bit_count(grouping_id())
    rollup = totals.rollup(*group_cols).agg(
        level.alias("rollup_level"), total("total_revenue").alias("total_revenue")
    )
    return rollup.orderBy("store_id", "supplier_name", "product_id", "rollup_level")


def product_half_year_sales(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each product's revenue and quantity for H1, H2 and the full year."""

    def measure_for_half(half_year: str, measure: str) -> Column:
        return when(col("half_year") == half_year, col(measure)).otherwise(0)

    totals = Star(spark, source).totals(
        ["product_id", "product_category"],
        Period.of_years(year),
        revenue_h1=measure_for_half("H1", AMOUNT),
        revenue_h2=measure_for_half("H2", AMOUNT),
        revenue_year=AMOUNT,
        quantity_h1=measure_for_half("H1", "quantity"),
        quantity_h2=measure_for_half("H2", "quantity"),
        quantity_year="quantity",
    )
    return totals.orderBy("product_id")


def product_daily_spikes(
    spark: SparkSession,
    source: Source,
    year: int = REPORT_YEAR,
    factor: int = SPIKE_FACTOR,
) -> DataFrame:
    """Return each product's daily sales for a year, flagging days above `factor` times its average on days with sales."""
    group_cols = ["product_id", "product_category", "full_date"]
    daily_totals = Star(spark, source).totals(
        group_cols, Period.of_years(year), daily_sales=AMOUNT
    )
    window = Window.partitionBy("product_id")
    average = mean(
        F.sum("daily_sales").over(window).cast(schemas.TOTAL),
        count("daily_sales").over(window),
        schemas.MEAN_TOTAL,
    )
    flag = when(col("daily_sales") > factor * col("daily_avg"), "Spike").otherwise(
        "Normal"
    )
    return (
        daily_totals.withColumn("daily_avg", average)
        .withColumn("spike_flag", flag)
        .orderBy("product_id", "full_date")
    )


def store_quarterly_sales_view(
    spark: SparkSession, source: Source, view: str = "store_quarterly_sales"
) -> DataFrame:
    """Register sales by store and quarter across all years as a temp view for SQL users, and return its rows."""
    totals = Star(spark, source).totals(
        ["store_id", "store_name", "quarter"], ALL_DAYS, total_sales=AMOUNT
    )
    totals.createOrReplaceTempView(view)
    return spark.table(view).orderBy("store_name", "quarter", "store_id")


def _top_n_report(
    totals: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    tiebreak_col: str,
    top: int,
) -> DataFrame:
    sort_cols = [desc(measure), asc(tiebreak_col)]
    return top_per_group(totals, group_cols, sort_cols, top).orderBy(
        *group_cols, *sort_cols
    )


def _growth_report(
    star: Star, year: int, group_cols: Sequence[str], period_col: str, output_col: str
) -> DataFrame:
    totals = star.totals(
        [*group_cols, period_col], Period.of_years(year), total_sales=AMOUNT
    )
    return with_growth(totals, group_cols, period_col, output_col).orderBy(
        *group_cols, period_col
    )
