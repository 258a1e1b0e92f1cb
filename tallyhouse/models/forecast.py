"""Forecast next year's monthly sales per store from trend and seasonality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from tallyhouse.operators.calendar import Period
from tallyhouse.operators.star import AMOUNT, Star
from tallyhouse.sources.tables import Source

MONTHS_PER_YEAR = 12


def store_sales_forecast(
    spark: SparkSession, source: Source, first_year: int = 2016, last_year: int = 2020
) -> DataFrame:
    """Forecast each store's monthly sales a year ahead using a linear trend and an intercept per calendar month.

    Months without sales count as 0, so every calendar month covers the same years and least squares
    has a closed form: the trend is the year-over-year slope pooled across the twelve months, and each
    month's forecast is its mean extrapolated along that trend. Forecasts may be negative.
    """
    if last_year <= first_year:
        raise ValueError("a trend needs at least two years")
    history = Period.of_years(first_year, last_year)
    # Doubling the offset from the middle year makes it an integer, which keeps the sums exact.
    doubled_offset = 2 * col("year") - (first_year + last_year)
    slope_denominator = (
        sum((2 * year - first_year - last_year) ** 2 for year in history.years) / 2
    )
    months_from_midpoint = MONTHS_PER_YEAR * (len(history.years) + 1) / 2

    monthly_sales = Star(spark, source).totals(
        ["store_id", "year", "month"], history, sales=coalesce(AMOUNT, lit(0))
    )
    month_stats = monthly_sales.groupBy("store_id", "month").agg(
        (F.sum("sales").cast("double") / len(history.years)).alias("level"),
        F.sum(col("sales") * doubled_offset).alias("covariation"),
    )
    yearly_trend = F.sum("covariation").cast("double") / (
        MONTHS_PER_YEAR * slope_denominator
    )
    store_coefficients = month_stats.groupBy("store_id").agg(
        map_from_entries(collect_list(struct("month", "level"))).alias("levels"),
        (yearly_trend / MONTHS_PER_YEAR).alias("monthly_trend"),
    )
    level = coalesce(try_element_at("levels", col("month")), lit(0.0))
    forecast = level + col("monthly_trend") * months_from_midpoint
    next_year = store_coefficients.withColumn(
        "month", explode(sequence(lit(1), lit(MONTHS_PER_YEAR)))
    )
    return next_year.select(
        "store_id", "month", forecast.alias("forecast_sales"), "monthly_trend"
    )
