"""The calendar dimension. All attributes derive from the date, so it is generated rather than ingested."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Snapshot, Transaction


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def of_years(cls, first_year: int, last_year: int | None = None) -> Period:
        return cls(date(first_year, 1, 1), date(last_year or first_year, 12, 31))

    @property
    def years(self) -> range:
        return range(self.first.year, self.last.year + 1)

    def within(self, other: Period) -> Period:
        """Return the intersection of the two periods."""
        return Period(max(self.first, other.first), min(self.last, other.last))

    def holds(self, date_col: Column) -> Column:
        return date_col.between(_date_literal(self.first), _date_literal(self.last))

    def bounds(self, date_id: Column) -> Column:
        """Return a range predicate on yyyymmdd keys that can be pushed down to Parquet statistics."""
        return date_id.between(int(f"{self.first:%Y%m%d}"), int(f"{self.last:%Y%m%d}"))


# The date range for which a warehouse accepts facts, unless its loads specify other years.
FIRST_YEAR, LAST_YEAR = 2015, 2026
DEFAULT_CALENDAR = Period.of_years(FIRST_YEAR, LAST_YEAR)
# Unbounded report period that covers every date in the calendar.
ALL_DAYS = Period(date.min, date.max)
_CALENDAR_YEARS_KEY = "calendar years"


def get_calendar_period(tables: Tables) -> Period:
    """Return the warehouse calendar's date range. Other sources use their `calendar` attribute or the default."""
    years = (
        tables.commit.marks.get(_CALENDAR_YEARS_KEY)
        if isinstance(tables, Snapshot)
        else None
    )
    return (
        Period.of_years(*years)
        if years
        else getattr(tables, "calendar", DEFAULT_CALENDAR)
    )


def extend_calendar(tx: Transaction, period: Period) -> dict[str, DataFrame]:
    """Extend the calendar to cover the years in `period` and return any rows to append, keyed by table name.

    The calendar never shrinks, since facts reference it.
    """
    if not period.years:
        raise ValueError(
            f"a calendar can't end in {period.last.year} if it begins in {period.first.year}"
        )
    stored_years = tx.commit.marks.get(_CALENDAR_YEARS_KEY, [])
    tx.commit.marks[_CALENDAR_YEARS_KEY] = years = [
        min([period.first.year, *stored_years]),
        max([period.last.year, *stored_years]),
    ]
    if years == stored_years:
        return {}
    calendar_df = time_dim(tx.spark, Period.of_years(*years))
    if stored_years:
        return {"time_dim": calendar_df.filter(~col("year").between(*stored_years))}
    tx.clear("time_dim")
    return {"time_dim": calendar_df}


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def subtract_months(day: date, months: int) -> date:
    """Subtract `months` from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def time_dim(spark: SparkSession, period: Period = DEFAULT_CALENDAR) -> DataFrame:
    """Generate one row per day in `period`. With at most 366 rows a year, it is always safe to broadcast."""
    offsets = spark.range(0, (period.last - period.first).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{period.first}', int(id)) AS full_date"
    ).selectExpr(
        "year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS date_id",
        "full_date",
        "day(full_date) AS day",
        "weekday(full_date) < 5 AS is_weekday",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "concat('Q', quarter(full_date)) AS quarter",
        "year(full_date) AS year",
        # Retail seasons map to calendar quarters Q1 to Q4.
        "elt(quarter(full_date), 'Winter', 'Spring', 'Summer', 'Fall') AS season",
        "if(month(full_date) <= 6, 'H1', 'H2') AS half_year",
        "if(weekday(full_date) < 5, 'Weekday', 'Weekend') AS day_type",
    )
