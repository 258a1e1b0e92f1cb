"""Date keys and labels. All expressions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    quarter,
    timestamp_seconds,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def date_id(date: Column) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return month_id(date) * 100 + dayofmonth(date)


def month_id(date: Column) -> Column:
    """Return the date's month as a yyyymm integer key."""
    return year(date) * 100 + month(date)


def quarter_label(date: Column) -> Column:
    """Return the date's quarter as a label from 'Q1' to 'Q4'."""
    return concat(lit("Q"), quarter(date).cast("string"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
