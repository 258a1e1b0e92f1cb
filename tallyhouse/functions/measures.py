"""Monetary calculations. All arithmetic uses decimals, and casts round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide
from pyspark.sql.types import DecimalType

from tallyhouse import schemas

GROWTH_PERCENT_TYPE = DecimalType(18, 2)
SHARE_PERCENT_TYPE = DecimalType(20, 4)


def total(amount: Column | str) -> Column:
    """Sum amounts or subtotals and cast the result to the common `schemas.TOTAL` type."""
    return F.sum(amount).cast(schemas.TOTAL)


def line_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by the unrounded price and round to cents. Returns null if the fact amount type overflows."""
    return (quantity * price).try_cast(schemas.AMOUNT)


def mean(value_sum: Column, count: Column, data_type: DecimalType) -> Column:
    """Compute a mean from a sum and count, rounded to `data_type`. Returns null if there are no values."""
    return try_divide(value_sum, count).cast(data_type)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or zero."""
    return (try_divide(current - previous, previous) * 100).cast(GROWTH_PERCENT_TYPE)


def percent_of(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is null or zero."""
    return (try_divide(part, whole) * 100).cast(SHARE_PERCENT_TYPE)
