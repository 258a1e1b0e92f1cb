"""Strict parsers for raw strings. Malformed input returns null instead of raising an error.

Spark's built-in casts are too permissive for source data: they accept tabs around numbers,
exponents in prices and time components in dates. Input is therefore validated by regex before each cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when
from pyspark.sql.types import DataType

from tallyhouse import schemas

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
PRICE_PATTERN = r"\A *[+-]?[0-9]{1,7}(?:\.[0-9]{1,6})? *\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type.simpleString()))


def as_id(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    return _cast_if_matches(text, INTEGER_PATTERN, schemas.ID)


def as_int(text: Column) -> Column:
    """Parse a 32-bit integer in the same format as `as_id`."""
    return _cast_if_matches(text, INTEGER_PATTERN, schemas.INT)


def as_years(text: Column) -> Column:
    """Parse a number of years, ignoring the plus sign that marks the top bracket ('4+' becomes 4)."""
    return as_int(replace(text, lit("+")))


def as_price(text: Column) -> Column:
    """Parse an exact decimal with up to seven integer digits and six fractional digits."""
    return _cast_if_matches(text, PRICE_PATTERN, schemas.PRICE)


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format. Zero-padding of month and day is optional."""
    return _cast_if_matches(text, DATE_PATTERN, schemas.DATE)


def as_code(text: Column) -> Column:
    """Return a string key unchanged, or null if it is empty."""
    return when(text != "", text)
