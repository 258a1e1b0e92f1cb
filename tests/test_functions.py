from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, size

from tallyhouse import schemas
from tallyhouse.functions import csv_text, measures, parsing
from tallyhouse.operators.calendar import Period, subtract_months, time_dim
from tests.odd_data import BAD_DATES, BAD_INTEGERS, BAD_PRICES


def evaluate_columns(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    "read, readable, unreadable",
    [
        (
            parsing.as_id,
            {" 007 ": 7, "+3": 3, "-0": 0, "0" * 40 + "1": 1, str(-(2**63)): -(2**63)},
            BAD_INTEGERS,
        ),
        (parsing.as_int, {"2147483647": 2**31 - 1}, ["2147483648", "4+"]),
        (parsing.as_years, {"4+": 4, "+1+2+": 12, "4 +": 4}, ["+", "4-"]),
        (
            parsing.as_price,
            {" +1.5 ": Decimal("1.5"), "-9999999.999999": Decimal("-9999999.999999")},
            BAD_PRICES,
        ),
        (
            parsing.as_date,
            {"2020-1-5": date(2020, 1, 5), "2020-02-29": date(2020, 2, 29)},
            BAD_DATES,
        ),
        (parsing.as_code, {" a ": " a ", " ": " "}, ["", None]),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, read, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    results = evaluate_columns(
        spark, *(read(lit(text).cast("string")) for text in expected)
    )
    assert dict(zip(expected, results)) == expected


@pytest.mark.parametrize(
    "quantity, price, amount",
    [
        (3, "1.005", "3.02"),
        (-1, "0.125", "-0.13"),
        (10, "9999999.999", "99999999.99"),
        (10, "9999999.9995", None),
    ],
)
def test_line_amount_is_rounded_once_and_away_from_zero(spark, quantity, price, amount):
    amount_col = measures.line_amount(lit(quantity), lit(price).cast(schemas.PRICE))
    assert evaluate_columns(spark, amount_col) == [amount and Decimal(amount)]


@pytest.mark.parametrize(
    "current, previous, percent",
    [
        (35, 32, "9.38"),
        (29, 32, "-9.38"),
        (5, -5, "-200"),
        (5, 0, None),
        (5, None, None),
    ],
)
def test_percent_change(spark, current, previous, percent):
    change_col = measures.percent_change(
        *(lit(value).cast(schemas.TOTAL) for value in (current, previous))
    )
    assert evaluate_columns(spark, change_col) == [percent and Decimal(percent)]


def test_csv_regexes_handle_large_fields_and_records(spark):
    value = 'a"\n,' * 100_000
    record = '"' + value.replace('"', '""') + '"' + ",x" * 100_000
    fields = csv_text.fields(csv_text.extract_records(lit(f"head\r\n{record}\n"))[1])
    assert evaluate_columns(spark, size(fields), csv_text.unquote(fields[0])) == [
        100_001,
        value,
    ]


def test_time_dim_matches_schema_and_covers_all_dates(spark):
    calendar_df = time_dim(spark)
    assert calendar_df.schema.simpleString() == schemas.TIME_DIM.simpleString()
    assert calendar_df.count() == 4383
    leap_day = date(2020, 2, 29)
    assert time_dim(spark, Period(leap_day, leap_day)).collect() == [
        (
            20200229,
            leap_day,
            29,
            False,
            2,
            "February",
            "Q1",
            2020,
            "Winter",
            "H1",
            "Weekend",
        )
    ]


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(date(2020, 12, 31), 6) == date(2020, 6, 30)
    assert subtract_months(date(2021, 1, 31), 11) == date(2020, 2, 29)
