"""Builders for synthetic input rows. Fields have defaults, so each test sets only the ones it needs."""

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import INPUT_TABLES

START_TIME = datetime(2020, 3, 2, tzinfo=timezone.utc)


def at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def line(line_no, customer_id="1", product_id="A", **fields):
    defaults = {
        "order_id": "1",
        "order_date": "2020-03-02",
        "quantity": "1",
        "arrived_at": at(minutes=line_no),
    }
    return (
        {"line_no": line_no, "customer_id": customer_id, "product_id": product_id}
        | defaults
        | fields
    )


def customer(line_no, customer_id="1", **fields):
    defaults = {
        "gender": "F",
        "age": "25-34",
        "occupation": "Cook",
        "city_category": "A",
        "arrived_at": START_TIME,
    }
    numeric_defaults = {"stay_in_current_city_years": "4+", "marital_status": "0"}
    return (
        {"line_no": line_no, "customer_id": customer_id}
        | defaults
        | numeric_defaults
        | fields
    )


def product(line_no, product_id="A", **fields):
    defaults = {
        "product_category": "Toys",
        "price": "2.50",
        "store_id": "1",
        "store_name": "North",
    }
    supplier_defaults = {
        "supplier_id": "1",
        "supplier_name": "Maker",
        "arrived_at": START_TIME,
    }
    return (
        {"line_no": line_no, "product_id": product_id}
        | defaults
        | supplier_defaults
        | fields
    )


def fact(sales_id, amount="1.00", product_id="A", date_id=20200302, **fields):
    sales_amount = None if amount is None else Decimal(amount)
    defaults = {
        "customer_id": 1,
        "store_id": 1,
        "supplier_id": 1,
        "order_id": 1,
        "quantity": 1,
        "unit_price": sales_amount,
    }
    base_row = {
        "sales_id": sales_id,
        "total_sales_amount": sales_amount,
        "product_id": product_id,
        "date_id": date_id,
    }
    return base_row | defaults | fields


def make_csv_file_row(file_id, file_kind, csv_text):
    return {
        "file_id": file_id,
        "file_kind": file_kind,
        "file_name": f"{file_id}.csv",
        "csv_text": csv_text,
    }


def write_input_files(directory, **tables) -> None:
    """Append one Parquet file to each named table. A streaming file source reads the files in write order."""
    for table_name, rows in tables.items():
        table_path = Path(directory) / f"{table_name}.parquet"
        table_path.mkdir(exist_ok=True)
        file_index = len(list(table_path.iterdir()))
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
        temp_path = table_path / "_draft"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name])),
            temp_path,
        )
        os.utime(temp_path, (START_TIME.timestamp() + file_index,) * 2)
        temp_path.rename(table_path / f"part-{file_index}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all), sorted nulls first: scalars for one column, otherwise tuples."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows
