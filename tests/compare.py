"""Compare a job's result with its SQL definition, run by DuckDB over the same files."""

import os
from collections import Counter
from collections.abc import Callable

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sql_definitions import load_job_sql


def run_duckdb_query(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = f"{input_dir}/{table}.parquet"
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(job: Callable, query_name: str, input_dir: str) -> list[tuple]:
    """Run a reference SQL query stored alongside the job and return its rows."""
    return list(_to_tuples(run_duckdb_query(load_job_sql(job, query_name), input_dir)))


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _cast_timestamps_to_utc(
        result.toArrow()
    ), _cast_timestamps_to_utc(expected)
    assert actual.schema == expected.schema

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_counts, expected_counts = (
        Counter(_to_tuples(table.drop_columns(float_columns)))
        for table in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"

    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-9, abs=1e-7)


def _to_tuples(table: pa.Table):
    return zip(*(column.to_pylist() for column in table.columns))


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
