"""Run column-level data quality checks and report the violations."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnotnull, lit, struct, when

Test = tuple[Column, Mapping[str, Column]]


def find_violations(
    df: DataFrame, id_cols: Sequence[Column | str], checks: Mapping[str, Test]
) -> DataFrame:
    """Return one row per input row and failed check, with the `id_cols`, `column_name` and details.

    Each check is a failure condition and the details to report. All checks must use the same detail names.
    Rows that pass every check are filtered out before the explode.
    """
    violations = []
    for column, (is_invalid, details) in checks.items():
        detail_cols = (value.alias(name) for name, value in details.items())
        violations.append(
            when(is_invalid, struct(lit(column).alias("column_name"), *detail_cols))
        )
    invalid_df = df.filter(
        reduce(operator.or_, (is_invalid for is_invalid, _ in checks.values()))
    )
    return invalid_df.select(*id_cols, inline(array(*violations))).filter(
        isnotnull("column_name")
    )
