"""Split a column of CSV text into records and fields.

`from_csv` parses a single record with a known schema and cannot distinguish empty from missing fields.
Each input file has its own header, so regular expressions are used instead. Possessive quantifiers
keep matching linear and avoid stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    when,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def extract_records(text: Column) -> Column:
    """Return all records in a file, including the header. Skips empty lines and preserves quoted line breaks."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first record in a file, or null if there are no records."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def fields(record: Column) -> Column:
    """Split a record into fields, preserving any enclosing quotes."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
