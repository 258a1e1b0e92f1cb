"""Definitions of the three raw record kinds and their parsing into typed columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tallyhouse import schemas
from tallyhouse.functions.parsing import as_code, as_id, as_int, as_price, as_years


@dataclass(frozen=True)
class RecordKind:
    """A raw record format. A record is valid if every field in `readers` parses; other fields remain strings."""

    name: str
    fields: list[str]
    csv_header: list[str]
    readers: Mapping[str, Callable[[Column], Column]]

    def parse(self, df: DataFrame) -> DataFrame:
        """Return every row with its lineage columns, typed fields, `raw` fields and a rejection `reason` (null if valid)."""
        columns = [
            self.readers[name](col(name)).alias(name) if name in self.readers else name
            for name in self.fields
        ]
        reason = coalesce(
            *[when(isnull(name), f"parse:{name}") for name in self.readers]
        )
        parsed_df = with_lineage_columns(df).select(
            *schemas.LINEAGE_FIELDS.names, *columns, struct(*self.fields).alias("raw")
        )
        return parsed_df.withColumn("reason", reason)

    def well_formed(self, df: DataFrame) -> DataFrame:
        """Parse raw rows and return the lineage columns and typed fields of the valid ones."""
        return get_valid_records(self.parse(df))


def with_lineage_columns(df: DataFrame) -> DataFrame:
    """Add any missing lineage columns as nulls."""
    missing_fields = [
        field for field in schemas.LINEAGE_FIELDS if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed_df.filter(isnull("reason")).drop("raw", "reason")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that failed to parse, in the quarantine schema."""
    return parsed_df.filter(isnotnull("reason")).select(
        *schemas.LINEAGE_FIELDS.names, "reason", "raw"
    )


# `csv_header` lists the source column names in the same order as `fields`.
CUSTOMERS = RecordKind(
    name="customers",
    fields=schemas.CUSTOMER_FIELDS.names,
    csv_header=[
        "Customer_ID",
        "Gender",
        "Age",
        "Occupation",
        "City_Category",
        "Stay_In_Current_City_Years",
        "Marital_Status",
    ],
    readers={
        "customer_id": as_id,
        "stay_in_current_city_years": as_years,
        "marital_status": as_int,
    },
)
PRODUCTS = RecordKind(
    name="products",
    fields=schemas.PRODUCT_FIELDS.names,
    csv_header=[
        "Product_ID",
        "Product_Category",
        "price$",
        "storeID",
        "storeName",
        "supplierID",
        "supplierName",
    ],
    readers={
        "product_id": as_code,
        "price": as_price,
        "store_id": as_id,
        "supplier_id": as_id,
    },
)
LINES = RecordKind(
    name="transactions",
    fields=schemas.LINE_FIELDS.names,
    csv_header=["orderID", "date", "Customer_ID", "Product_ID", "quantity"],
    readers={"order_id": as_id, "customer_id": as_id, "quantity": as_int},
)
RECORD_KINDS = (CUSTOMERS, PRODUCTS, LINES)
