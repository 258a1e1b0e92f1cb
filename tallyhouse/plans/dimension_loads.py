"""Build dimensions from raw master data, or merge master data into existing dimensions.

`target` is the warehouse directory; if omitted, a new warehouse is created in the shared working directory.
Each job is a single commit, and malformed master rows go to `rejected_customers` or `rejected_products`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    PRODUCT_DIMENSIONS,
    STORE,
    SUPPLIER,
    Dimension,
    merge_master,
    merge_masters,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.tables import Source, open_tables, bootstrap_tables
from tallyhouse.sources.warehouse import Warehouse


def master_data_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild all dimensions atomically, and return row counts for reconciliation.

    Per dimension, each row read is rejected as malformed, loaded, or superseded by another row with the same key.
    """
    tables = open_tables(spark, source)
    with Warehouse(spark, target).transaction("load masters") as tx:
        tx.clear(
            *(table for dim in DIMENSIONS for table in (dim.table, dim.quarantine))
        )
        merge_masters(tx, tables["customer_master"], tables["product_master"])

    count = F.count("*")
    load_stats = union_all(
        tx[dim.table].agg(
            lit(dim.table).alias("dimension"),
            tables[dim.master].agg(count).scalar().alias("rows_read"),
            tx[dim.quarantine].agg(count).scalar().alias("rows_rejected"),
            count.alias("rows_loaded"),
        )
        for dim in DIMENSIONS
    )
    return load_stats.withColumn(
        "rows_superseded", expr("rows_read - rows_rejected - rows_loaded")
    )


def customer_dim_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from the first valid master row for each customer."""
    return _rebuild_dimension(spark, source, target, CUSTOMER)


def product_dim_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the product dimension from the last valid master row for each product."""
    return _rebuild_dimension(spark, source, target, PRODUCT)


def store_dim_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the store dimension, using each store's latest name in the product master."""
    return _rebuild_dimension(spark, source, target, STORE)


def supplier_dim_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the supplier dimension, using each supplier's latest name in the product master."""
    return _rebuild_dimension(spark, source, target, SUPPLIER)


def customer_dim_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert new customers from the master, and return the full dimension with new rows flagged as `inserted`."""
    return _merge_dimensions(spark, source, target, CUSTOMER)[0]


def product_side_dims_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Atomically insert new products, stores and suppliers from the master into the existing dimensions.

    Returns the members of all three dimensions as strings, with new rows flagged as `inserted`.
    """
    return union_all(
        members.select(
            lit(dim.table).alias("dimension"),
            col(dim.key).cast("string").alias("member_key"),
            col(dim.attributes[0]).alias("label"),
            "inserted",
        )
        for dim, members in zip(
            PRODUCT_DIMENSIONS,
            _merge_dimensions(spark, source, target, *PRODUCT_DIMENSIONS),
        )
    )


def _rebuild_dimension(
    spark: SparkSession, source: Source, target: str | None, dim: Dimension
) -> DataFrame:
    with Warehouse(spark, target).transaction(f"load {dim.table}") as tx:
        tx.clear(dim.table, dim.quarantine)
        merge_master(tx, open_tables(spark, source)[dim.master], dim)
    return tx[dim.table].select(*dim.schema.names)


def _merge_dimensions(
    spark: SparkSession, source: Source, target: str | None, *dimensions: Dimension
) -> list[DataFrame]:
    tables = open_tables(spark, source)
    master = dimensions[0].master
    with Warehouse(spark, target).transaction(f"merge {master}") as tx:
        bootstrap_tables(tx, tables, *(dim.table for dim in dimensions))
        existing_dims = [tx[dim.table] for dim in dimensions]
        merge_master(tx, tables[master], *dimensions)
    return [
        union_all(
            df.select(*dim.schema.names, lit(inserted).alias("inserted"))
            for df, inserted in ((existing, False), (tx.added(dim.table), True))
        )
        for dim, existing in zip(dimensions, existing_dims)
    ]
