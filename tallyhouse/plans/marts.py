"""Data marts that aggregate sales for drill-downs, trends and dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, get, grouping_id, lit

from tallyhouse import schemas
from tallyhouse.functions.measures import percent_of, total
from tallyhouse.operators.calendar import ALL_DAYS
from tallyhouse.operators.dimensions import PRODUCT_LOOKUP
from tallyhouse.operators.facts import feed_fingerprint, store_sales, triage
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.star import AMOUNT, Star, sum_by
from tallyhouse.operators.windows import with_growth
from tallyhouse.sources.records import CUSTOMERS, with_lineage_columns
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import spread
from tallyhouse.sources.tables import Source, Tables, open_tables
from tallyhouse.sources.warehouse import Warehouse

MART_KEY = ["store_id", "quarter"]
DRILL_LEVELS = ["month", "season", "year", "all"]


def store_quarterly_mart_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed_id: str | None = None,
) -> DataFrame:
    """Incrementally refresh the store-quarter mart from a feed. Returns the previous, added and total sales.

    Only the first run scans the fact table, to initialize the mart. The job is idempotent: each feed is
    applied only once, and is identified by `feed_id` or, if omitted, by a fingerprint of its contents.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    idempotency_key = f"refresh mart with feed {feed_id or feed_fingerprint(tables['transaction_feed'])}"
    with warehouse.transaction("write store-quarter mart") as tx:
        if "store_quarterly_mart" not in tx:
            tx.append(
                store_quarterly_mart=Star(spark, tables).totals(
                    MART_KEY, ALL_DAYS, total_sales=AMOUNT
                )
            )
    with warehouse.transaction(idempotency_key) as tx:
        if idempotency_key not in tx.commit.marks:
            tx.replace(
                store_quarterly_mart=_merge_feed_sales(
                    tx["store_quarterly_mart"], tables
                )
            )
            tx.commit.marks[idempotency_key] = tx.commit.version
    return tx["store_quarterly_mart"]


def category_calendar_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up each category's sales and quantity to month, season, year and all-time levels in one result."""
    hierarchy = ["product_category", "year", "season", "month"]
    monthly = Star(spark, source).totals(
        hierarchy, ALL_DAYS, total_sales=AMOUNT, total_quantity="quantity"
    )
    rollup = monthly.groupingSets(
        [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)], *hierarchy
    ).agg(
        get(lit(DRILL_LEVELS), bit_count(grouping_id())).alias("drill_level"),
        total("total_sales").alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
    )
    return rollup.select(
        "product_category",
        "drill_level",
        *hierarchy[1:],
        "total_sales",
        "total_quantity",
    )


def yearly_store_supplier_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly revenue and growth by store and supplier. Rows with a null supplier are store subtotals."""
    group_cols = ["store_id", "supplier_id", "year"]
    yearly = Star(spark, source).totals(group_cols, ALL_DAYS, total_sales=AMOUNT)
    rollup = yearly.groupingSets([group_cols, ["store_id", "year"]], *group_cols).agg(
        total("total_sales").alias("total_sales")
    )
    return with_growth(rollup, ["store_id", "supplier_id"], "year", "growth_percent")


def demographic_sales_cube(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a cube of fact counts, buyer counts and sales over gender, age, occupation and city category.

    `merged_mask` has one bit per rolled-up attribute, from 8 for gender to 1 for city category. Each customer
    is in exactly one finest-grain cell, so buyer counts are additive and the cube is built from those cells alone.
    """
    group_cols = ["gender", "age", "occupation", "city_category"]
    customers = Star(spark, source).totals(
        ["customer_id", *group_cols], fact_rows=lit(1), total_purchase=AMOUNT
    )
    buyers = customers.drop("customer_id").withColumn("buyers", lit(1))
    base_cells = sum_by(buyers, ["fact_rows", "buyers", "total_purchase"])
    cube = base_cells.cube(*group_cols).agg(
        grouping_id().cast("int").alias("merged_mask"),
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("buyers").alias("buyers"),
        total("total_purchase").alias("total_purchase"),
    )
    with Warehouse(spark, target).transaction("write demographic cube") as tx:
        tx.replace(demographic_sales_cube=cube)
    return tx["demographic_sales_cube"]


def trailing_six_month_city_sales(
    spark: SparkSession, source: Source, months: int = 6
) -> DataFrame:
    """Sum purchases by city category and marital status, per month and over a rolling window of calendar months."""
    series_cols = ["city_category", "marital_status"]
    monthly = Star(spark, source).totals(
        [*series_cols, "year", "month"], ALL_DAYS, month_purchase=AMOUNT
    )
    trailing_window = (
        Window.partitionBy(*series_cols)
        .orderBy(expr("year * 12 + month"))
        .rangeBetween(1 - months, 0)
    )
    return monthly.withColumns(
        {
            "trailing_purchase": F.sum("month_purchase")
            .over(trailing_window)
            .cast(schemas.TOTAL),
            "active_months": count("*").over(trailing_window).cast("int"),
        }
    )


def product_share_of_store(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of a store's sales contributed by each product and by its supplier.

    Totals are joined back instead of windowed over products to avoid skew: one store may carry much of the catalogue.
    """
    group_cols = ["store_id", "supplier_id", "product_id"]
    products = materialize(Star(spark, source).totals(group_cols, total_sales=AMOUNT))
    suppliers = products.groupBy("store_id", "supplier_id").agg(
        total("total_sales").alias("supplier_sales")
    )
    store_sales = (
        F.sum("supplier_sales").over(Window.partitionBy("store_id")).cast(schemas.TOTAL)
    )
    return products.join(
        suppliers.withColumn("store_sales", store_sales), ["store_id", "supplier_id"]
    ).select(
        *group_cols,
        "total_sales",
        percent_of(col("total_sales"), col("store_sales")).alias(
            "product_share_percent"
        ),
        percent_of(col("supplier_sales"), col("store_sales")).alias(
            "supplier_share_percent"
        ),
    )


def _merge_feed_sales(mart: DataFrame, tables: Tables) -> DataFrame:
    """Upsert the feed's sales into the mart, adding to existing totals and inserting rows for new keys."""
    customer_sources = (
        tables["customer_dim"],
        CUSTOMERS.well_formed(tables["customer_master"]),
    )
    customers = with_lineage_columns(
        union_all(df.select("customer_id") for df in customer_sources).distinct()
    )
    triaged = triage(
        spread(tables["transaction_feed"]), customers, PRODUCT_LOOKUP.delivered(tables)
    )
    previous = mart.select(*MART_KEY, col("total_sales").alias("previous_sales"))
    added = store_sales(triaged).withColumnRenamed(AMOUNT, "added_sales")
    measure_cols = ["previous_sales", "added_sales"]
    merged = sum_by(
        previous.unionByName(added, allowMissingColumns=True), measure_cols
    ).fillna(0, measure_cols)
    return merged.withColumn(
        "total_sales", (col("previous_sales") + col("added_sales")).cast(schemas.TOTAL)
    )
