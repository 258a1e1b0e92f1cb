"""Customer attribute history (SCD Type 2) and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    make_date,
    map_from_entries,
    min_by,
    posexplode,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_date,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.dates import SECONDS_PER_DAY
from tallyhouse.functions.measures import total
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.calendar import ALL_DAYS
from tallyhouse.operators.dimensions import CUSTOMER
from tallyhouse.operators.star import AMOUNT, Star
from tallyhouse.operators.windows import number_rows
from tallyhouse.sources.records import (
    CUSTOMERS,
    get_valid_records,
    get_rejected_records,
)
from tallyhouse.sources.tables import Source
from tallyhouse.sources.warehouse import Warehouse

VERSION_KEY = ["customer_id", "version_no"]


def customer_dim_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every customer, and return each version with its sales.

    The existing row is the first version. An incoming row starts a new one if its attributes changed;
    on timestamp ties, the first row is kept. A version covers [`valid_from`, `valid_to`), where null
    means unbounded. Facts are attributed to the version in effect at the start of their day (UTC).
    """
    star = Star(spark, source)
    updates = CUSTOMERS.parse(star.tables["customer_arrivals"])
    with Warehouse(spark, target).transaction("version customers") as tx:
        tx.append(
            rejected_customers=get_rejected_records(updates).subtract(
                tx["rejected_customers"]
            )
        )
        tx.replace(
            customer_versions=_versions(
                star.tables[CUSTOMER.table], get_valid_records(updates)
            )
        )
    versions = tx["customer_versions"]

    facts = star.facts(ALL_DAYS).select("customer_id", "full_date", AMOUNT)
    midnight_utc = timestamp_seconds(
        unix_date("full_date").cast("long") * SECONDS_PER_DAY
    )
    versioned_facts = as_of_join(
        facts, versions.select(*VERSION_KEY, "valid_from"), "customer_id", midnight_utc
    )
    sales = versioned_facts.groupBy("customer_id", "version.version_no").agg(
        count("*").alias("fact_rows"), total(AMOUNT).alias("total_purchase")
    )
    return versions.join(sales, VERSION_KEY, "left").fillna(
        {"fact_rows": 0, "total_purchase": 0}
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by month of first purchase.

    Each cohort has a row for every month through the latest purchase overall, including months with no activity.
    """
    purchases = Star(spark, source).totals(
        ["customer_id", "year", "month"], ALL_DAYS, spent=AMOUNT
    )
    monthly = purchases.withColumn("month", make_date("year", "month", lit(1)))
    # Both windows stay small: the first has one row per month for each customer, the second one per cohort month.
    with_cohort = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    activity = struct(
        count("*").alias("customers"), total("spent").alias("spent")
    ).alias("activity")
    by_month = with_cohort.groupBy("cohort_month", "month").agg(activity)
    cohorts = by_month.groupBy("cohort_month").agg(
        map_from_entries(collect_list(struct("month", "activity"))).alias("by_month"),
        F.max(F.max("month")).over(Window.partitionBy()).alias("latest"),
    )
    months = posexplode(expr("sequence(cohort_month, latest, INTERVAL 1 MONTH)")).alias(
        "months_since", "month"
    )
    initial, current = (
        try_element_at("by_month", month) for month in ("cohort_month", "month")
    )
    active = coalesce(current["customers"], lit(0))
    return cohorts.select("*", months).select(
        "cohort_month",
        "months_since",
        initial["customers"].alias("cohort_customers"),
        active.alias("active_customers"),
        ((100 * active).cast(DecimalType(18)) / initial["customers"])
        .cast(DecimalType(5, 2))
        .alias("retention_percent"),
        coalesce(current["spent"], lit(0)).alias("total_purchase"),
    )


def _versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions using self-joins on row number, since a skewed customer could overload a window."""
    state = struct(*CUSTOMER.attributes).alias("state")
    by_timestamp = updates.groupBy("customer_id", col("arrived_at").alias("valid_from"))
    deduplicated = by_timestamp.agg(min_by(state, "line_no").alias("state"))
    states = deduplicated.unionByName(
        existing.select("customer_id", state), allowMissingColumns=True
    )
    numbered = number_rows(states, "customer_id", ["valid_from"], "state_no")
    previous_states = numbered.selectExpr(
        "customer_id", "state_no + 1 AS state_no", "state AS previous"
    )
    changes = numbered.join(
        previous_states, ["customer_id", "state_no"], "left"
    ).filter("NOT state <=> previous")

    versions = number_rows(
        changes.drop("state_no", "previous"),
        "customer_id",
        ["valid_from"],
        "version_no",
    )
    next_versions = versions.selectExpr(
        "customer_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    end_dated = versions.join(next_versions, VERSION_KEY, "left")
    return end_dated.select(
        "customer_id",
        col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
    )
