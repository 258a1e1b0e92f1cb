"""Data marts that are updated incrementally with every micro-batch.

Late data is never dropped, so there are no watermarks. Each job resumes from its checkpoint in the
`target` warehouse and returns the current mart once the input is exhausted. If the trigger interval
`every` is set, it runs continuously instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    desc,
    expr,
    isnotnull,
    lit,
    when,
    year,
)

from tallyhouse import schemas
from tallyhouse.functions.dates import to_utc_date, truncate_to_utc_hour
from tallyhouse.functions.measures import mean
from tallyhouse.functions.parsing import as_date
from tallyhouse.operators.calendar import (
    ALL_DAYS,
    DEFAULT_CALENDAR,
    get_calendar_period,
)
from tallyhouse.operators.facts import store_sales, triage, consume_new_facts
from tallyhouse.operators.joins import lookup_join_on, build_pushdown_filter
from tallyhouse.operators.merges import (
    compute_changelog,
    replay_changelog,
    net_changes,
    upsert,
    upsert_monthly_sums,
    upsert_sums,
)
from tallyhouse.operators.star import AMOUNT, Star, sum_by
from tallyhouse.operators.windows import top_per_group
from tallyhouse.plans.reports import SPIKE_FACTOR, TOP_N
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.deliveries import make_master_merge_task
from tallyhouse.streaming.fact_stream import FEED_TABLE, load_feed
from tallyhouse.streaming.runner import with_partition_tuning, run_stream

# State is only one row per hour, and each task partially aggregates its lines before the shuffle.
HOURLY_STATE_PARTITIONS = 8


def stream_feed_freshness(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track feed freshness: per arrival hour, count the lines that arrived after or before their order date."""
    warehouse = Warehouse(spark, target)
    day = col("day")
    delay = col("delay")
    lines = (
        TableFolder(spark, source)
        .stream(FEED_TABLE)
        .withColumn("day", as_date(col("order_date")))
    )
    delays = lines.withColumn(
        "delay",
        when(
            DEFAULT_CALENDAR.holds(day), date_diff(to_utc_date(col("arrived_at")), day)
        ),
    )
    hourly_stats = delays.groupBy(
        truncate_to_utc_hour(col("arrived_at")).alias("hour_start")
    ).agg(
        count("*").alias("lines_in"),
        count_if(delay.isNull()).alias("undated_lines"),
        count_if(delay > 0).alias("late_lines"),
        count_if(delay < 0).alias("future_lines"),
        F.max(delay).alias("max_delay_days"),
    )
    run_stream(
        hourly_stats,
        warehouse,
        "feed_freshness",
        _upsert_feed_freshness,
        every,
        HOURLY_STATE_PARTITIONS,
    )
    return warehouse["feed_freshness"]


def stream_store_quarterly_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate fact counts and sales by store and quarter across all years, directly from the raw lines."""
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    master_task = make_master_merge_task(tables, warehouse)
    run_stream(
        tables.stream(FEED_TABLE),
        warehouse,
        "store_quarter_totals",
        _upsert_store_sales,
        every,
        chores=[master_task],
    )
    snapshot = warehouse.snapshot()
    store_totals = snapshot["store_quarter_totals"].join(
        snapshot["store_dim"], "store_id"
    )
    return store_totals.select(
        "store_id", "store_name", "quarter", "fact_rows", "total_sales"
    )


def stream_top_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    top: int = TOP_N,
) -> DataFrame:
    """Maintain a ranking of the top products by revenue per month and day type as facts are appended.

    A product return can drop a product out of the ranking, so totals are kept for all products.
    Each batch rewrites and re-ranks only the affected months.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)

    def refresh_ranking(tx: Transaction, facts: DataFrame) -> None:
        star = Star(
            spark,
            {"sales_fact": facts, "product_dim": tables["product_dim"]},
            get_calendar_period(tx),
        )
        update_ranking(tx, star, "product_month_totals", "top_products", top)

    run_stream(
        _stream_product_sales(tables),
        warehouse,
        "top_products",
        refresh_ranking,
        every=every,
    )
    return warehouse["top_products"]


def stream_spike_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    factor: int = SPIKE_FACTOR,
) -> DataFrame:
    """Flag days on which a product's sales exceed `factor` times its mean over earlier days of the year.

    A late-arriving fact changes the mean for all later days, so each batch re-evaluates every affected
    product and year, which may add, update or retract alerts. A batch writes only its own daily totals
    and these alert changes, which go to the `spike_alert_changes` changelog.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)

    def refresh_alerts(tx: Transaction, facts: DataFrame) -> None:
        # The stream's input splits may be large, so rebalance the rows before aggregating.
        update_alerts(
            tx,
            facts.hint("rebalance", "product_id", "date_id"),
            tables["product_dim"],
            factor,
        )

    run_stream(
        _stream_product_sales(tables),
        warehouse,
        "spike_alerts",
        with_partition_tuning(refresh_alerts, "product_day_totals"),
        every,
    )
    return replay_changelog(warehouse["spike_alert_changes"])


def feed_to_live_ranking(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    top: int = TOP_N,
) -> DataFrame:
    """Load order lines and update the product ranking in the same commits, so the ranking never lags the load.

    `live_ranking` tracks which facts it has processed, and first catches up on any loaded by other jobs.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)

    def refresh_ranking(tx: Transaction) -> None:
        if (facts := consume_new_facts(tx, "live_ranking")) is not None:
            star = Star(
                spark,
                {"sales_fact": facts, "product_dim": tx["product_dim"]},
                get_calendar_period(tx),
            )
            update_ranking(tx, star, "live_month_totals", "live_ranking", top)

    load_feed(
        tables,
        warehouse,
        [make_master_merge_task(tables, warehouse)],
        every,
        derive=refresh_ranking,
    )
    return warehouse["live_ranking"]


def update_ranking(
    tx: Transaction, new_facts: Star, totals_table: str, ranking_table: str, top: int
) -> None:
    """Add new facts to the monthly totals in `totals_table` and re-rank the affected months in `ranking_table`."""
    group_keys = ["year", "month", "day_type"]
    month_id = expr("year * 100 + month")
    batch_totals = materialize(
        new_facts.totals([*group_keys, "product_id"], ALL_DAYS, total_revenue=AMOUNT)
    )
    affected_months = upsert_monthly_sums(
        tx, totals_table, batch_totals, ["total_revenue"], month_id
    )
    order_by = [desc("total_revenue"), "product_id"]
    ranked = top_per_group(
        tx.partitions(totals_table, "month_id", affected_months),
        group_keys,
        order_by,
        top,
        "product_rank",
    )
    tx.replace(
        **{
            ranking_table: tx[ranking_table]
            .filter(~month_id.isin(affected_months))
            .unionByName(ranked)
        }
    )


def update_alerts(
    tx: Transaction, facts: DataFrame, products: DataFrame, factor: int
) -> None:
    """Append the daily totals of new facts to `product_day_totals` and write alert changes to the changelog."""
    star = Star(
        tx.spark,
        {"sales_fact": facts.filter(isnotnull(AMOUNT)), "product_dim": products},
        get_calendar_period(tx),
    )
    batch_totals = materialize(
        star.totals(["product_id", "full_date", "year"], ALL_DAYS, daily_sales=AMOUNT)
    )
    tx.append_partitions("product_day_totals", batch_totals, "year")
    affected_keys = materialize(batch_totals.select("product_id", "year").distinct())
    years = affected_keys.agg(collect_set("year")).first()[0]
    product_filter = build_pushdown_filter(affected_keys, "product_id")

    def read_affected_rows(table: str) -> DataFrame:
        rows = (
            tx.partitions(table, "year", years)
            .filter(product_filter)
            .withColumn("year", year("full_date"))
        )
        return lookup_join_on(
            rows, affected_keys, *affected_keys.columns, how="left_semi"
        )

    sum_daily_sales = partial(sum_by, measures=["daily_sales"])
    updated_alerts = _detect_spikes(
        sum_daily_sales(read_affected_rows("product_day_totals")), factor
    )
    existing_alerts = replay_changelog(read_affected_rows("spike_alert_changes"))
    tx.append_partitions(
        "spike_alert_changes",
        compute_changelog(existing_alerts, updated_alerts),
        "year",
    )
    tx.fold("product_day_totals", sum_daily_sales)
    tx.fold("spike_alert_changes", net_changes)


def _stream_product_sales(tables: TableFolder) -> DataFrame:
    """Stream sales facts, pruning columns here because projections in a batch step aren't pushed down to the scan."""
    return tables.stream("sales_fact").select("date_id", "product_id", AMOUNT)


def _upsert_feed_freshness(tx: Transaction, changed: DataFrame) -> None:
    upsert(tx, "feed_freshness", changed, ["hour_start"])


def _upsert_store_sales(tx: Transaction, lines: DataFrame) -> None:
    sales = store_sales(
        triage(lines, tx["customer_dim"], tx["product_lookup"], get_calendar_period(tx))
    )
    increments = sales.withColumnRenamed(AMOUNT, "total_sales").withColumn(
        "fact_rows", lit(1)
    )
    upsert_sums(tx, "store_quarter_totals", increments, ["fact_rows", "total_sales"])


def _detect_spikes(daily_totals: DataFrame, factor: int) -> DataFrame:
    window = (
        Window.partitionBy("product_id", "year")
        .orderBy("full_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sales = F.sum("daily_sales").over(window).cast(schemas.TOTAL)
    prior_days = count("*").over(window)
    with_baseline = daily_totals.withColumns(
        {
            "earlier_days": prior_days.cast("int"),
            "earlier_avg": mean(prior_sales, prior_days, schemas.MEAN_TOTAL),
        }
    )
    return with_baseline.filter(col("daily_sales") > factor * col("earlier_avg"))
