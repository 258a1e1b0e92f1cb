"""Tests for streaming jobs under crashes, restarts and any arrival order of lines and customers."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.dimensions import merge_customer_arrivals
from tallyhouse.operators.facts import LINE_TABLES, load_lines, retry_pending
from tallyhouse.plans.dimension_loads import customer_dim_merge
from tallyhouse.plans.exports import sales_fact_compaction
from tallyhouse.plans.fact_loads import pending_redrive, sales_fact_batch_load
from tallyhouse.plans.reports import top_products_by_month_day_type
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sql_definitions import load_job_sql
from tallyhouse.streaming import (
    continuous,
    customers,
    fact_stream,
    live_marts,
    recovery,
)
from tallyhouse.streaming.bounded_wait import BoundedWait
from tallyhouse.streaming.deliveries import make_master_merge_task
from tallyhouse.streaming.runner import run_stream
from tests.compare import assert_same_rows, run_duckdb_query
from tests.costs import task_costs
from tests.rows import at, customer, write_input_files, fact, line, product, values


@pytest.fixture
def crash_once(monkeypatch):
    """Fail the second batch of a stream once, just before or just after its commit."""
    original_publish = Warehouse.publish

    def inject_failure(after_commit):
        def failing_publish(warehouse, commit):
            if not commit.action.endswith("batch 1"):
                return original_publish(warehouse, commit)
            monkeypatch.setattr(Warehouse, "publish", original_publish)
            if after_commit:
                original_publish(warehouse, commit)
            raise OSError("power cut")

        monkeypatch.setattr(Warehouse, "publish", failing_publish)

    return inject_failure


@pytest.fixture
def masters(source):
    write_input_files(
        source, customer_master=[customer(1)], product_master=[product(1)]
    )
    return source


def test_restart_job_orphans_one_uncommitted_batch_and_resumes_on_rerun(
    spark, masters, target
):
    write_input_files(
        masters, transaction_feed=[line(line_no) for line_no in range(40)]
    )
    assert values(
        recovery.sales_fact_stream_restart(spark, masters, target), "line_no"
    ) == list(range(40))
    warehouse = Warehouse(spark, target)
    committed_folders = warehouse.snapshot().folders("sales_fact")
    assert len(committed_folders) == 3
    assert [folder.split("/")[-2] for folder in warehouse.unused_folders()] == [
        "arrival_audit",
        "lines",
    ]

    write_input_files(masters, transaction_feed=[line(40)])
    assert values(
        recovery.sales_fact_stream_restart(spark, masters, target), "line_no"
    ) == list(range(41))
    assert warehouse.snapshot().folders("sales_fact")[:3] == committed_folders


@pytest.mark.parametrize("by_another_job", [False, True])
def test_pending_lines_load_when_customer_arrives_between_batches(
    spark, masters, target, one_file_per_batch, monkeypatch, by_another_job
):
    original_publish = Warehouse.publish

    def publish_and_add_customer(warehouse, commit):
        original_publish(warehouse, commit)
        if commit.action.endswith("batch 0") and by_another_job:
            new_customer_df = TableFolder(spark, masters)["customer_master"].replace(
                "1", "8", "customer_id"
            )
            customer_dim_merge(spark, {"customer_master": new_customer_df}, target)
        elif commit.action.endswith("batch 0"):
            write_input_files(masters, customer_master=[customer(2, "8")])

    monkeypatch.setattr(Warehouse, "publish", publish_and_add_customer)
    for line_no in range(3):
        write_input_files(
            masters, transaction_feed=[line(line_no, "8"), line(10 + line_no, "9")]
        )
    assert values(
        fact_stream.sales_fact_stream_load(spark, masters, target), "line_no"
    ) == [0, 1, 2]
    assert values(Warehouse(spark, target)["pending_lines"], "line_no") == [10, 11, 12]


def test_running_stream_loads_pending_lines_while_feed_is_idle(spark, masters, target):
    write_input_files(
        masters, transaction_feed=[line(1), line(2, "8")], customer_arrivals=[]
    )
    warehouse = Warehouse(spark, target)

    def wait_for_facts(expected):
        deadline = time.monotonic() + 180
        while values(warehouse["sales_fact"], "line_no") != expected:
            assert time.monotonic() < deadline and not load_future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        load_future = pool.submit(
            customers.late_customer_stream_load, spark, masters, target, "1 second"
        )
        try:
            wait_for_facts([1])
            write_input_files(
                masters, customer_arrivals=[customer(1, "8", arrived_at=at(hours=1))]
            )
            wait_for_facts([1, 2])
        finally:
            for query in spark.streams.active:
                query.stop()
        assert values(load_future.result(), "line_no", "matched_at") == [
            (1, at(minutes=1)),
            (2, at(hours=1)),
        ]


def test_backlog_is_not_rewritten_when_new_customers_match_no_pending_lines(
    spark, masters, target
):
    def load_and_list_folders():
        customers.late_customer_stream_load(spark, masters, target)
        return [
            Warehouse(spark, target).snapshot().folders(table) for table in LINE_TABLES
        ]

    write_input_files(
        masters, transaction_feed=[line(1), line(2, "8")], customer_arrivals=[]
    )
    initial_folders = load_and_list_folders()
    write_input_files(masters, customer_arrivals=[customer(1, "7")])
    assert load_and_list_folders() == initial_folders


@pytest.mark.parametrize(
    "order",
    ["load audit rank redrive compact", "rank redrive load", "audit compact redrive"],
)
def test_ranking_and_audit_match_facts_regardless_of_job_order(
    spark, source, target, order
):
    write_input_files(
        source,
        customer_master=[customer(1)],
        customer_arrivals=[customer(1, "8")],
        product_master=[product(1), product(2, "B")],
        transaction_feed=[
            line(1),
            line(2, "8", "B", quantity="4"),
            line(3, "9"),
            line(4, quantity="x"),
        ],
    )
    jobs = {
        "load": fact_stream.sales_fact_stream_load,
        "audit": fact_stream.stream_load_audit,
        "rank": live_marts.feed_to_live_ranking,
        "redrive": pending_redrive,
        "compact": lambda *_: sales_fact_compaction(spark, target, target),
    }
    for name in order.split():
        jobs[name](spark, source, target)
    write_input_files(source, transaction_feed=[line(5)])
    columns = ["month", "day_type", "product_id", "total_revenue"]
    ranking = values(jobs["rank"](spark, source, target), *columns)
    assert ranking == values(top_products_by_month_day_type(spark, target), *columns)
    assert ranking == [(3, "Weekday", "A", 5), (3, "Weekday", "B", 10)]
    assert values(jobs["audit"](spark, source, target)) == [
        (at().date(), 5, 2, 2, 1, 2)
    ]


def test_continuous_load_resumes_and_preserves_existing_facts(
    spark, odd_folder, target, small_batches, crash_once
):
    job = continuous.continuous_warehouse_load
    existing_facts_df = TableFolder(spark, odd_folder)["sales_fact"]
    crash_once(False)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, odd_folder, target)
    lines_df = job(spark, odd_folder, target)
    assert_same_rows(
        lines_df.drop("sales_id"),
        run_duckdb_query(load_job_sql(job, "line_outcomes_without_ids"), odd_folder),
    )
    sales_ids = values(existing_facts_df, "sales_id") + values(
        lines_df.filter("outcome = 'fact'"), "sales_id"
    )
    assert (
        sales_ids
        == sorted(set(sales_ids))
        == values(Warehouse(spark, target)["sales_fact"], "sales_id")
    )


def test_line_uses_price_in_effect_at_arrival_time(spark, masters):
    changes = [(1, "3", 20), (2, "4", 20), (0, "5", 30)]
    write_input_files(
        masters,
        product_arrivals=[
            product(line_no, price=price, arrived_at=at(minutes=minute))
            for line_no, price, minute in changes
        ],
        transaction_feed=[line(19), line(20), line(29), line(31)],
    )
    prices = values(
        continuous.stream_price_changes(spark, masters),
        "line_no",
        "unit_price",
        "price_since",
    )
    assert prices == [
        (19, 2.5, None),
        (20, 4, at(minutes=20)),
        (29, 4, at(minutes=20)),
        (31, 5, at(minutes=30)),
    ]


def test_long_running_stream_compacts_small_folders(
    spark, masters, target, one_file_per_batch, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse.FOLD_AFTER", 2)
    for line_no in range(5):
        write_input_files(
            masters,
            transaction_feed=[
                line(line_no),
                line(10 + line_no, order_date="2019-01-01"),
            ],
        )
    ranking_df = live_marts.feed_to_live_ranking(spark, masters, target)
    assert values(ranking_df, "year", "total_revenue") == [(2019, 12.5), (2020, 12.5)]
    snapshot = Warehouse(spark, target).snapshot()
    assert len(snapshot.folders("sales_fact")) == 4
    assert values(snapshot.partitions("sales_fact", "year", [2020]), "line_no") == list(
        range(5)
    )


def test_full_reload_reprocesses_feed(spark, masters, target):
    write_input_files(masters, transaction_feed=[line(1), line(2, "8")])
    first_result = values(fact_stream.warehouse_full_reload(spark, masters, target))
    assert ("sales_fact", 1, 2.5) in first_result
    assert (
        values(fact_stream.warehouse_full_reload(spark, masters, target))
        == first_result
    )


def test_running_stream_fails_when_warehouse_is_reloaded(
    spark, masters, target, one_file_per_batch
):
    for line_no in range(2):
        write_input_files(masters, transaction_feed=[line(line_no)])
    stream_df = TableFolder(spark, masters).stream("transaction_feed")
    with pytest.raises(StreamingQueryException, match="was reloaded"):
        run_stream(
            stream_df, Warehouse(spark, target), "lines", lambda tx, _: tx.reset()
        )


def test_missing_checkpoint_is_detected(spark, masters, target):
    write_input_files(masters, transaction_feed=[line(1)])
    with Warehouse(spark, target).transaction("an earlier batch") as tx:
        tx.commit.marks[fact_stream.FEED_TABLE] = 5
    with pytest.raises(StreamingQueryException, match="behind the warehouse"):
        fact_stream.sales_fact_stream_load(spark, masters, target)


def test_new_file_with_old_modification_time_is_loaded(spark, masters, target):
    write_input_files(masters, transaction_feed=[line(1)])
    os.utime(f"{masters}/transaction_feed.parquet/part-0.parquet")
    fact_stream.sales_fact_stream_load(spark, masters, target)
    write_input_files(masters, transaction_feed=[line(2)])
    assert values(
        fact_stream.sales_fact_stream_load(spark, masters, target), "line_no"
    ) == [1, 2]


def test_small_batches_join_dimensions_too_large_to_broadcast(spark, source, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "12k"})
    write_input_files(
        source,
        customer_master=[customer(key, str(key)) for key in range(10, 30_000)],
        product_master=[product(key, f"P{key}") for key in range(30_000)],
        customer_arrivals=[
            customer(key, str(key), arrived_at=at(hours=key)) for key in (8, 10)
        ],
        transaction_feed=[
            line(1, "10", "P1"),
            line(2, "8", "P2"),
            line(3, "9", "P1"),
            line(4, "11", "unknown"),
        ],
    )
    assert values(
        customers.late_customer_stream_load(spark, source), "line_no", "waited"
    ) == [(1, False), (2, True)]


def test_restart_ingests_new_files_and_new_customers(spark, masters, target):
    def run_load():
        return values(
            fact_stream.sales_fact_stream_load(spark, masters, target), "line_no"
        )

    write_input_files(masters, transaction_feed=[line(1), line(2, "8")])
    assert run_load() == run_load() == [1]
    write_input_files(
        masters, transaction_feed=[line(3)], customer_master=[customer(2, "8")]
    )
    assert run_load() == [1, 2, 3]


@pytest.mark.parametrize("lines_first, at_once", [(True, 1), (False, 1), (True, 2)])
def test_late_customer_matches_are_independent_of_stream_interleaving(
    spark, masters, target, lines_first, at_once
):
    write_input_files(
        masters,
        transaction_feed=[line(1), line(2, "8"), line(90, "8"), line(3, "9")],
        customer_arrivals=[
            customer(1, "8", arrived_at=at(hours=2)),
            customer(2, "8", arrived_at=at(hours=1)),
        ],
    )
    tables = TableFolder(spark, masters)
    warehouse = Warehouse(spark, target)
    make_master_merge_task(tables, warehouse)()

    def process_customer_batch(tx, arrivals_df):
        merge_customer_arrivals(tx, arrivals_df)
        retry_pending(tx)

    steps = [
        ("transaction_feed", load_lines),
        ("customer_arrivals", process_customer_batch),
    ]
    with ThreadPoolExecutor(at_once) as pool:
        ordered_steps = steps if lines_first else reversed(steps)
        for future in [
            pool.submit(run_stream, tables.stream(table), warehouse, table, step)
            for table, step in ordered_steps
        ]:
            future.result()
    matched_rows = values(
        warehouse["sales_fact"], "line_no", "coalesce(waited_until, arrived_at)"
    )
    assert matched_rows == [(1, at(minutes=1)), (2, at(hours=1)), (90, at(minutes=90))]
    assert values(warehouse["pending_lines"], "line_no") == [3]


def test_lines_expire_only_after_customer_stream_passes_their_deadline(
    spark, source, target
):
    write_input_files(
        source,
        transaction_feed=[line(0, "7"), line(1, "8"), line(2, "9")],
        customer_arrivals=[
            customer(key, str(key), arrived_at=at(hours=24, minutes=1))
            for key in (5, 8)
        ],
    )
    tables = TableFolder(spark, source)
    bounded_wait = BoundedWait(timedelta(hours=24))
    with Warehouse(spark, target).transaction("steps") as tx:
        bounded_wait.take_lines(tx, tables["transaction_feed"])
        bounded_wait.take_customers(
            tx, tables["customer_arrivals"].filter("line_no = 5")
        )
        assert values(tx["expired_lines"], "raw.customer_id") == ["7"]
        assert values(tx["waiting_lines"], "line_no") == [1, 2]
        bounded_wait.take_customers(
            tx, tables["customer_arrivals"].filter("line_no = 8")
        )
        assert values(tx["matched_lines"], "line_no", "status", "wait_micros") == [
            (1, "waited", 86_400_000_000)
        ]
        bounded_wait.close(tx)
        assert values(tx["expired_lines"], "line_no") == [0, 2]
        assert tx["waiting_lines"].isEmpty()


def test_late_fact_retracts_alert_and_writes_only_changed_rows(spark, source, target):
    sales = [
        ("1", "A", 20200102),
        ("3", "A", 20200203),
        ("1", "B", 20200102),
        ("3", "B", 20200203),
    ]
    products = [{"product_id": key} for key in "AB"]
    write_input_files(
        source,
        product_dim=products,
        sales_fact=[fact(sales_id, *sale) for sales_id, sale in enumerate(sales)],
    )
    assert values(
        live_marts.stream_spike_alerts(spark, source, target), "product_id"
    ) == ["A", "B"]
    write_input_files(source, sales_fact=[fact(9, "2", "A", 20200101)])
    assert values(
        live_marts.stream_spike_alerts(spark, source, target), "product_id"
    ) == ["B"]
    snapshot = Warehouse(spark, target).snapshot()
    assert values(
        snapshot.added("product_day_totals"), "product_id", "daily_sales"
    ) == [("A", 2)]
    assert values(snapshot.added("spike_alert_changes"), "product_id", "change") == [
        ("A", -1)
    ]


def test_sales_return_changes_top_product_and_rewrites_only_affected_month(
    spark, source, target
):
    def refresh_top_products():
        return values(
            live_marts.stream_top_products(spark, source, target, top=1),
            "month",
            "product_id",
        )

    products = [{"product_id": key} for key in "AB"]
    write_input_files(
        source,
        product_dim=products,
        sales_fact=[fact(1, "5"), fact(2, "4", "B"), fact(3, date_id=20200406)],
    )
    assert refresh_top_products() == [(3, "A"), (4, "A")]
    write_input_files(source, sales_fact=[fact(4, "-2")])
    assert refresh_top_products() == [(3, "B"), (4, "A")]
    assert values(
        Warehouse(spark, target).snapshot().added("product_month_totals"), "month"
    ) == [3, 3]


def test_incremental_customer_insert_processes_only_new_files(spark, source, target):
    def run_insert():
        return values(
            customers.stream_customer_dim_insert(spark, source, target),
            "customer_id",
            "line_no",
        )

    write_input_files(
        source, customer_dim=[], customer_arrivals=[customer(1, "7"), customer(2, "x")]
    )
    assert run_insert() == [(7, 1)]
    write_input_files(
        source, customer_arrivals=[customer(4, "7"), customer(3, "8"), customer(2, "x")]
    )
    assert run_insert() == [(7, 1), (8, 3)]
    assert values(Warehouse(spark, target)["rejected_customers"], "line_no") == [2]


def test_spike_detection_splits_large_batch_into_small_tasks(
    spark, source, small_tasks
):
    product_ids = [f"P{i}" for i in range(2000)]
    write_input_files(source, product_dim=[{"product_id": key} for key in product_ids])
    for day in range(1, 25):
        write_input_files(
            source,
            sales_fact=[
                fact(0, "3" if day == 24 else "1", key, 20200100 + day)
                for key in product_ids
            ],
        )
    with task_costs(spark) as metrics:
        assert live_marts.stream_spike_alerts(spark, source).count() == 2000
    assert metrics.most_rows < 24 * 2000 / 4
