"""Maintenance tasks that merge incoming master data between the feed's micro-batches.

All available dimension updates are merged before a batch of lines is loaded. Each record keeps its
arrival timestamp, so a line's result depends on the timestamps in the data rather than on how rows
are split across files and batches. The feed itself is never copied or sorted.
"""

from collections.abc import Sequence

from tallyhouse.operators.calendar import DEFAULT_CALENDAR, Period
from tallyhouse.operators.dimensions import merge_masters
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import BatchStep, MaintenanceTask, run_stream

MASTER_TABLES = ("customer_master", "product_master")


def run_on_path_change(
    warehouse: Warehouse, paths: Sequence[str], task: MaintenanceTask
) -> MaintenanceTask:
    """Wrap `task` so that it runs on the first call, and afterwards only when one of `paths` has changed."""
    last_fingerprints = None

    def run_if_changed() -> None:
        nonlocal last_fingerprints
        fingerprints = [
            HadoopFileSystem(warehouse.spark, path).stamp(path) for path in paths
        ]
        if fingerprints != last_fingerprints:
            task()
            last_fingerprints = fingerprints

    return run_if_changed


def make_master_merge_task(
    tables: TableFolder, warehouse: Warehouse, period: Period = DEFAULT_CALENDAR
) -> MaintenanceTask:
    """Create a task that merges both master tables, so that later lines join to current dimension rows and prices."""

    def merge_master_tables() -> None:
        with warehouse.transaction("merge masters") as tx:
            merge_masters(tx, *(tables[name] for name in MASTER_TABLES), period)

    return run_on_path_change(
        warehouse, [tables.path(name) for name in MASTER_TABLES], merge_master_tables
    )


def make_arrival_merge_task(
    tables: TableFolder, warehouse: Warehouse, name: str, merge: BatchStep
) -> MaintenanceTask:
    """Create a task that stages a table's new files in bounded batches, then calls `merge` on all staged rows.

    Rows in the files are unordered, so the first row per key is known only after all files have been read.
    """
    staging_table = f"new_{name}"

    def stage_and_merge() -> None:
        run_stream(
            tables.stream(name),
            warehouse,
            name,
            lambda tx, rows: tx.append(**{staging_table: rows}),
        )
        with warehouse.transaction(f"merge {name}") as tx:
            if tx.folders(staging_table):
                merge(tx, tx[staging_table])
                tx.clear(staging_table)

    return run_on_path_change(warehouse, [tables.path(name)], stage_and_merge)
