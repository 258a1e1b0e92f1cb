"""Fault injection that verifies, on real storage, that the fact load recovers from a mid-batch crash."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Commit, Warehouse
from tallyhouse.streaming.deliveries import make_master_merge_task
from tallyhouse.streaming.fact_stream import FEED_TABLE, load_feed


class FaultInjectingWarehouse(Warehouse):
    """Allows a stream a set number of commits, then fails after the next files are written but before they are committed."""

    def __init__(self, spark: SparkSession, root: str, stream: str, max_commits: int):
        super().__init__(spark, root)
        self.stream = stream
        self.commits_left = max_commits

    @property
    def interrupted(self) -> bool:
        return self.commits_left < 0

    def publish(self, commit: Commit) -> None:
        if commit.action.startswith(f"{self.stream} batch"):
            self.commits_left -= 1
        if self.interrupted:
            raise InterruptedError(
                f"recovery drill: stopping before a commit of {commit.action}"
            )
        super().publish(commit)


def sales_fact_stream_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    parts: int = 3,
    stop_after: int = 1,
) -> DataFrame:
    """Load new order lines, inject a failure after `stop_after` commits, restart, and return all facts.

    Before the failure, each batch is split into `parts` commits, so even a single-file feed fails midway.
    The restart relies only on persisted state. It must preserve earlier commits, ignore the failed
    commit's files and reprocess its lines. Like any load, this job also resumes after a real interruption.
    """
    tables = TableFolder(spark, source)
    warehouse = Warehouse(spark, target)
    maintenance_tasks = [make_master_merge_task(tables, warehouse)]
    failing_warehouse = FaultInjectingWarehouse(
        spark, warehouse.root, FEED_TABLE, stop_after
    )
    try:
        load_feed(tables, failing_warehouse, maintenance_tasks, parts=parts)
    except StreamingQueryException:
        if not failing_warehouse.interrupted:
            raise
    load_feed(tables, warehouse, maintenance_tasks)
    return warehouse["sales_fact"].select(
        "line_no", "date_id", "customer_id", "product_id", "total_sales_amount"
    )
