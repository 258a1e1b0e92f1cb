"""Apply each micro-batch of a stream to the warehouse exactly once."""

import threading
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tallyhouse.sources.sizes import (
    estimate_size_bytes,
    tune_partitioning,
    get_target_parallelism,
    shuffle_partitions,
    spread,
)
from tallyhouse.sources.warehouse import Transaction, Warehouse

BatchStep = Callable[[Transaction, DataFrame], object]
MaintenanceTask = Callable[[], object]

IDLE_SECONDS = 5


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply: BatchStep,
    every: str | None = None,
    state_partitions: int | None = None,
    chores: Sequence[MaintenanceTask] = (),
    parts: int = 1,
) -> None:
    """Call `apply` on each batch until the input is exhausted, or indefinitely at trigger interval `every` ('1 minute').

    Writes made by `apply` are committed atomically with the batch ID, keyed by the stream's `name`.
    After a failure, Spark replays the last batch, which is skipped if it was already committed.
    Calling this again with the same name resumes from the checkpoint.

    `chores` are maintenance tasks that run at startup, before each batch, and periodically while idle.
    A file stream reads at least one whole file per batch; `parts` splits each batch into that many commits.

    For streaming aggregations, `apply` receives the updated rows. If the state is small, set
    `state_partitions` to avoid creating a state store for each of the cluster's shuffle partitions.
    """
    generation = warehouse.snapshot().commit.generation
    maintenance_lock = threading.Lock()
    partial_batch_key = f"{name} parts done"

    def run_maintenance() -> None:
        with maintenance_lock:
            for task in chores:
                task()

    def commit_part(batch: DataFrame, batch_id: int) -> bool:
        """Commit the next part and return whether more remain. A partially committed batch keeps its part count."""
        with warehouse.transaction(f"{name} batch {batch_id}") as tx:
            progress = tx.commit.marks
            if tx.commit.generation != generation:
                raise RuntimeError(
                    f"the warehouse was reloaded while the stream {name} was running"
                )
            if batch_id < progress.get(name, -1):
                raise RuntimeError(
                    f"the checkpoint of {name} is behind the warehouse, which has batch {progress[name]}"
                )
            if batch_id == progress.get(name):
                # Stateful operators only save their state when the batch is consumed.
                batch.write.format("noop").mode("append").save()
                return False
            part_index, num_parts = progress.pop(partial_batch_key, (0, parts))
            apply(
                tx,
                spread(
                    batch.filter(
                        pmod(xxhash64(*batch.columns), num_parts) == part_index
                    )
                    if num_parts > 1
                    else batch
                ),
            )
            progress.update(
                {partial_batch_key: [part_index + 1, num_parts]}
                if part_index + 1 < num_parts
                else {name: batch_id}
            )
            for table in tx.commit.folders:
                tx.fold(table)
        return partial_batch_key in progress

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        run_maintenance()
        while commit_part(batch, batch_id):
            pass

    run_maintenance()
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.stream_folder(name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with (
        shuffle_partitions(stream.sparkSession, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = writer.start()
    try:
        while every and not query.awaitTermination(IDLE_SECONDS):
            run_maintenance()
        query.awaitTermination()
    finally:
        query.stop()


def with_partition_tuning(apply: BatchStep, *history_tables: str) -> BatchStep:
    """Wrap `apply` to tune partitioning to the combined size of the batch and the `history_tables` it reads.

    The step runs in the stream's cloned session, so other jobs' settings are unaffected.
    """

    def run_tuned_step(tx: Transaction, batch: DataFrame) -> object:
        tx.spark = batch.sparkSession
        history_bytes = sum(
            estimate_size_bytes(tx[table])
            for table in history_tables
            if tx.folders(table)
        )
        tune_partitioning(
            tx.spark,
            estimate_size_bytes(batch) + history_bytes,
            get_target_parallelism(tx.warehouse.spark),
        )
        return apply(tx, batch)

    return run_tuned_step
