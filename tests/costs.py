"""Collect shuffle metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle bytes written and the maximum number of shuffle records read by a single task."""

    shuffled_bytes: int = 0
    most_rows: int = 0


@contextmanager
def task_costs(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics that are populated when the block exits."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = ShuffleMetrics()

    def iter_stages() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return _iter_scala_seq(
            spark_context.statusStore().stageList(None, False, False, no_quantiles, [])
        )

    baseline_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in iter_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.shuffleReadRecords() > metrics.most_rows:
            tasks = _iter_scala_seq(
                spark_context.statusStore().taskList(
                    stage.stageId(), stage.attemptId(), stage.numTasks()
                )
            )
            records_read = [
                task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                for task in tasks
            ]
            metrics.most_rows = max(metrics.most_rows, *records_read)


def _iter_scala_seq(sequence) -> Iterator:
    iterator = sequence.iterator()
    while iterator.hasNext():
        yield iterator.next()
