"""DataFrame size estimation, partition tuning and micro-batch sizing."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_SETTING = "spark.tallyhouse.batchBytes"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
SPLIT_BYTES = 128 * 2**20
MIN_SPLIT_BYTES = 4 * 2**20
MIN_TASK_BYTES = 2**19
# Narrow rows expand to tens of times their compressed size when hashed and sorted.
SMALL_TASK_BYTES = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`. For stored tables it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_bytes_setting(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target task count: at least the number of shuffle partitions, even while few executors are up."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_SETTING))
    )


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Override the number of shuffle partitions within a block. A stream started in the block keeps that number."""
    previous_count = spark.conf.get(SHUFFLE_SETTING)
    spark.conf.set(SHUFFLE_SETTING, count)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_SETTING, previous_count)


def tune_partitioning(
    spark: SparkSession, stored_bytes: int, min_partitions: int
) -> None:
    """Configure a session so that task count, not task size, scales with the data. Rows roughly double in size in a shuffle."""
    spark.conf.set(
        SHUFFLE_SETTING, max(min_partitions, 2 * stored_bytes // SMALL_TASK_BYTES)
    )
    for setting in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        spark.conf.set(
            setting, min(_get_bytes_setting(spark, setting), SMALL_TASK_BYTES)
        )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch: the configured value, or one file split per task by default."""
    return int(
        spark.conf.get(BATCH_BYTES_SETTING, None)
        or SPLIT_BYTES * get_target_parallelism(spark)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores. Larger inputs are unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions, *df.columns)
        if num_partitions > 1 + size_bytes // MIN_SPLIT_BYTES
        else df
    )


def _get_bytes_setting(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp])?b?", spark.conf.get(name).strip().lower()
    ).groups("b")
    return int(number) * 1024 ** "bkmgtp".index(unit)
