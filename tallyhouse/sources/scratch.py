"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tallyhouse-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write an intermediate result to Parquet and read it back, by default with its own schema.

    This truncates lineage, survives executor loss, and gives the broadcast check an actual size
    instead of the original plan's estimate.
    """
    path = new_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize an intermediate result as a bucketed table, so joins and aggregations on `key` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this is best for a small number of large rows.
    The table is dropped from the catalog once opened. It is external, so its files are retained.
    """
    spark = rows.sparkSession
    table_name = f"tallyhouse_step_{uuid.uuid4().hex}"
    path = new_folder(spark, "step")
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=HadoopFileSystem(spark, path).absolute(path)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
