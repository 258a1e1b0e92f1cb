"""Look up input tables by name in a directory of Parquet tables, a warehouse or a mapping of DataFrames."""

import os
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.sizes import get_max_batch_bytes
from tallyhouse.sources.warehouse import Transaction, Warehouse


class Tables(Protocol):
    """Any object that maps a table name to a DataFrame, such as a dict or a warehouse snapshot."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


Source = str | Tables


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Stream a file, or the files that land in a directory, in place and with a byte limit per micro-batch."""
    if not HadoopFileSystem(spark, path).is_folder(path):
        # The file stream source requires a directory or a glob, so wrap the file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    options["maxBytesPerTrigger"] = get_max_batch_bytes(spark)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.load(
        path, file_format, schema, maxFileAge="36500d", **options
    )


class TableFolder:
    """A directory that stores each input table as `<name>.parquet`, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return read_file_stream(
            self.spark, self.path(table), "parquet", INPUT_TABLES[table]
        )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a source to its tables. A warehouse is pinned to its latest commit."""
    if isinstance(source, Warehouse):
        return source.snapshot()
    if not isinstance(source, str | os.PathLike):
        return source
    warehouse = Warehouse(spark, os.fspath(source))
    return warehouse.snapshot() if warehouse.version else TableFolder(spark, source)


def bootstrap_tables(tx: Transaction, tables: Tables, *names: str) -> None:
    """Add the named tables to the warehouse if they don't exist yet. Parquet data is registered in place."""
    for name in names:
        if name in tx:
            continue
        if isinstance(tables, TableFolder):
            tx.adopt(name, tables.path(name))
        else:
            tx.append(**{name: tables[name]})
