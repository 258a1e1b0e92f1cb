"""Distribute this library to the executors, for jobs that run Python code on them."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import new_folder

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_folder(spark, 'library')}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    sc.addPyFile(fs.absolute(path))
    _shipped_app_ids.add(sc.applicationId)
