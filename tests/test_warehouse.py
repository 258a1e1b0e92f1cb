import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tallyhouse.sources.scratch import materialize, get_checkpoint_dir
from tallyhouse.sources.warehouse import Warehouse
from tests.rows import values


@pytest.fixture
def warehouse(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.transaction("first") as tx:
        tx.append(numbers=spark.range(2))
    return warehouse


def test_writes_are_invisible_until_commit(spark, warehouse):
    with warehouse.transaction("second") as tx:
        tx.append(numbers=spark.range(2, 3))
        assert values(tx["numbers"]) == [0, 1, 2]
        assert values(warehouse["numbers"]) == [0, 1]
    assert values(warehouse["numbers"]) == [0, 1, 2]
    assert values(warehouse.snapshot().added("numbers")) == [2]


def test_failed_write_aborts_entire_transaction(spark, warehouse):
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="disk full"), warehouse.transaction(
        "second"
    ) as tx:
        tx.replace(numbers=spark.range(5, 6), others=failing_df)
    assert values(warehouse["numbers"]) == [0, 1]
    assert "others" not in warehouse.snapshot()


def test_snapshot_remains_readable_after_table_is_replaced(spark, warehouse):
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction("second") as tx:
        tx.replace(numbers=tx["numbers"].selectExpr("id + 10 AS id"))
    assert values(old_snapshot["numbers"]) == [0, 1]
    assert values(warehouse["numbers"]) == [10, 11]
    assert warehouse.unused_folders(keep=2) == []
    assert warehouse.unused_folders(keep=1) == [
        warehouse.path(folder) for folder in old_snapshot.folders("numbers")
    ]


def test_unused_folders_excludes_open_transaction_writes(spark, warehouse):
    with warehouse.transaction("second") as tx:
        tx.append(numbers=spark.range(1))
        assert warehouse.unused_folders(keep=1) == []


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse, target):
    with pytest.raises(FileExistsError), warehouse.transaction("slow") as slow_tx:
        slow_tx.clear("numbers")
        with Warehouse(spark, target).transaction("fast") as fast_tx:
            fast_tx.append(numbers=spark.range(2, 3))
    assert values(warehouse["numbers"]) == [0, 1, 2]
    assert values(warehouse.history(), "version", "action") == [
        (1, "first"),
        (2, "fast"),
    ]


def test_empty_transaction_creates_no_commit(warehouse):
    with warehouse.transaction("nothing"):
        pass
    assert warehouse.version == 1


def test_copied_warehouse_reads_its_own_files(spark, warehouse, target, tmp_path):
    warehouse_copy = Warehouse(spark, str(shutil.copytree(target, tmp_path / "copy")))
    assert values(warehouse_copy["numbers"]) == [0, 1]
    assert all("/copy/" in file for file in warehouse_copy["numbers"].inputFiles())


def test_only_specified_partitions_are_replaced(spark, warehouse):
    stores_df = spark.range(3).selectExpr(
        "id AS store_id", "'old' AS store_name", "id AS part"
    )
    with warehouse.transaction("partitions") as tx:
        tx.replace_partitions("store_dim", stores_df, "part")
        renamed_df = stores_df.filter("part = 1").withColumn("store_name", lit("new"))
        tx.replace_partitions("store_dim", renamed_df, "part", [1, 2])
    assert values(warehouse["store_dim"]) == [(0, "old"), (1, "new")]
    assert values(tx.partitions("store_dim", "part", [0])) == [(0, "old")]


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in Warehouse(spark).root


def unconfigured_session(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_session(master))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = unconfigured_session("local[2]")
    get_checkpoint_dir(session)
    assert (
        Path(session.sparkContext.setCheckpointDir.call_args.args[0]).parent == tmp_path
    )
