from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedmart.session import configure, materialize, get_shared_dir
from feedmart.sources import folders
from feedmart.sources.warehouse import NULL_PARTITION, Warehouse, partition_by_date
from tests.tables import files, create_df, rows

TABLE_SCHEMA = "day date, value int"
FIRST, SECOND = date(2026, 6, 1), date(2026, 6, 2)


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path / "a warehouse").table(
        "days", TABLE_SCHEMA, partition_by_date("day")
    )


def test_table_reads_as_empty_before_first_write(spark, table):
    assert (
        table.read().dtypes == [("day", "date"), ("value", "int")]
        and rows(table.read()) == []
    )
    table.replace(create_df(spark, [(FIRST, 1), (None, 2)], TABLE_SCHEMA))
    assert table.partitions() == {str(FIRST), NULL_PARTITION}
    assert rows(table.read([NULL_PARTITION])) == [(None, 2)]


def test_replace_overwrites_all_existing_rows(spark, table):
    table.replace(create_df(spark, [(FIRST, 1), (SECOND, 2)], TABLE_SCHEMA))
    table.replace(create_df(spark, [(SECOND, 3)], TABLE_SCHEMA))
    assert rows(table.read()) == [(SECOND, 3)]
    table.replace(create_df(spark, [], TABLE_SCHEMA))
    assert rows(table.read()) == []


def test_replace_partitions_leaves_other_partitions_unchanged(spark, table):
    table.replace(create_df(spark, [(FIRST, 1), (SECOND, 2)], TABLE_SCHEMA))
    partition_dir = Path(table.path.removeprefix("file:"), f"day={FIRST}")
    files_before = files(partition_dir)
    assert table.replace_partitions(create_df(spark, [(SECOND, 3)], TABLE_SCHEMA)) == {
        str(SECOND)
    }
    assert rows(table.read()) == [(FIRST, 1), (SECOND, 3)]
    assert files_before and files(partition_dir) == files_before


def test_partial_write_failure_leaves_table_unchanged(spark, warehouse):
    table = Warehouse(spark, warehouse).table(
        "days", TABLE_SCHEMA, partition_by_date("day", regroup=False)
    )
    table.replace(create_df(spark, [(FIRST, 1)], TABLE_SCHEMA))
    failing_col = (
        F.when(F.col("id") < 39, F.col("id"))
        .otherwise(F.raise_error("the last task fails"))
        .cast("int")
    )
    with pytest.raises(Exception, match="the last task fails"):
        table.replace(
            spark.range(0, 40, 1, 40).select(
                F.lit(FIRST).alias("day"), failing_col.alias("value")
            )
        )
    assert rows(table.read()) == [(FIRST, 1)]


def test_atomic_table_exposes_only_published_versions(spark, warehouse, monkeypatch):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    table = Warehouse(spark, warehouse).atomic_table("days", TABLE_SCHEMA)
    published_rows = []
    for new_rows in ([(FIRST, 1)], [(FIRST, 2), (SECOND, 2)], [], [(None, 4)]):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(folders, "touch", simulate_crash)
            table.replace(create_df(spark, [(FIRST, -1)], TABLE_SCHEMA))
        previous_snapshot_df = table.read()
        assert rows(table.replace(create_df(spark, new_rows, TABLE_SCHEMA))) == new_rows
        assert rows(previous_snapshot_df) == published_rows
        published_rows = new_rows


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 1, 1):
        table.append(create_df(spark, [(FIRST, batch_id)], TABLE_SCHEMA), batch_id)
    assert rows(table.read()) == [(FIRST, 0), (FIRST, 1)]


def test_checkpoints_and_default_warehouses_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(shared_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(shared_dir).glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )
    assert (
        Warehouse(spark).root.startswith(f"file:{shared_dir}/")
        and Warehouse(spark).root != Warehouse(spark).root
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_session_config_overrides_defaults(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    configure(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "256"
