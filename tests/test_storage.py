import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldrx import storage
from fieldrx.sinks.keyed_table import KeyedTable
from tests.support import spark_conf, values

SCHEMA = "key STRING, amount BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=3)


def rows(table, **amounts):
    return table.spark.createDataFrame(amounts.items(), SCHEMA).coalesce(1)


def test_accumulate_is_idempotent_and_compacts_batches(table):
    assert values(table.read()) == []
    for batch_id in ["1", "2", "2", "a/b-1", "1", "3", "4"]:
        table.accumulate(batch_id, rows(table, shared=1, **{batch_id: 7}))
    assert values(table.read()) == [
        *[(batch_id, 7) for batch_id in ("1", "2", "3", "4", "a/b-1")],
        ("shared", 5),
    ]
    assert len(table.unused_folders()) == 3


def test_deleted_key_stays_deleted_until_reinserted(table):
    table.upsert("1", rows(table, a=1, b=2, c=3))
    table.upsert("2", rows(table, a=5), replacing=rows(table, a=0, b=0))
    assert values(table.read()) == [("a", 5), ("c", 3)]
    table.accumulate("3", rows(table, b=1))
    table.upsert("4", rows(table), replacing=rows(table, c=0))
    assert values(table.read()) == [("a", 5), ("b", 1)]
    table.replace("5", rows(table, z=0))
    assert values(table.read()) == [("z", 0)]


def test_failed_batch_leaves_table_unchanged(table):
    table.upsert("1", rows(table, a=1))
    failing_batch = rows(table, a=2).withColumn(
        "amount", F.raise_error("disk full").cast("long")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert("2", failing_batch)
    assert values(table.read()) == [("a", 1)]
    table.upsert("2", rows(table, a=2))
    assert values(table.read()) == [("a", 2)]


def test_output_folder_defaults_to_unique_path_in_checkpoint_dir(spark, tmp_path):
    with spark_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with spark_conf(spark, {storage.CHECKPOINT_DIR: str(tmp_path)}):
            assert storage.resolve_output_folder(spark).startswith(str(tmp_path))
            assert storage.resolve_output_folder(
                spark
            ) != storage.resolve_output_folder(spark)


@pytest.fixture
def without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_DIR", "spark.fieldrx.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)


def test_local_session_falls_back_to_default_checkpoint_dir(
    spark, without_shared_folder
):
    assert storage.checkpoint(spark.range(3)).count() == 3


def test_cluster_requires_shared_checkpoint_dir(
    spark, without_shared_folder, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.checkpoint(spark.range(3))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage.create_text(spark, f"{tmp_path}/note", "först")
    with pytest.raises(FileExistsError):
        storage.create_text(spark, f"{tmp_path}/note", "second")
    assert storage.read_text(spark, f"{tmp_path}/note") == "först"
    assert storage.list_names(spark, str(tmp_path)) == ["note"]
