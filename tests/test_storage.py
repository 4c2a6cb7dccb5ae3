from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from tallyward.schemas import INT, TEXT, build_schema
from tallyward.storage.keyed import AppendOnlyTable, FactTable, MergeOnReadTable
from tallyward.storage.table import Step, Table
from tallyward.storage.workspace import materialized, get_shared_folder
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_before_publishing
from tests.support.rows import create_df

SCHEMA = build_schema(key=TEXT, value=INT)


@pytest.fixture
def batch(spark):
    return lambda **values: create_df(spark, "key string, value int", values.items())


def test_failed_write_leaves_table_unchanged(warehouse, batch):
    table = warehouse.open(Table, "table", SCHEMA)
    table.append(batch(a=1))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            batch(b=2).withColumn("value", raise_error("broken row").cast("int"))
        )
    with stopped_before_publishing("table/commits"):
        table.append(batch(c=3))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, batch):
    table = warehouse.open(Table, "table", SCHEMA)
    table.replace(batch(a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert len(table.superseded_files()) == 1


def test_reader_sees_commits_from_another_writer(warehouse, batch):
    reader, writer = (warehouse.open(Table, "table", SCHEMA) for _ in range(2))
    for value in range(5):
        writer.append(batch(a=value))
        assert warehouse.read("table").count() == value + 1
    assert reader.read().count() == 5


def test_step_replay_is_idempotent_after_compaction(warehouse, batch):
    table = warehouse.open(AppendOnlyTable, "table", SCHEMA, keys=["key"])
    for position, batch_df in enumerate([batch(a=1), batch(a=2, b=2), batch(c=3)]):
        table.add_new(batch_df, Step("series", position))
    table.compact()
    assert collect_sorted_rows(table.add_new(batch(d=4), Step("series", 2))) == [
        ("c", 3)
    ]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert (len(table.read().inputFiles()), len(table.superseded_files())) == (1, 2)


def test_fact_table_deduplicates_by_id_and_source(spark, warehouse):
    table = warehouse.open(
        FactTable, "table", build_schema(id=TEXT, source=TEXT), keys=["id", "source"]
    )
    table.add_new(
        create_df(
            spark,
            "id string, source string",
            [("1", "a"), ("2", "b"), ("8", "a"), ("😀", "a")],
        )
    )
    second_batch = [("8", "a"), ("😀", "a"), ("2", "b"), ("8", "b"), ("9", "a")]
    assert collect_sorted_rows(
        table.add_new(create_df(spark, "id string, source string", second_batch))
    ) == [("8", "b"), ("9", "a")]


def test_upsert_writes_only_deltas_until_compaction_threshold_is_reached(
    warehouse, batch
):
    table = warehouse.open(MergeOnReadTable, "table", SCHEMA, keys=["key"])
    expected = {f"key{i}": i for i in range(5000)}
    table.upsert(batch(**expected))
    base_files = set(table.read().inputFiles())

    def upsert_and_compact(**changes):
        expected.update(changes)
        table.upsert(batch(**changes))
        assert dict(collect_sorted_rows(table.last_written())) == changes
        assert sorted(collect_sorted_rows(warehouse.read("table"))) == sorted(
            expected.items()
        )
        table.compact()
        assert sorted(collect_sorted_rows(warehouse.read("table"))) == sorted(
            expected.items()
        )
        return set(table.read().inputFiles())

    upsert_and_compact(key1=-1, new=1)
    files = upsert_and_compact(key1=-2, key2=-2)
    assert base_files < files and len(files - base_files) == 1
    assert (
        len(upsert_and_compact(**{f"key{i}": -i for i in range(2500)}) | base_files)
        == 2
    )


def test_compaction_produces_files_near_target_size(spark, warehouse):
    table = warehouse.open(Table, "table", SCHEMA, sort_by=["value"])
    target_bytes = 200_000
    table.append(
        spark.range(20_000, numPartitions=30).selectExpr(
            "md5(string(id)) AS key", "0 AS value"
        )
    )
    table.compact(target_bytes)
    file_sizes = [
        size
        for _, size in set(
            collect_sorted_rows(table.rows_with_files(), "file_path", "file_size")
        )
    ]
    assert table.read().distinct().count() == table.read().count() == 20_000
    assert len(file_sizes) > 1 and all(
        target_bytes / 2 < size < 2 * target_bytes for size in file_sizes
    )


def test_schema_mismatch_or_missing_table_raises(warehouse, batch):
    with pytest.raises(ValueError, match="lack the columns"):
        warehouse.open(Table, "table", SCHEMA).append(batch(a=1).drop("value"))
    with pytest.raises(ValueError, match="other columns"):
        warehouse.open(Table, "table", build_schema(key=TEXT))
    with pytest.raises(FileNotFoundError):
        warehouse.read("absent")


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark, batch):
    with materialized(batch(a=1)) as materialized_df:
        (path,) = (
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        )
        assert path.exists() and path.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_hex_hashes_compress_to_near_binary_size(spark, warehouse, root):
    warehouse.replace(
        "silver/hashes",
        spark.range(10_000).coalesce(1).selectExpr("sha2(string(id), 256) AS hash"),
    )
    assert sum(path.stat().st_size for path in root.rglob("*.parquet")) < 10_000 * 40
