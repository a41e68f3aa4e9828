from types import SimpleNamespace

import pytest

from loadwright.storage import scratch
from loadwright.storage.warehouse import Warehouse
from tests.support import assert_rows, create_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware[house] 1"))


def test_draft_is_invisible_until_published_and_readers_keep_their_snapshot(
    spark, warehouse
):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(spark.range(2), "first: 1/2")
    draft = table.draft(table.read().selectExpr("id + 10 AS id"), highest="max(id)")
    assert_rows(table.read(), [(0,), (1,)])

    table.publish(draft, "second")
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(snapshot_df, [(0,), (1,)])
    assert table.measures == {"row_count": 2, "highest": 11}
    assert table.has_applied("first: 1/2") and not table.has_applied("1/2")
    (superseded_path,) = table.superseded()
    assert_rows(
        scratch.read_parquet(spark, snapshot_df.schema, superseded_path), snapshot_df
    )


def test_reload_preserves_schema_and_replace_overwrites_it(spark, warehouse):
    table = warehouse.table("things")
    table.reload(create_df(spark, "a long, b string", [(1, "x")]))
    new_schema_df = create_df(spark, "c string, a int", [("y", 2)])
    assert table.reload(new_schema_df).dtypes == [("a", "bigint"), ("b", "string")]
    assert_rows(table.read(), [(2, None)])
    assert table.replace(new_schema_df).dtypes == new_schema_df.dtypes


def test_put_is_idempotent_and_allows_new_columns(spark, warehouse):
    table = warehouse.load_table("log")
    table.put(spark.range(0), "nothing")
    assert table.read().isEmpty()
    table.put(spark.range(1), "007")
    for _ in range(2):
        table.put(create_df(spark, "note string, id long", [("new", 5)]), "7")
    assert_rows(table.read(), [(0, None), (5, "new")])
    assert_rows(table.read(lambda load_id: load_id == "007"), [(0, None)])


def test_loads_written_together_can_be_replaced_individually(spark, warehouse):
    table = warehouse.load_table("facts")
    initial_df = create_df(
        spark, "name string, n int", [("a/1", 1), ("b: 2%", 1), ("c", 1)]
    )
    table.put_each(initial_df, initial_df.name)
    update_df = create_df(spark, "name string, n int", [("b: 2%", 2)])
    table.put_each(update_df, update_df.name, replacing=["c"])
    assert_rows(table.read(), [("a/1", 1), ("b: 2%", 2)])
    assert table.superseded() == []


def test_table_name_does_not_allow_path_traversal(warehouse):
    assert "/" not in warehouse.path("gold_../../etc").removeprefix(
        warehouse.folder + "/"
    )


def test_materialize_writes_to_shared_folder(spark):
    (file_path,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file_path


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
