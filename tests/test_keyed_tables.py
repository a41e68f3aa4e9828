"""Tests for keyed table upserts, compaction, and the distinct-row index."""

import math
import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from loadwright.plans.facts import upsert_resent_orders
from loadwright.plans.housekeeping import compact_table
from loadwright.storage import buckets, keyed, tables
from loadwright.storage.compaction import compact
from loadwright.storage.distinct_index import DistinctIndex
from loadwright.storage.records import RecordLog
from loadwright.storage.warehouse import Warehouse
from tests.support import assert_rows, create_df, get_physical_plan, write_tables

PAIRS = "`the key` string, n int"


@pytest.fixture
def warehouse(spark, tmp_path, many_buckets):
    return Warehouse(spark, str(tmp_path / "ware[house] {1}%20+'"))


def test_upserts_match_dict_model_and_delta_merges_keep_large_base(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_FOLDERS", 6)
    rng = random.Random(1)
    table = warehouse.keyed_table("pairs", ["the key"])
    model = {str(key): [0] for key in range(9_000)} | {None: [1, 1]}

    def to_rows(values_by_key):
        return [
            (key, value) for key, values in values_by_key.items() for value in values
        ]

    table.open(create_df(spark, PAIRS, to_rows(model)))
    initial_df = table.read()
    base_files = set(table.read().inputFiles())
    for step in range(8):
        changes = {
            str(rng.randrange(-9, 9)): [step] * rng.randint(1, 2) for _ in range(5)
        }
        table.update(create_df(spark, PAIRS, to_rows(changes)), str(step))
        model |= changes
    table.update(create_df(spark, PAIRS, []), "nothing")
    assert len(table.loads) <= 6 and base_files < set(table.read().inputFiles())
    for df in (table.read(), table.read_bucketed(), warehouse.table("pairs").read()):
        assert_rows(df, to_rows(model))

    table.compact()
    assert (
        len(table.loads) == 1 and table.has_applied("7") and initial_df.count() == 9_002
    )
    assert_rows(table.read(), to_rows(model))
    assert spark.catalog.listTables("default") == []


def test_failed_or_null_key_update_leaves_table_unchanged(spark, warehouse):
    table = warehouse.keyed_table("pairs", ["the key"])
    table.open(create_df(spark, PAIRS, [("a", 1), (None, 2)]), pin=True)
    with pytest.raises(PySparkException):
        table.update(
            spark.range(1).selectExpr("'a' `the key`", "int(raise_error('lost')) n"),
            "1",
        )
    with pytest.raises(ValueError, match="without a key"):
        table.update(create_df(spark, PAIRS, [(None, 3)]), "1")
    assert not table.has_applied("1")

    table.update(create_df(spark, PAIRS, [("a", 4)]), "1")
    table.compact()
    table.remove_own_superseded()
    assert_rows(table.read(), [("a", 4), (None, 2)])
    assert_rows(table.read_opening(), [("a", 1), (None, 2)])


def test_null_keys_do_not_cause_partition_skew(spark, warehouse):
    table = warehouse.keyed_table("pairs", ["the key"])
    range_df = spark.range(900, numPartitions=6)
    initial_df = range_df.selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS `the key`", "0 AS n"
    )
    table.open(initial_df, row_count="count(*)")
    assert table.measures["row_count"] == 900
    table.update(create_df(spark, PAIRS, [("1", 5)]), "1")
    expected = [(key, 5 if key == "1" else 0) for key, _ in initial_df.collect()]

    for _ in ("as updated", "as compacted"):
        assert_rows(table.read(), expected)
        key_partitions = (
            table.read().selectExpr("`the key`", "spark_partition_id()").collect()
        )
        assert (
            max(
                Counter(
                    partition for key, partition in key_partitions if key is None
                ).values()
            )
            <= 200
        )
        table.compact()


def test_bucket_count_scales_up_for_large_batch(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 10_000)
    table = Warehouse(spark).keyed_table("numbers", ["id"])
    table.open(spark.range(-5, 5))
    assert table.buckets.count == 2
    table.update(table.deal(spark.range(20_000)), "large")
    assert table.buckets.count == len(table.read_last_update().inputFiles()) == 8
    assert table.read().count() == 20_005


def test_existing_snapshot_table_is_migrated_to_keyed_table(spark, warehouse):
    warehouse.table("pairs").replace(create_df(spark, "`the key` string", [("old",)]))
    table = warehouse.keyed_table("pairs", ["the key"])
    table.open(create_df(spark, PAIRS, [("ignored", 1)]))
    assert_rows(table.read(), [("old", None)])


def test_upsert_writes_only_resent_orders(spark, data_dir, tmp_path, warehouse):
    sent_orders = [(1, number) for number in range(5_000)] + [
        (2, n) for n in range(0, 5_000, 50)
    ]
    rows = [
        {
            "row_id": row_id,
            "load_date": date(2024, month, 1),
            "order_number": str(number),
        }
        for row_id, (month, number) in enumerate(sent_orders)
    ]
    input_dir = write_tables(tmp_path / "in", data_dir, stg_sales=rows)
    orders_df = upsert_resent_orders(spark, input_dir, warehouse.folder)
    assert_rows(
        orders_df.selectExpr("month(last_load_date)"), [(1,)] * 4_900 + [(2,)] * 100
    )
    assert (
        warehouse.keyed_table("orders", ["order_number"]).read_last_update().count()
        == 100
    )
    assert spark.read.parquet(f"{tmp_path}/ware*/orders/2*").count() == 5_100


@pytest.fixture
def piled_up(spark, warehouse):
    table = warehouse.load_table("log")
    range_df = spark.range(100, numPartitions=4)
    table.put_each(range_df, (range_df.id % 3).cast("string"))
    table.put(
        spark.range(100, 140, numPartitions=1).selectExpr("id", "'new' AS note"),
        "a/b: 1%",
    )
    table.put(spark.range(0), "nothing")
    return table


def assert_compact(table, max_rows):
    sizes = Counter(
        row[0] for row in table.read().selectExpr("input_file_name()").collect()
    )
    assert max(sizes.values()) <= max_rows and len(sizes) <= 2 * math.ceil(
        sizes.total() / max_rows
    )
    assert compact(table, max_rows)["rows_written"] == 0


@pytest.mark.parametrize("max_rows", [7, 30, 1_000])
def test_compaction_preserves_rows_and_keeps_loads_rerunnable(
    spark, piled_up, max_rows
):
    before_df = piled_up.read()
    counts = compact(piled_up, max_rows)
    assert (counts["files_before"], counts["rows_before"], counts["rows_after"]) == (
        13,
        140,
        140,
    )
    assert counts["files_after"] == math.ceil(140 / max_rows)
    assert_rows(piled_up.read(), before_df)
    assert_rows(piled_up.read("1".__eq__), before_df.filter("id < 100 AND id % 3 = 1"))
    assert_compact(piled_up, max_rows)

    piled_up.put(spark.range(500, 505), "0")
    expected = before_df.filter("id >= 100 OR id % 3 > 0").collect()
    expected += [(number, None) for number in range(500, 505)]
    assert_rows(piled_up.read(), expected)
    rows_written = compact(piled_up, max_rows)["rows_written"]
    assert rows_written == (len(expected) if max_rows == 1_000 else 5)
    assert_rows(piled_up.read(), expected)
    assert_compact(piled_up, max_rows)


def test_interrupted_compaction_is_recoverable(spark, warehouse, piled_up, monkeypatch):
    rows = piled_up.read().collect()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(RecordLog, "append", None)
        compact(piled_up, 50)
    assert_rows(piled_up.read(), rows)
    assert_rows(
        compact_table(spark, warehouse.folder, "log", 1_000).drop("data_file"), rows
    )
    assert warehouse.reports.latest("log compaction")["files_after"] == 1
    assert piled_up.superseded() == []


def test_folders_from_other_runs_are_reported_not_deleted(
    spark, warehouse, piled_up, monkeypatch
):
    monkeypatch.setattr(tables, "_own_folders", {})
    compact_table(spark, warehouse.folder, "log")
    removable = warehouse.reports.latest("log compaction")["removable"]
    assert len(removable) == 2 and all(Path(folder).exists() for folder in removable)


def test_compaction_requires_load_table_and_handles_empty_table(spark, warehouse):
    warehouse.table("whole").replace(spark.range(9))
    with pytest.raises(ValueError, match="load by load"):
        compact_table(spark, warehouse.folder, "whole")
    warehouse.load_table("empty").put(spark.range(0), "nothing")
    assert compact_table(spark, warehouse.folder, "empty").isEmpty()


def test_distinct_count_stays_exact_and_shuffles_only_new_rows(spark, warehouse):
    table = warehouse.table("silver")
    rng = random.Random(2)
    seen = set()
    for load_id in range(4):
        rows = [tuple(rng.choices(["a", "A", "", None], k=2)) for _ in range(6)]
        seen = {*seen, *rows} if load_id != 3 else set(rows)
        draft = table.draft(create_df(spark, "x string, y string", rows))
        table.publish(draft, str(load_id), extends=0 < load_id < 3)
        index = DistinctIndex(table, ["x", "y"])
        assert index.count() == index.count() == len(seen)
    *_, plan_tail = get_physical_plan(index.unseen(["3"])).split("FileScan", 1)
    assert "Bucketed: true" in plan_tail and "Exchange" not in plan_tail
