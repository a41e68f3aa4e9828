import re
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException

from loadwright.operators.dimensions import DimensionSpec, scd1, scd2
from loadwright.plans import dimensions
from loadwright.plans.model import CUSTOMER, EMPLOYEE
from loadwright.plans.stored_dimensions import StoredDimension
from loadwright.sources.tables import read_table
from loadwright.storage.warehouse import Warehouse
from tests import dimension_model as by_hand
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    read_table_rows,
    write_tables,
)

PERSON = DimensionSpec("key", "id", ("city",))
VERSIONS = (
    "key long, id string, city string, current_flag int, start_date date, end_date date"
)
LOADS = [
    (dimensions.load_dim_customer, CUSTOMER, "type 1"),
    (dimensions.load_dim_employee_scd0, EMPLOYEE, "type 0"),
    (dimensions.load_dim_employee_scd1, EMPLOYEE, "type 1"),
    (dimensions.load_dim_employee_scd2, EMPLOYEE, "type 2"),
    (dimensions.load_dim_employee_scd2_any_version, EMPLOYEE, "type 2 legacy"),
]


def january(day):
    return date(2024, 1, day)


def merge_into(initial_df, batch_df, merge):
    dimension = StoredDimension(Warehouse(initial_df.sparkSession), "people", PERSON)
    dimension.open(initial_df)
    dimension.apply("first", batch_df, merge)
    return dimension.read()


@pytest.mark.parametrize(("job", "shape", "kind"), LOADS)
def test_load_matches_row_by_row_merge(spark, any_data_dir, job, shape, kind):
    entity = "customer" if shape is CUSTOMER else "employee"
    expected = by_hand.opened(read_table_rows(any_data_dir, f"dim_{entity}"), shape)
    if shape is EMPLOYEE and not kind.startswith("type 2"):
        expected = [row for row in expected if row["current_flag"] == 1]
    batches = by_hand.group_by(
        read_table_rows(any_data_dir, f"ods_{entity}s"), "loaded_at"
    )
    for loaded_at in sorted(batches):
        by_hand.merge(expected, batches[loaded_at], shape, kind, loaded_at.date())

    dimension_df = job(spark, any_data_dir)
    by_hand.assert_valid_surrogate_keys(dimension_df, shape)
    actual_df = dimension_df.drop(shape.surrogate_key)
    assert_rows(actual_df, by_hand.select_columns(expected, actual_df.columns))


@pytest.mark.parametrize("job", [job for job, *_ in LOADS])
def test_load_is_idempotent(spark, data_dir, tmp_path, job):
    ods_rows = [
        {
            "customer_account_number": key,
            "employee_id": key,
            "city": city,
            "loaded_at": loaded_at,
        }
        for key, city, loaded_at in [
            ("A", "Oslo", datetime(2024, 1, 1)),
            ("A", "Rome", datetime(2024, 1, 2)),
            ("B", None, datetime(2024, 1, 2)),
        ]
    ]
    tables = {"ods_customers": ods_rows, "ods_employees": ods_rows}
    input_dir = write_tables(
        tmp_path / "in", data_dir, dim_customer=[], dim_employee=[], **tables
    )
    first_run_rows = job(spark, input_dir, str(tmp_path / "warehouse")).collect()
    assert len(first_run_rows) >= 2
    assert_rows(job(spark, input_dir, str(tmp_path / "warehouse")), first_run_rows)


def test_scd2_same_day_change_overwrites_current_version(spark):
    dimension_df = create_df(spark, VERSIONS, [(1, "A", "Oslo", 1, january(5), None)])
    batch_df = create_df(spark, "id string, city string", [("A", None), (None, "Rome")])
    merged_df = merge_into(dimension_df, batch_df, partial(scd2, as_of=january(5)))
    assert_rows(merged_df, [(1, "A", None, 1, january(5), None)])


def test_failed_merge_preserves_previous_state(spark):
    dimension = StoredDimension(Warehouse(spark), "people", PERSON)
    dimension.open(
        create_df(spark, "key long, id string, city string", [(1, "0", "Oslo")])
    )
    city_expr = "if(id = 0, 'Rome', raise_error('lost')) AS city"
    failing_df = spark.range(2).selectExpr("string(id) AS id", city_expr)
    with pytest.raises(PySparkException):
        dimension.apply("first", failing_df, scd1)
    assert_rows(dimension.table.read(), [(1, "0", "Oslo")])

    dimension.apply(
        "first", create_df(spark, "id string, city string", [("0", "Rome")]), scd1
    )
    assert_rows(dimension.table.read(), [(1, "0", "Rome")])


@pytest.mark.parametrize("merge", [scd1, partial(scd2, as_of=january(9))])
def test_merge_joins_once_and_shuffles_only_batch(spark, data_dir, many_buckets, merge):
    dimension = StoredDimension(Warehouse(spark), "staff", EMPLOYEE)
    dimension.open(read_table(spark, data_dir, "dim_employee"))
    batch_df = read_table(spark, data_dir, "ods_employees")
    dimension.apply("earlier", batch_df.filter("hash(employee_id) > 0"), merge)
    nodes = get_physical_plan(dimension.changes(batch_df, merge)).splitlines()
    (join_index,) = (index for index, node in enumerate(nodes) if "Join" in node)
    # The batch is the left side of the join, so its plan nodes are prefixed with a colon.
    other_nodes = nodes[:join_index] + [
        node for node in nodes[join_index:] if not re.match(" +:", node)
    ]
    assert "Bucketed: true" in other_nodes[-1] and not any(
        "Exchange" in node for node in other_nodes
    )


def test_merge_writes_only_changed_members(spark):
    dimension = StoredDimension(Warehouse(spark), "people", PERSON)
    df = spark.range(5_000).selectExpr(
        "id AS key", "string(id) AS id", "'Oslo' AS city"
    )
    dimension.open(df)
    dimension.apply(
        "all", df.selectExpr("id", "if(key % 50 = 0, 'Rome', city) AS city"), scd1
    )
    assert dimension.table.measures["rows_written"] == 100
    assert_rows(
        dimension.read().groupBy("city").count(), [("Oslo", 4_900), ("Rome", 100)]
    )


def test_scd1_rejects_out_of_order_load(spark, data_dir, tmp_path):
    def load(city, day):
        rows = [
            {
                "customer_account_number": "A",
                "city": city,
                "loaded_at": datetime(2024, 1, day),
            }
        ]
        input_dir = write_tables(
            tmp_path / city, data_dir, dim_customer=[], ods_customers=rows
        )
        return dimensions.load_dim_customer(
            spark, input_dir, str(tmp_path / "warehouse")
        )

    load("New", 2)
    with pytest.raises(ValueError, match="too late"):
        load("Old", 1)
    assert_rows(load("New", 2).select("city"), [("New",)])
