"""Tests for out-of-order loads and late-arriving dimension keys."""

import random
from datetime import date, datetime

import pytest

from loadwright.operators.backdating import contradicted_members
from loadwright.operators.dimensions import DimensionSpec
from loadwright.plain_sql import load_statement
from loadwright.plans import stored_dimensions
from loadwright.plans.gold_history import GoldHistoryDimension, compute_changed_versions
from loadwright.plans.late_keys import resolve_late_fact_keys
from loadwright.plans.medallion import as_dimension
from loadwright.plans.model import CUSTOMER, EMPLOYEE
from loadwright.plans.stored_dimensions import Scd2Dimension, with_opening_key
from loadwright.storage.warehouse import Warehouse
from tests import dimension_model as by_hand
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    query,
    read_table_rows,
)

PERSON = DimensionSpec("key", "id", ("city",))
VERSIONS = (
    "key long, id string, city string, current_flag int, start_date date, end_date date"
)
BATCH = "id string, city string, loaded_at timestamp_ntz"
TIMES = [datetime(2024, 1, day) for day in (5, 6, 8, 11)]
TIMES.insert(2, TIMES[1].replace(microsecond=500))


@pytest.mark.parametrize(
    ("arrivals", "last_start", "overwrites"),
    [
        ((4, 0, 2, 3, 1), 4, False),
        ((1, 3, 2, 4, 0), 4, True),
        ((4, 3, 2, 1, 0), 12, True),
    ],
)
def test_scd2_history_is_order_independent(
    spark, many_buckets, arrivals, last_start, overwrites
):
    rng = random.Random(arrivals[0])
    cities = ["Oslo", "Oslo", "Rome", None]
    member_ids = [None, *map(str, range(150))]
    initial_rows = [
        {
            "key": key,
            "id": rng.choice(member_ids),
            "city": rng.choice(cities),
            "current_flag": rng.choice([1, 1, 0]),
            "start_date": date(2024, 1, rng.randint(1, last_start)),
            "end_date": rng.choice([None, date(2024, 1, 2)]),
        }
        for key in range(1, 160)
    ]
    batches = [
        [
            {"id": member_id, "city": rng.choice(cities), "loaded_at": ts}
            for member_id in sampled_ids
        ]
        for ts, sampled_ids in zip(
            TIMES, (rng.choices(member_ids, k=170) for _ in TIMES)
        )
    ]
    dimension = Scd2Dimension(Warehouse(spark), "people", PERSON)
    assigned_keys = {}
    dimension.open(with_opening_key(create_df(spark, VERSIONS, initial_rows), PERSON))

    for count, batch_index in enumerate(arrivals, start=1):
        dimension.merge(
            create_df(spark, BATCH, batches[batch_index] + batches[arrivals[0]])
        )
        expected = by_hand.opened(initial_rows, PERSON)
        for index in sorted(arrivals[:count]):
            by_hand.merge(
                expected, batches[index], PERSON, "type 2", TIMES[index].date()
            )
        rows = dimension.read().collect()
        assert_rows(
            [row[1:] for row in rows],
            by_hand.select_columns(expected, rows[0].__fields__[1:]),
        )
        assert (
            dimension.row_count()
            == len(rows)
            == len({row.key for row in rows} - {None})
        )
        assert all(row.opening_key in (None, row.key) for row in rows)
        for row in (row for row in rows if row.opening_key is None):
            member_id, day = assigned_keys.setdefault(row.key, (row.id, row.start_date))
            assert member_id == row.id and row.start_date <= day <= (
                row.end_date or day
            )
        if not overwrites:
            assert assigned_keys.keys() <= {row.key for row in rows}


def gold_versions(spark, shape=DimensionSpec("surrogate_key", "id", ("city",))):
    dimension = GoldHistoryDimension(Warehouse(spark), "people", shape)
    empty_df = create_df(spark, "id string, city string", []).toDF(
        *shape.member_columns
    )
    dimension.open(as_dimension(empty_df, TIMES[0]))
    return dimension


def dated_versions(spark):
    dimension = Scd2Dimension(Warehouse(spark), "people", PERSON)
    dimension.open(create_df(spark, VERSIONS, []))
    return dimension


def assert_single_join_shuffles_only_batch(df):
    plan = get_physical_plan(df)
    before, _, after = plan.rpartition("Exchange")
    assert (
        plan.count("Join") == 1
        and "Exchange" not in before
        and "Bucketed: true" in after
    )


@pytest.mark.parametrize(("opened", "twins"), [(dated_versions, 0), (gold_versions, 1)])
def test_late_full_extract_rebuilds_only_conflicting_members(
    spark, monkeypatch, opened, twins
):
    def make_extract(loaded_at, moved_ids):
        return [
            (str(n), "Rome" if n in moved_ids else None, loaded_at) for n in range(500)
        ]

    def spy(*args):
        members_df = contradicted_members(*args)
        assert_single_join_shuffles_only_batch(members_df)
        rebuilt_ids.extend(int(row.id) for row in members_df.collect())
        return members_df

    dimension, rebuilt_ids = opened(spark), []
    monkeypatch.setattr(stored_dimensions, "contradicted_members", spy)
    dimension.merge(
        create_df(
            spark, BATCH, make_extract(TIMES[0], []) + make_extract(TIMES[4], [0, 1])
        )
    )
    dimension.merge(create_df(spark, BATCH, make_extract(TIMES[3], range(0, 500, 50))))
    assert sorted(rebuilt_ids) == list(range(0, 500, 50))
    # Nine members changed city and then reverted. Member 0's change is backdated, which adds a
    # second version with identical attributes in dimensions whose start dates are immutable.
    assert dimension.table.measures["rows_written"] == 2 + twins + 9 * 3

    dimension.merge(create_df(spark, BATCH, make_extract(TIMES[1], [])))
    assert len(rebuilt_ids) == 10 and dimension.table.measures["rows_written"] == 0
    assert dimension.row_count() == dimension.read().count() == 500 + 2 + twins + 9 * 2


def test_gold_load_joins_once_without_shuffling_history(spark, many_buckets):
    dimension = gold_versions(spark)
    dimension.merge(
        create_df(spark, BATCH, [("a", "Oslo", TIMES[0]), ("a", None, TIMES[1])])
    )
    batch_df = dimension.table.deal(create_df(spark, BATCH, [("a", "Rome", TIMES[3])]))
    changes_df = compute_changed_versions(
        dimension.table.read_bucketed(), batch_df, dimension.shape
    )
    assert_single_join_shuffles_only_batch(changes_df)
    assert_rows(
        changes_df.selectExpr(
            "city", "effective_end_date", "is_current", "isnull(surrogate_key)"
        ),
        [("Oslo", TIMES[1], 0, 0), (None, TIMES[3], 0, 0), ("Rome", None, 1, 1)],
    )


def test_gold_point_in_time_values_are_independent_of_arrival_order(
    spark, many_buckets
):
    rng = random.Random(3)
    spec = DimensionSpec("surrogate_key", "the id", ("new",))
    batches = {
        ts: {
            str(n): rng.choice(["Oslo", "Oslo", None])
            for n in rng.sample(range(90), 60)
        }
        for ts in (TIMES[i] for i in (1, 4, 0, 3, 2))
    }
    dimension = gold_versions(spark, spec)
    keys = set()
    rows = []
    for index, (ts, cities) in enumerate(batches.items()):
        rows += [(member_id, city, ts) for member_id, city in cities.items()]
        if index in (1, 2, 4):
            dimension.merge(
                create_df(spark, BATCH, rows).toDF("the id", "new", "loaded_at")
            )
            versions, previous_keys = dimension.read().collect(), keys
            keys = {
                (v.surrogate_key, v["the id"], v.effective_start_date) for v in versions
            }
            assert previous_keys <= keys

    expected = {}
    for ts in TIMES:
        expected |= batches[ts]
        started = (v for v in versions if v.effective_start_date <= ts)
        active = (v for v in started if v.is_current or ts < v.effective_end_date)
        assert_rows([(v["the id"], v.new) for v in active], expected.items())


def resolve_keys_row_by_row(data_dir):
    specs = {"customer": CUSTOMER, "employee": EMPLOYEE}
    dims = {
        e: by_hand.opened(read_table_rows(data_dir, f"dim_{e}"), specs[e])
        for e in specs
    }
    batches = {
        e: by_hand.group_by(read_table_rows(data_dir, f"ods_{e}s"), "loaded_at")
        for e in specs
    }
    first_seen = {entity: {} for entity in specs}
    for ts in [None, *sorted({*batches["customer"], *batches["employee"]})]:
        for (entity, spec), scd_type in zip(specs.items(), ("type 1", "type 2")):
            by_hand.merge(
                dims[entity],
                batches[entity].get(ts, []),
                spec,
                scd_type,
                ts and ts.date(),
            )
            current_rows = (
                row for row in dims[entity] if row.get("current_flag", 1) == 1
            )
            for key, rows in by_hand.group_by(current_rows, spec.business_key).items():
                row = min(rows, key=lambda row: row.get("opening_key", 2**63))
                first_seen[entity].setdefault(key, (key, row.get("start_date"), ts))

    sales_by_id = {row["row_id"]: row for row in read_table_rows(data_dir, "stg_sales")}
    for row_id, *_ in query(data_dir, load_statement("plans.load_fact_sales"))[1]:
        sale = sales_by_id[row_id]
        unknown = (None, None, None)
        account, _, ts = first_seen["customer"].get(
            sale["customer_account_number"], unknown
        )
        yield row_id, account, ts, *first_seen["employee"].get(
            sale["employee_identifier"], unknown
        )


@pytest.mark.parametrize("tables", ["data_dir", "spoiled_dir"])
def test_late_keys_are_resolved_once_and_only_affected_rows_are_written(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    warehouse = Warehouse(spark)
    facts_df = resolve_late_fact_keys(spark, input_dir, warehouse.folder)
    actual_df = facts_df.drop(
        "load_date", "order_number", "sub_total", "customer_key", "employee_key"
    )
    assert_rows(actual_df, resolve_keys_row_by_row(input_dir))

    rows = facts_df.collect()
    times_per_row = [
        {row.customer_resolved_at, row.employee_resolved_at} for row in rows
    ]
    for ts in (resolution_times := set.union(*times_per_row) - {None}):
        rows_written = warehouse.reports.latest(f"fact_sales_resolved {ts}")[
            "rows_written"
        ]
        assert rows_written == sum(ts in row_times for row_times in times_per_row)
    assert resolution_times
    assert_rows(resolve_late_fact_keys(spark, input_dir, warehouse.folder), rows)
