import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.operators import columns, conversions, joins, lookups, ordering, quality
from loadwright.plans.model import EMPLOYEE_CONVERSIONS
from tests.support import assert_rows, create_df, get_physical_plan, setting

STAFF = "id int, birth_date string, salary string"


@pytest.fixture
def countries(spark):
    rows = [("A", None), ("A", "Zed"), ("A", "Ant"), (None, "Nowhere"), ("B", None)]
    return create_df(spark, "code string, name string", rows)


def create_codes_df(spark, *values):
    return create_df(spark, "code string", [(value,) for value in values])


def test_row_is_rejected_once_at_first_failed_conversion(spark):
    rows = [
        (1, "1/2/1990", "5"),
        (2, None, None),
        (3, "soon", "lots"),
        (4, "1/2/1990", ""),
    ]
    valid_df, rejected_df = conversions.convert_or_reject(
        create_df(spark, STAFF, rows), EMPLOYEE_CONVERSIONS
    )
    assert_rows(valid_df, [(1, date(1990, 2, 1), 5), (2, None, None)])
    assert_rows(
        rejected_df,
        [
            (*rows[2], "BirthDate", "The value soon is not a correct date"),
            (*rows[3], "Salary", "The value  is not a valid integer"),
        ],
    )


def test_strict_conversion_fails_on_single_invalid_value(spark):
    valid_df, invalid_df = (
        create_df(spark, STAFF, [(1, None, salary)]) for salary in ("5", "x")
    )
    assert_rows(
        conversions.convert_strict(valid_df, EMPLOYEE_CONVERSIONS), [(1, None, 5)]
    )
    with pytest.raises(ValueError, match="1 row.*Salary"):
        conversions.convert_strict(valid_df.union(invalid_df), EMPLOYEE_CONVERSIONS)


def test_enforce_widths_counts_characters_and_never_truncates(spark):
    valid_df = create_codes_df(spark, "😀😀😀", None)
    assert_rows(conversions.enforce_widths(valid_df, {"code": 3}), valid_df)
    with pytest.raises(ValueError, match="code is too wide"):
        conversions.enforce_widths(create_codes_df(spark, "abc "), {"code": 3})


def test_strict_lookup_fails_on_missing_key(spark, countries):
    matched_df = lookups.lookup_strict(
        create_codes_df(spark, "B", None), countries, ["code"]
    )
    assert_rows(matched_df, [("B", None), (None, "Nowhere")])
    with pytest.raises(LookupError, match="Q"):
        lookups.lookup_strict(create_codes_df(spark, "A", "Q"), countries, ["code"])


def test_lookup_split_separates_matched_and_unmatched_rows(spark, countries):
    df = create_codes_df(spark, "A", "A", "Q", None)
    matched_df, unmatched_df = lookups.lookup_split(df, countries, ["code"])
    assert_rows(matched_df, create_codes_df(spark, "A", "A", None))
    assert_rows(unmatched_df, create_codes_df(spark, "Q"))


def test_balanced_join_distributes_skewed_key_and_broadcasts_small_side(spark):
    skewed_df = spark.range(600_000).selectExpr("if(id < 400000, 0, id) AS key", "id")
    small_df = spark.range(1_000).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.balanced_join(skewed_df, small_df, ["key"])
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = joins.balanced_join(skewed_df, small_df, ["key"], "left")
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 600_000 and max(sizes) < 200_000


def test_sort_assigns_consecutive_positions_and_spreads_ties_across_partitions(spark):
    df = spark.range(0, 4_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, -id, NULL) AS value"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        sorted_df = ordering.sort_rows(
            df, {"value": "desc"}, position="place", start_after=10
        )
    values = [*range(0, -4_000, -4), *[None] * 3_000]
    assert_rows(sorted_df, enumerate(values, start=11))
    assert (
        sorted_df.filter("value IS NULL").select(F.input_file_name()).distinct().count()
        > 2
    )
    assert [
        value for (value,) in ordering.sort_rows(df, {"value": "desc"}).collect()
    ] == values


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    first_keys, second_keys = (
        dict(
            ordering.generate_surrogate_keys(
                spark.range(20_000).repartition(n), ["id"], "key", 50
            ).collect()
        )
        for n in (1, 7)
    )
    assert first_keys == second_keys
    assert len(set(first_keys.values())) == 20_000 and min(first_keys.values()) > 50


def test_conform_to_schema_prefers_mapping_over_column_name(spark):
    df = create_df(
        spark, "b int, `odd.name` string, a string, extra int", [(1, "x", "hidden", 2)]
    )
    schema = StructType.fromDDL("a string, b long, c date")
    assert_rows(
        columns.conform_to_schema(df, schema, {"odd.name": "a"}), [("x", 1, None)]
    )
    with pytest.raises(ValueError, match="typo"):
        columns.conform_to_schema(df, schema, {"typo": "a"})


def test_union_all_keeps_duplicates_and_applies_per_input_mappings(spark, countries):
    union_df = columns.union_all(
        [countries, create_codes_df(spark, "Ant")], [{}, {"code": "name"}]
    )
    assert_rows(union_df, [*countries.collect(), (None, "Ant")])


def test_null_conditions_use_default_route_and_count_as_violations(spark):
    df = create_df(spark, "n int", [(1,), (9,), (None,)])
    conditions = {"positive": "n > 0", "large": F.col("n") > 5}
    routed_df = quality.route_rows(df, conditions, "other")
    assert_rows(routed_df, [(1, "positive"), (9, "positive"), (None, "other")])
    checked_df = quality.check_rules(df, conditions)
    assert_rows(checked_df, [(1, ["large"]), (9, []), (None, ["positive", "large"])])
    assert_rows(
        quality.count_violations(df, conditions), [("positive", 3, 1), ("large", 3, 2)]
    )
    assert quality.count_violations(df, {}).isEmpty()


def test_exact_and_approximate_counts_include_rows_with_nulls(spark):
    rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, None, "a"),
        (2, "a", ""),
        (2, "a", None),
    ]
    df = create_df(spark, "load int, x string, y string", rows)
    counts_df = quality.count_rows(
        {"some": df.drop("load"), "none": df.limit(0)}, datetime.now()
    )
    assert_rows(counts_df.drop("measurement_time"), [("some", 5, 3), ("none", 0, 0)])
    estimates_df = quality.estimate_distinct_counts(df, "load", ["x", "y"], "x")
    assert_rows(estimates_df, [(1, 3, 2, 1), (2, 2, 2, 1), (None, 5, 3, 1)])
    assert_rows(
        quality.estimate_distinct_counts(df.limit(0), "load", ["x"], "x"),
        [(None, 0, 0, 0)],
    )
