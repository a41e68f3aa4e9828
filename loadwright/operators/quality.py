"""Row-level data quality rules and table profiling."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted, text_literal
from loadwright.functions.scalars import (
    all_matching_names,
    as_column,
    first_matching_name,
    time_literal,
)
from loadwright.operators.columns import union_all

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

_TEXT_METRICS = {
    "row_count": "count(*)",
    "value_count": "count({0})",
    "null_count": "count(*) - count({0})",
    "empty_count": "count_if({0} = '')",
    "min_text": "min({0})",
    "max_text": "max({0})",
    "max_length": "max(length({0}))",
}
_NUMERIC_METRICS = (
    "count({0}) AS number_count, avg({0}) AS mean, stddev_samp({0}) AS std_dev"
)
_NULL_NUMERIC_METRICS = (
    "bigint(NULL) AS number_count, double(NULL) AS mean, double(NULL) AS std_dev"
)


def route_rows(
    df: DataFrame, conditions: Mapping[str, Column | str], default: str
) -> DataFrame:
    """Add a `route` column with the name of the first matching condition, or `default`."""
    return df.withColumn("route", first_matching_name(conditions, default))


def check_rules(
    df: DataFrame, rules: Mapping[str, Column | str], column: str = "violations"
) -> DataFrame:
    """List each row's violated rules in `column`. A null rule result counts as a violation."""
    violations = {
        label: ~as_column(rule).eqNullSafe(True) for label, rule in rules.items()
    }
    return df.withColumn(column, all_matching_names(violations))


def violation_metrics(
    rule_names: Iterable[str], column: str = "violations"
) -> dict[str, str]:
    """Return SQL aggregates for counting `check_rules` violations during a write."""
    labels = map(text_literal, rule_names)
    counts = ", ".join(
        f"{label}, count_if(array_contains({column}, {label}))" for label in labels
    )
    return {
        "failed_rows": f"count_if(size({column}) > 0)",
        "failed_by_rule": f"map({counts})",
    }


def count_violations(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Return one row per rule with its checked and failed row counts."""
    pass_counts = [F.count_if(as_column(rule)) for rule in rules.values()]
    rule_names = F.lit(list(rules)).cast("array<string>")
    totals_df = df.agg(
        F.count("*").alias("checked_rows"),
        F.map_from_arrays(
            rule_names, F.array(*pass_counts).cast("array<bigint>")
        ).alias("passed"),
    )
    return totals_df.selectExpr("checked_rows", "explode(passed)").selectExpr(
        "key AS rule_name", "checked_rows", "checked_rows - value AS failed_rows"
    )


def count_rows(tables: Mapping[str, DataFrame], run_time: datetime) -> DataFrame:
    """Return exact total and distinct row counts for each table, including rows with nulls."""
    return union_all(
        df.groupBy(*map(quoted, df.columns))
        .agg(F.expr("count(*) AS _copies"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS row_count", "count(*) AS distinct_count"
        )
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ).withColumn("measurement_time", time_literal(run_time))


def estimate_distinct_counts(
    df: DataFrame, load_column: str, columns: Sequence[str], key: str
) -> DataFrame:
    """Estimate distinct rows and keys per load, plus a grand total with a null `load_column`.

    The table is scanned once and only HyperLogLog sketches are shuffled.
    """
    # xxhash64 skips nulls, so add null flags to distinguish ('a', null) from (null, 'a').
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in map(quoted, columns))
    key_hash = f"nvl2({quoted(key)}, xxhash64({quoted(key)}), NULL)"
    sketches_df = df.groupBy(load_column).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"hll_sketch_agg(xxhash64({hash_inputs}), {SKETCH_BITS}) AS row_sketch"),
        F.expr(f"hll_sketch_agg({key_hash}, {SKETCH_BITS}) AS key_sketch"),
    )
    zero_count_df = df.sparkSession.sql("SELECT 0L AS row_count")
    rollup_groups = f"explode(array_distinct(array({quoted(load_column)}, NULL)))"
    return (
        union_all([sketches_df, zero_count_df])
        .withColumn(load_column, F.expr(rollup_groups))
        .groupBy(load_column)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(row_sketch, true)) AS distinct_rows"
            ),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(key_sketch, true)) AS distinct_keys"
            ),
        )
    )


def profile(
    df: DataFrame, numeric_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Profile every string column in one pass: counts, min and max values, and max length.

    `numeric_exprs` parses selected columns as numbers for their count, mean and standard deviation.
    """
    numeric_exprs = numeric_exprs or {}
    column_stats = []
    for name in df.columns:
        text_metrics = [
            f"{sql.format(quoted(name))} AS {label}"
            for label, sql in _TEXT_METRICS.items()
        ]
        numeric_metrics = (
            _NUMERIC_METRICS if name in numeric_exprs else _NULL_NUMERIC_METRICS
        )
        column_stats.append(
            f"struct({', '.join(text_metrics)}, {numeric_metrics.format(quoted('_number_' + name))})"
        )
    numeric_cols = {
        f"_number_{name}": expr.cast("double") for name, expr in numeric_exprs.items()
    }
    stats_map = F.map_from_arrays(
        F.lit(df.columns), F.expr(f"array({', '.join(column_stats)})")
    )
    stats_df = df.withColumns(numeric_cols).agg(stats_map.alias("columns"))
    return stats_df.selectExpr("explode(columns)").selectExpr(
        "key AS column_name", "value.*"
    )
