"""Employee change reports and integrity checks on the stored history."""

import itertools
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.parsing import parse_date
from loadwright.functions.scalars import all_matching_names
from loadwright.operators.grouping import latest_per_key, summarize_loads
from loadwright.operators.history import build_timeline, with_previous_row
from loadwright.operators.joins import balanced_join
from loadwright.plans import model
from loadwright.sources.tables import read_table


def audit_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps, overlaps, inverted ranges and wrong flags in the type 2 employee dimension.

    Versions are ordered by start, then key. Inverted ones play no part in overlaps and gaps.
    """
    versions_df = read_table(
        spark,
        data_dir,
        "dim_employee",
        "employee_key",
        "employee_id",
        "current_flag = 1 AS is_current",
        "end_date IS NULL AS is_open",
        "unix_date(start_date) AS first_day",
        f"coalesce(unix_date(end_date), {2**31 - 1}) AS last_day",
    ).filter("employee_id IS NOT NULL")

    # Pre-aggregate so windows see one row per employee and day, however many versions start on it.
    daily_df = versions_df.groupBy("employee_id", "first_day").agg(
        F.expr("count_if(is_current) AS currents"),
        F.expr("max(employee_key) AS last_key"),
        F.expr(
            "min(employee_key) FILTER (WHERE last_day >= first_day) AS first_sound_key"
        ),
        F.expr("max(last_day) FILTER (WHERE last_day >= first_day) AS reach"),
    )
    day_window = Window.partitionBy("employee_id").orderBy("first_day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_stats_df = daily_df.withColumns(
        {
            "currents": F.sum("currents").over(full_window),
            "last_key": F.last("last_key").over(full_window),
            "reach": F.max("reach").over(
                day_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    defect_conditions = {
        "inverted": "last_day < first_day",
        "flag_mismatch": "is_current != is_open",
        "several_current": "is_current AND currents > 1",
        "no_current": "currents = 0 AND employee_key = last_key",
        "overlap": """
            last_day >= first_day AND (employee_key > first_sound_key OR reach >= first_day)
        """,
        "gap": "employee_key = first_sound_key AND reach < first_day - 1",
    }
    return balanced_join(
        versions_df, history_stats_df, ["employee_id", "first_day"]
    ).select(
        "employee_key",
        "employee_id",
        F.explode(all_matching_names(defect_conditions)).alias("defect"),
    )


def employee_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each attribute change between an employee's consecutive versions, as strings."""
    versions_df = read_table(spark, data_dir, "dim_employee").filter(
        "employee_id IS NOT NULL"
    )
    version_pairs_df = with_previous_row(
        versions_df.drop("current_flag", "end_date"),
        "employee_id",
        ["start_date", "employee_key"],
    )
    attributes = model.EMPLOYEE.attributes
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in attributes
    )
    return version_pairs_df.selectExpr(
        "employee_key",
        "employee_id",
        "start_date AS changed_on",
        f"stack({len(attributes)}, {stack_args}) AS (column_name, old_value, new_value)",
    ).filter("old_value IS DISTINCT FROM new_value")


def month_end_payroll(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Return headcount and total salary by country as of each month end in the date range."""
    columns = (
        "employee_id",
        "employee_key",
        "start_date",
        "end_date",
        "country",
        "salary",
    )
    versions_df = read_table(spark, data_dir, "dim_employee", *columns)
    intervals_df = build_timeline(versions_df, "employee_id", "employee_key").filter(
        "version IS NOT NULL"
    )
    clipped_df = intervals_df.selectExpr(
        "version.country",
        "version.salary",
        f"greatest(span_start, DATE '{first_day}') AS since",
        f"least(date_sub(next_start, 1), DATE '{last_day}') AS until",
    ).filter("last_day(since) <= until")
    months = F.expr("explode(sequence(trunc(since, 'month'), until, INTERVAL 1 MONTH))")
    month_ends_df = clipped_df.withColumn("month", months).withColumn(
        "month_end", F.last_day("month")
    )
    return (
        month_ends_df.filter("month_end <= until")
        .groupBy("month_end", "country")
        .agg(F.expr("count(*) AS headcount"), F.expr("sum(salary) AS total_salary"))
    )


def diff_employee_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full snapshots into a change feed of added, changed and removed employees.

    Birth dates and salaries are compared by parsed value, so formatting differences are ignored.
    """
    staged_df = read_table(spark, data_dir, "stg_employees")
    load_date_pairs = itertools.pairwise(summarize_loads(staged_df, "load_date"))
    next_load_map = F.create_map(*map(F.lit, itertools.chain(*load_date_pairs))).cast(
        "map<date,date>"
    )

    keyed_df = staged_df.filter("employee_id IS NOT NULL")
    latest_df = latest_per_key(keyed_df, ["employee_id", "load_date"], ["row_id"])
    normalized_columns = {
        name: F.coalesce(parse(latest_df[name]).cast("string"), name)
        for name, parse in (("birth_date", parse_date), ("salary", model.parse_salary))
    }
    snapshots_df = latest_df.withColumns(normalized_columns).withColumn(
        "now", F.struct(*model.STAFF_SHEET_ATTRIBUTES)
    )
    snapshots_df = snapshots_df.withColumn(
        "next_load", F.try_element_at(next_load_map, "load_date")
    )

    load_window = Window.partitionBy("employee_id").orderBy("load_date")
    windowed_df = snapshots_df.withColumns(
        {
            "before": F.lag("now").over(load_window),
            "stayed": F.lag("next_load")
            .over(load_window)
            .eqNullSafe(F.col("load_date")),
            "stays": F.lead("load_date")
            .over(load_window)
            .eqNullSafe(F.col("next_load")),
        }
    )
    change_conditions = {
        name: f"stayed AND now.{name} IS DISTINCT FROM before.{name}"
        for name in model.STAFF_SHEET_ATTRIBUTES
    }
    events_expr = """
        stack(2,
            load_date, employee_id,
            CASE WHEN NOT stayed THEN 'added' WHEN size(changes) > 0 THEN 'changed' END, changes,
            next_load, employee_id,
            CASE WHEN NOT stays THEN 'removed' END, slice(changes, 1, 0)
        ) AS (load_date, employee_id, change_type, changed_columns)
    """
    compared_df = windowed_df.withColumn(
        "changes", all_matching_names(change_conditions)
    )
    return compared_df.selectExpr(events_expr).filter("change_type IS NOT NULL")
