"""Versioned rows, valid from `start_date` to `end_date` inclusive; a null end date is open-ended.

A window over a member's versions would send them all to one task. To limit skew, versions are first
reduced to one row per member and day, so window size is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadwright.functions.identifiers import listed, quoted
from loadwright.operators.grouping import latest_per_key
from loadwright.operators.joins import HotKeys, balanced_join
from loadwright.operators.ordering import sort_rows
from loadwright.storage.scratch import materialize, store

# Spans are bucketed into eras of this size, which caps the join fan-out for each event.
SPANS_PER_ERA = 64


def build_versions_from_states(
    states_df: DataFrame, key: str, date_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Build contiguous, non-overlapping versions from one state per member and date."""
    window = Window.partitionBy(key).orderBy(date_column)
    changes_df = _drop_consecutive_duplicates(
        states_df, F.expr(f"struct({listed(attributes)})"), window
    )
    return changes_df.withColumn("_next", F.lead(date_column).over(window)).selectExpr(
        *map(quoted, (key, *attributes)),
        "int(_next IS NULL) AS current_flag",
        f"{quoted(date_column)} AS start_date",
        "date_sub(_next, 1) AS end_date",
    )


def build_timeline(versions_df: DataFrame, key: str, tiebreaker: str) -> DataFrame:
    """Split each member's history into non-overlapping spans, each with its effective version.

    Overlaps are resolved by the latest start date, then the highest `tiebreaker`. A span runs from
    `span_start` to the day before `next_start`, where null means unbounded. Its `version` is a
    struct of the input's non-key columns, or null before the first version and during gaps.
    """
    value_cols = listed(name for name in versions_df.columns if name != key)
    valid_df = versions_df.filter(f"{quoted(key)} IS NOT NULL")
    ranges_df = latest_per_key(valid_df, [key, "start_date", "end_date"], [tiebreaker])
    # A version takes effect on its start date. It can only take effect again the day after another
    # version ends, if none starts that day. Such dates are rare in well-formed histories.
    valid_start = "if(end_date < start_date, NULL, start_date)"
    gap_dates = (
        f"array_except(collect_set(date_add(end_date, 1)), collect_set({valid_start}))"
    )
    gap_dates_df = ranges_df.groupBy(key).agg(F.expr(f"{gap_dates} AS _days"))
    covered_dates = (
        "filter(_days, day -> day BETWEEN start_date AND coalesce(end_date, day))"
    )
    boundary_dates = f"array(NULL, {valid_start}, date_add(end_date, 1))"
    candidates_df = balanced_join(
        ranges_df, gap_dates_df, [key], hot=HotKeys(valid_df, [key])
    ).selectExpr(
        quoted(key),
        f"struct({value_cols}) AS version",
        f"explode(array_union({boundary_dates}, {covered_dates})) AS span_start",
    )
    is_effective = "span_start BETWEEN version.start_date AND coalesce(version.end_date, span_start)"
    priority = f"if({is_effective}, struct(version.start_date, version.{quoted(tiebreaker)}), NULL)"
    spans_df = candidates_df.groupBy(key, "span_start").agg(
        F.expr(f"max_by(version, {priority}) version")
    )
    window = Window.partitionBy(key).orderBy("span_start")
    changes_df = _drop_consecutive_duplicates(
        spans_df, F.struct(f"version.{quoted(tiebreaker)}"), window
    )
    return changes_df.withColumn("next_start", F.lead("span_start").over(window))


def _drop_consecutive_duplicates(
    df: DataFrame, state: Column, window: WindowSpec
) -> DataFrame:
    """Keep the first row of each run of equal states. `state` is a struct, so it is never null."""
    flagged_df = df.withColumn("_repeats", F.lag(state).over(window).eqNullSafe(state))
    return flagged_df.filter("NOT _repeats").drop("_repeats")


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_column: str,
    tiebreaker: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each event to the `version` effective on its date, as defined by `build_timeline`.

    `known` indicates whether the member has any version. Events with a null date get a null version.
    See `balanced_join` for `hot`.
    """
    span_index = F.row_number().over(Window.partitionBy(key).orderBy("span_start")) - 1
    spans_df = build_timeline(versions_df, key, tiebreaker).withColumn(
        "known", F.lit(True)
    )
    spans_df = spans_df.withColumn("_era", F.floor(span_index / SPANS_PER_ERA))
    stored = store(spans_df, later_eras="max(_era)")
    join_keys = [key]
    if stored.measures["later_eras"]:
        events_df = _with_era(events_df, stored.rows, key, date_column, hot)
        join_keys = [key, "_era"]
    # A member's spans cover all dates without overlap, so each event matches exactly one span.
    on_or_after_start = f"span_start IS NULL OR {quoted(date_column)} >= span_start"
    before_next_start = f"({quoted(date_column)} >= next_start) IS NOT TRUE"
    joined_df = balanced_join(events_df, stored.rows, join_keys, "left", hot=hot)
    in_span_df = joined_df.filter(f"({on_or_after_start}) AND {before_next_start}")
    return in_span_df.drop("span_start", "next_start", "_era").fillna({"known": False})


def _with_era(
    events_df: DataFrame,
    spans_df: DataFrame,
    key: str,
    date_column: str,
    hot: HotKeys | None,
) -> DataFrame:
    """Add `_era`, the bucket of spans containing each event's date, to limit join fan-out."""
    eras_df = (
        spans_df.filter("_era > 0")
        .groupBy(key, "_era")
        .agg(F.expr("min(span_start) AS first_day"))
    )
    boundaries_df = eras_df.groupBy(key).agg(F.expr("collect_list(first_day) AS _eras"))
    era_index = F.expr(
        f"nvl2(_eras, size(filter(_eras, first_day -> first_day <= {quoted(date_column)})), 0L)"
    )
    joined_df = balanced_join(
        events_df, materialize(boundaries_df), [key], "left", hot=hot
    )
    return joined_df.withColumn("_era", era_index).drop("_eras")


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add each row's predecessor as the struct `previous`, dropping the first row per key.

    This implements `lag` without a window: a global sort spreads a hot key across several range
    partitions, and a self-join on row position pairs adjacent rows.
    """
    numbered_df = sort_rows(
        df, dict.fromkeys([key, *order_by], "asc"), position="_position"
    )
    previous_df = numbered_df.selectExpr(
        quoted(key),
        "_position + 1 AS _position",
        f"struct({listed(df.columns)}) AS previous",
    )
    return numbered_df.join(previous_df, [key, "_position"]).drop("_position")
