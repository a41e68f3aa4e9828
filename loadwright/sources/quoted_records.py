"""Assemble CSV lines into records when quoted fields may contain line breaks.

Whether a line starts inside quotes depends on all preceding lines, so Spark reads such a file in
a single task. However, each line is a transition function on the quote state, and these functions
compose. Each split composes its lines' transitions for both possible start states; composing a
file's splits in the same way then determines the actual start state of each split.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.storage.scratch import materialize

_SPLIT_WINDOW = (
    "OVER (PARTITION BY _uri, split ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
)
_FILE_WINDOW = "OVER (PARTITION BY _uri ORDER BY split ROWS UNBOUNDED PRECEDING)"

# Column suffixes for values that assume a range of lines starts outside or inside quotes.
_START_STATES = ("if_outside", "if_inside")


class Records(NamedTuple):
    """`rows` has `_uri`, `record` and `is_header`; `unclosed` has files that end inside quotes."""

    rows: DataFrame
    unclosed: DataFrame


def ends_in_quotes(line: Column, separator: str) -> Column:
    """Check if a line ends inside a quoted field. Only a field's first character can open one."""
    open_field, field = _patterns(separator)
    pattern = rf"\A(?:{field}[{re.escape(separator)}\r])*+{open_field}\z"
    return line.contains('"') & line.rlike(pattern)


def assemble_records(lines: DataFrame, separator: str) -> Records:
    """Assemble records from LF-delimited `FileSet.lines`. Blank lines produce no records."""
    decoded = lines.withColumn("line", F.expr("make_valid_utf8(string(line))"))
    transitions = decoded.withColumns(
        {
            "open_if_outside": ends_in_quotes(decoded.line, separator),
            "open_if_inside": ends_in_quotes(F.concat(F.lit('"'), "line"), separator),
            "is_blank": F.btrim("line", F.lit(" \t\r")) == "",
        }
    )
    counts = (
        f"count_if(NOT open_{s} AND NOT is_blank) {_SPLIT_WINDOW} AS ended_{s}"
        for s in _START_STATES
    )
    line_states = materialize(
        _compose_state_transitions(transitions, _SPLIT_WINDOW).selectExpr("*", *counts)
    )

    state_cols = (
        f"{prefix}_{state}" for prefix in ("open", "ended") for state in _START_STATES
    )
    splits = line_states.groupBy("_uri", "split").agg(
        *(F.max_by(c, "line_no").alias(c) for c in state_cols)
    )
    splits = _compose_state_transitions(splits, _FILE_WINDOW).withColumn(
        "starts_inside", F.col("was_open_if_outside")
    )
    splits = materialize(
        splits.selectExpr(
            *("_uri", "split", "starts_inside"),
            f"sum({_select_by_start_state('ended')}) {_FILE_WINDOW} - {_select_by_start_state('ended')} AS ended_before",
            "max_by(open_if_outside, split) OVER (PARTITION BY _uri) AS unclosed",
        )
    )

    numbered = line_states.join(
        splits.filter("NOT unclosed"), ["_uri", "split"]
    ).selectExpr(
        *("_uri", "split", "line_no", "line", "is_blank"),
        f"ended_before + {_select_by_start_state('ended')} - int(NOT {_select_by_start_state('open')}) AS record_no",
        f"{_select_by_start_state('open')} OR {_select_by_start_state('was_open')} AS is_part",
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(split, line_no, line))).line, '\\n')"
    )
    multiline = (
        numbered.filter("is_part")
        .groupBy("_uri", "record_no")
        .agg(F.expr(f"{concat_expr} AS line"))
    )
    records = multiline.union(
        numbered.filter("NOT is_part AND NOT is_blank").select(*multiline.columns)
    )
    unclosed = splits.filter("unclosed").select("_uri").distinct()
    return Records(_split_on_carriage_returns(records, separator), unclosed)


def _compose_state_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Compose transitions over `window` to get the quote state before and after each row.

    A transition preserves the state, toggles it or sets it to a fixed value. The current state is
    therefore the last fixed value, or else the start state, with all later toggles applied.
    """
    toggle_parity = (
        f"count_if(open_if_outside AND NOT open_if_inside) {window} % 2 = 1 AS _swapped"
    )
    fixed_state = (
        "if(open_if_outside = open_if_inside, open_if_outside != _swapped, NULL)"
    )
    df = transitions.selectExpr("*", toggle_parity).selectExpr(
        "*", f"last({fixed_state}, true) {window} AS _fixed"
    )
    lag_window = window.replace(" ROWS UNBOUNDED PRECEDING", "")
    states = list(zip(_START_STATES, ("false", "true")))
    after = {f"open_{s}": F.expr(f"nvl(_fixed, {v}) != _swapped") for s, v in states}
    before = {
        f"was_open_{s}": F.expr(f"lag(open_{s}, 1, {v}) {lag_window}")
        for s, v in states
    }
    return df.withColumns(after).withColumns(before).drop("_swapped", "_fixed")


def _select_by_start_state(prefix: str) -> str:
    return f"if(starts_inside, {prefix}_if_inside, {prefix}_if_outside)"


def _split_on_carriage_returns(records: DataFrame, separator: str) -> DataFrame:
    """Split records on unquoted carriage returns, whether or not a line feed follows."""
    _, field = _patterns(separator)
    pattern = F.lit(rf"(?=[^\r]){field}(?:{re.escape(separator)}{field})*+")
    segments = F.when(
        records.line.contains("\r"), F.regexp_extract_all("line", pattern, 0)
    )
    exploded = records.select(
        "_uri", "record_no", F.posexplode(segments.otherwise(F.array("line")))
    )
    return exploded.selectExpr(
        "_uri", "col AS record", "record_no = 0 AND pos = 0 AS is_header"
    )


def _patterns(separator: str) -> tuple[str, str]:
    open_field = '"(?:[^"]++|"")*+'
    return open_field, rf'(?:{open_field}"|(?!"))[^{re.escape(separator)}\r]*+'
