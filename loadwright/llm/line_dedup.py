"""Corpus-wide deduplication of consecutive lines, using only built-in Spark SQL functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.frames import DistinctIds, keep, merge_intervals, with_spans
from loadwright.operators.joins import balanced_join

_LINES = r"if(text != '', split(text, '\n'), array())"
_NEWLINE_COUNT = r"octet_length(text) - octet_length(replace(text, '\n'))"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of `window` consecutive lines that duplicates an earlier run.

    Lines are split on '\\n' and compared exactly by SHA-256. Occurrences are ordered by `doc_id`,
    then by position in the text. Windows are computed on the input and may overlap; all-blank
    windows are ignored. `text` is replaced with the remaining lines. Adds or replaces `n_lines`,
    `n_removed` and `spans`, the half-open ranges of removed lines.

    Null or empty text has no lines and is left unchanged. Identical rows count once, and distinct
    rows with the same id are ordered by text. Rows with a null id are excluded from matching and
    keep their full text. All lines of a document must fit in a single task.
    """
    ids = DistinctIds(docs)
    spans_df = with_spans(
        ids.rows, merge_intervals(_duplicate_windows(ids.rows, window))
    )
    gap_bounds = "concat(array(0), spans.stop), concat(spans.start, array(size(lines)))"
    retained_expr = f"flatten(zip_with({gap_bounds}, (first, stop) -> slice(lines, first + 1, stop - first)))"
    # Bind `lines` through a one-element array so the text is split once rather than once per gap.
    text_expr = (
        rf"transform(array({_LINES}), lines -> array_join({retained_expr}, '\n'))[0]"
    )
    column_exprs = {
        "text": f"if(size(spans) = 0, text, {text_expr})",
        "n_lines": f"if(text != '', 1L + {_NEWLINE_COUNT}, 0)",
        "n_removed": "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)",
    }
    deduplicated_df = spans_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return ids.restore(deduplicated_df)


def _duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the line range of every occurrence of a window after its first."""
    line_expr = r"struct(unhex(sha2(line, 256)) AS hash, line RLIKE '\\S' AS filled)"
    hashed_df = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", f"transform({_LINES}, line -> {line_expr}) AS lines"
    )
    count_expr = f"greatest(size(lines) - {window - 1}, 0)"
    slices = ", ".join(
        f"slice(lines, {offset + 1}, {count_expr})" for offset in range(window)
    )
    line_fields = [f"run.`{offset}`" for offset in range(window)]
    digest_expr = f"unhex(sha2(concat({', '.join(f'{field}.hash' for field in line_fields)}), 256))"
    windows_df = keep(
        hashed_df.selectExpr(
            "doc_id", f"posexplode(arrays_zip({slices})) AS (start, run)"
        )
        .filter(" OR ".join(f"{field}.filled" for field in line_fields))
        .selectExpr(f"{digest_expr} AS digest", "doc_id", "start")
    ).rows

    grouped_df = windows_df.groupBy("digest").agg(
        F.expr("min(struct(doc_id, start)) AS first"), F.expr("count(*) AS occurrences")
    )
    repeated_df = keep(grouped_df.filter("occurrences > 1").drop("occurrences")).rows
    duplicates_df = balanced_join(windows_df, repeated_df, ["digest"]).filter(
        "struct(doc_id, start) != first"
    )
    return duplicates_df.selectExpr("doc_id", "start", f"start + {window} AS stop")
