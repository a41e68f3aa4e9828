"""Small-file compaction for incrementally loaded tables."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.joins import balanced_join
from loadwright.storage.scratch import store
from loadwright.storage.tables import LOAD, LoadTable

_FILE_LOAD_KEYS = ["_file", LOAD]


def compact(table: LoadTable, max_rows: int) -> dict:
    """Compact to at most `max_rows` rows per file and at most twice the minimum file count.

    Only folders with an oversized file, or whose files are on average less than half full, are
    rewritten. Row order and load labels are preserved, so individual loads can still be read and
    rerun. The new files are committed atomically once fully written.
    Returns the file and row counts before and after compaction, and `rows_written`.
    """
    if max_rows < 1:
        raise ValueError("a file must be allowed at least one row")
    ranges = store(_get_row_ranges(table))
    file_stats = ranges.rows.groupBy("_folder", "_file").agg(
        F.expr("sum(rows) AS stored"), F.expr("sum(nvl2(load, rows, 0)) AS rows")
    )
    # Safe to collect: one row per folder, and the table metadata already lists every folder.
    folder_stats = (
        file_stats.groupBy("_folder")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(rows) AS rows"),
            F.expr("max(stored) AS largest"),
        )
        .collect()
    )
    to_compact = [
        f
        for f in folder_stats
        if f.largest > max_rows or f.files * max_rows > 2 * f.rows
    ]
    if [(f.files, f.largest <= max_rows) for f in to_compact] == [(1, True)]:
        to_compact = []

    before = {
        name: sum(folder[name] for folder in folder_stats) for name in ("files", "rows")
    }
    replaced = {
        name: sum(folder[name] for folder in to_compact) for name in ("files", "rows")
    }
    num_files = math.ceil(replaced["rows"] / max_rows)
    rows_written = 0
    if num_files:
        names = [folder["_folder"] for folder in to_compact]
        active_ranges = ranges.rows.filter(F.col("_folder").isin(names)).filter(
            "load IS NOT NULL"
        )
        indexed_df = _add_row_positions(table.read_stored(names), active_ranges)
        file_id = F.expr(f"int(_place DIV {math.ceil(replaced['rows'] / num_files)})")
        sorted_df = indexed_df.repartitionById(num_files, file_id).sortWithinPartitions(
            "_place"
        )
        rows_written = table.put_shared(sorted_df.drop("_place"), replacing=names)
    ranges.folder.remove()
    return {
        "files_before": before["files"],
        "rows_before": before["rows"],
        "files_after": before["files"] - replaced["files"] + num_files,
        "rows_after": before["rows"] - replaced["rows"] + rows_written,
        "rows_written": rows_written,
    }


def _get_row_ranges(table: LoadTable) -> DataFrame:
    """Return each load's contiguous row range per file. `load` is null if superseded by a rerun."""
    ranges = (
        table.read_stored()
        .groupBy("_folder", *_FILE_LOAD_KEYS)
        .agg(F.expr("count(*) AS rows"), F.expr("min(_index) AS first"))
    )
    folders_df = table.spark.createDataFrame(
        list(table.folders.items()), "load string, home string"
    )
    return ranges.join(
        folders_df, F.expr(f"_folder = home AND nvl({LOAD}, load) = load"), "left"
    )


def _add_row_positions(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a zero-based global index, `_place`, to the rows in `ranges` using cumulative counts."""
    row_counts = dict(sorted(ranges.groupBy("load").sum("rows").collect()))
    start_offsets = list(
        zip(row_counts, itertools.accumulate(row_counts.values(), initial=0))
    )
    loads = ranges.sparkSession.createDataFrame(
        start_offsets, "load string, start long"
    )
    start_sql = "start + sum(rows) OVER (PARTITION BY load ORDER BY _file) - rows"
    offsets = ranges.join(loads, "load").selectExpr(
        *_FILE_LOAD_KEYS, "load _label", f"{start_sql} - first _shift"
    )
    joined_df = balanced_join(df, store(offsets).rows, _FILE_LOAD_KEYS, null_safe=True)
    indexed_df = joined_df.withColumns(
        {LOAD: F.col("_label"), "_place": F.expr("_index + _shift")}
    )
    return indexed_df.drop("_folder", "_file", "_index", "_label", "_shift")
