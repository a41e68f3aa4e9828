"""Read a mix of Excel, CSV, Parquet and pipe-delimited files into one DataFrame of strings."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted
from loadwright.operators.columns import empty_dataframe, union_all
from loadwright.operators.joins import balanced_join
from loadwright.session import run_together
from loadwright.sources.delimited import read_by_header
from loadwright.sources.files import FAULT, PATH, FileSet, decoded_path
from loadwright.sources.workbooks import cells_by_name, read_sheet
from loadwright.storage.scratch import materialize

DEFAULT_SHEET = "Sheet1"


def read_by_extension(
    files: FileSet, columns: Sequence[str] | None = None, mend_bytes: bool = False
) -> DataFrame:
    """Read each file in the format given by its extension, matching columns by name.

    The result has `columns`, or by default every column found. Empty and missing values become
    null, so a record reads the same in every format. An unreadable file yields one row with
    `_fault` set. With `mend_bytes`, invalid UTF-8 bytes become U+FFFD and the rows are kept.
    """
    readers = {
        "csv": partial(read_by_header, mend_bytes=mend_bytes),
        "delimited": partial(
            read_by_header, separator="|", quoting=False, mend_bytes=mend_bytes
        ),
        "parquet": _read_parquet,
        "excel": partial(_read_workbooks, columns=columns),
    }
    jobs = (
        partial(readers[file_format], file_set)
        for file_format, file_set in files.by_format().items()
    )
    empty_df = empty_dataframe(files.spark, f"{PATH} string, {FAULT} string")
    combined_df = union_all([empty_df, *run_together(files.spark, jobs)])

    data_columns = [name for name in combined_df.columns if name not in (PATH, FAULT)]
    value_exprs = {name.lower(): f"nullif({quoted(name)}, '')" for name in data_columns}
    select_exprs = (
        f"string({value_exprs.get(n.lower(), 'NULL')}) AS {quoted(n)}"
        for n in columns or data_columns
    )
    return combined_df.selectExpr(PATH, *select_exprs, FAULT)


def _read_workbooks(files: FileSet, columns: Sequence[str] | None) -> DataFrame:
    sheet_df = read_sheet(files.contents(), DEFAULT_SHEET)
    return cells_by_name(sheet_df if columns else materialize(sheet_df), columns)


def _read_parquet(files: FileSet) -> DataFrame:
    """Read Parquet, checking row counts against footers because Spark silently skips corrupt data."""
    candidate_errors_df = files.addresses().select(
        decoded_path(), F.lit("unreadable_or_empty").alias(FAULT)
    )
    try:
        scan_df = files.scan("parquet", mergeSchema=True, ignoreCorruptFiles=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return candidate_errors_df
    string_columns = (
        F.expr(f"string({name}) AS {name}")
        for name in map(quoted, scan_df.drop("_uri").columns)
    )
    source_df = scan_df.select(decoded_path(), *string_columns)
    materialized_df = materialize(source_df)
    complete_paths_df = (
        source_df.groupBy(PATH)
        .count()
        .intersect(materialized_df.groupBy(PATH).count())
        .select(PATH)
    )
    errors_df = candidate_errors_df.join(complete_paths_df, PATH, "left_anti")
    return union_all(
        [
            balanced_join(materialized_df, complete_paths_df, [PATH], "left_semi"),
            errors_df,
        ]
    )
