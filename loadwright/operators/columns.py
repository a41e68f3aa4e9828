"""Column operations: derived and audit columns, schema conformance, and unions across schemas."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.identifiers import quoted
from loadwright.functions.scalars import as_column, time_literal


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Add or replace columns. Expressions resolve against the input columns, not each other."""
    return df.withColumns({name: as_column(expr) for name, expr in exprs.items()})


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    column_map: Mapping[str, str] | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Conform `df` to `schema`, matching by the source-to-target `column_map`, then by name.

    Source columns missing from the target are dropped, and target columns without a source are
    null. A value that cannot be cast to its target type fails the job, or is null if `lenient`.
    """
    column_map = column_map or {}
    unknown = (set(column_map) - set(df.columns)) | (
        set(column_map.values()) - set(schema.names)
    )
    if unknown:
        raise ValueError(f"the column map names unknown columns: {sorted(unknown)}")
    sources = {
        name.lower(): quoted(name) for name in df.columns if name not in column_map
    }
    sources |= {target.lower(): quoted(name) for name, target in column_map.items()}
    cast = "TRY_CAST" if lenient else "CAST"
    return df.selectExpr(
        *(
            f"{cast}({sources.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).limit(0), StructType.fromDDL(schema))


def union_all(
    dfs: Iterable[DataFrame], column_maps: Sequence[dict[str, str]] | None = None
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates, after applying each one's column map."""
    if column_maps is not None:
        pairs = zip(dfs, column_maps, strict=True)
        dfs = [df.withColumnsRenamed(column_map) for df, column_map in pairs]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def add_audit_columns(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a new `row_guid`, the current user as `loaded_by` and a run-wide `stamped_at` timestamp.

    The GUIDs are only stable once the result has been written.
    """
    stamped_at = time_literal(run_time) if run_time else F.localtimestamp()
    return df.withColumns(
        {
            "row_guid": F.expr("uuid()"),
            "loaded_by": F.current_user(),
            "stamped_at": stamped_at,
        }
    )
