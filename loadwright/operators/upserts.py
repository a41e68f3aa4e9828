"""Upserts with change detection, so that only changed keys need to be written.

Results contain all rows for each changed key, as `KeyedTable.update` expects. Joins and windows
use only the key, so a table bucketed by that key is never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import listed, quoted


def join_changes_to_target(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], alias: str = "new"
) -> DataFrame:
    """Left join `changes_df` to the target, nesting the incoming values in the struct `alias`.

    A key missing from the target produces one row with null target columns and `_known` false.
    """
    value_cols = [name for name in changes_df.columns if name not in keys]
    source_df = changes_df.selectExpr(
        *map(quoted, keys), f"struct({listed(value_cols or keys)}) AS {alias}"
    )
    joined_df = source_df.join(
        target_df.withColumn("_known", F.lit(True)).hint("merge"), list(keys), "left"
    )
    return joined_df.withColumn("_known", F.expr("_known IS NOT NULL"))


def upsert_by_key(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str] | None = None,
    where: str = "true",
) -> DataFrame:
    """Upsert `changes_df` into the target and return only the rows for new or changed keys.

    `changes_df` must have one row per key. `assignments` and `where` are SQL over the target's
    columns and `new`, the matching change row. By default every column is copied, including nulls.
    """
    source_exprs = {
        name: f"new.{quoted(name)}" for name in changes_df.columns if name not in keys
    }
    assignments = source_exprs if assignments is None else assignments
    value_cols = [name for name in target_df.columns if name not in keys]
    merged_fields = ", ".join(
        f"""CASE WHEN NOT _known THEN {source_exprs.get(name, "NULL")}
        WHEN {where} THEN {assignments.get(name, quoted(name))}
        ELSE {quoted(name)} END AS {quoted(name)}""" for name in value_cols
    )
    diff_df = join_changes_to_target(target_df, changes_df, keys).selectExpr(
        *map(quoted, keys),
        f"if(_known, struct({listed(value_cols)}), NULL) AS _before",
        f"struct({merged_fields}) AS _after",
    )
    columns = (
        quoted(name) if name in keys else f"_after.{quoted(name)}"
        for name in target_df.columns
    )
    return filter_key_groups(diff_df, keys, "NOT _after <=> _before").selectExpr(
        *columns
    )


def rows_for_changed_keys(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `new_df`, which must be distinct, for keys that differ from `existing_df`."""
    union_df = new_df.withColumn("_side", F.lit(1)).unionByName(
        existing_df.withColumn("_side", F.lit(-1))
    )
    partitioned_df = union_df.repartition(*map(quoted, keys))
    diff_df = partitioned_df.groupBy(*map(quoted, new_df.columns)).agg(
        F.expr("sum(_side) AS _balance")
    )
    return (
        filter_key_groups(diff_df, keys, "_balance != 0")
        .filter("_balance >= 0")
        .drop("_balance")
    )


def filter_key_groups(df: DataFrame, keys: Sequence[str], condition: str) -> DataFrame:
    """Return all rows for keys where at least one row satisfies `condition`."""
    has_match = F.expr(f"bool_or({condition}) OVER (PARTITION BY {listed(keys)})")
    return df.withColumn("_holds", has_match).filter("_holds").drop("_holds")
