"""Lookups and updates by key. None of them fans out rows, even with duplicate keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import listed, quoted
from loadwright.operators.grouping import distinct_rows, smallest_per_key
from loadwright.operators.joins import HotKeys, balanced_join
from loadwright.storage.scratch import store


class LookupSplit(NamedTuple):
    matched: DataFrame
    unmatched: DataFrame


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    null_safe: bool = False,
    found: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join `lookup_df` on `keys`, adding its non-key columns (null when unmatched).

    Duplicate keys in `lookup_df` resolve to the smallest row by `order_by`. `found` names an
    optional boolean column that distinguishes a missing match from a match with all-null values.
    See `balanced_join` for `hot`.
    """
    deduped_df = smallest_per_key(lookup_df, keys, order_by)
    if found is None:
        return balanced_join(df, deduped_df, keys, "left", null_safe, hot)
    flagged_df = deduped_df.withColumn(found, F.lit(True))
    joined_df = balanced_join(df, flagged_df, keys, "left", null_safe, hot)
    return joined_df.withColumn(found, F.expr(f"{quoted(found)} IS NOT NULL"))


def lookup_strict(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a null-safe `lookup`, raising `LookupError` if any row is unmatched.

    The result is materialized eagerly, so downstream filters cannot hide rows from the check.
    """
    joined_df = lookup(df, lookup_df, keys, order_by, null_safe=True, found="_found")
    stored = store(
        joined_df, missing=f"min(if(_found, NULL, string(struct({listed(keys)}))))"
    )
    if stored.measures["missing"] is not None:
        raise LookupError(
            f"no match for {', '.join(keys)} = {stored.measures['missing']}"
        )
    return stored.rows.drop("_found")


def find_unmatched_rows(
    df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    null_safe: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return rows with no match in `lookup_df` on `columns`, using a left anti join.

    Pass the business key to find new rows, or the key and attributes to find new or changed rows.
    """
    return balanced_join(
        df, distinct_rows(lookup_df, columns), columns, "left_anti", null_safe, hot
    )


def lookup_split(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], null_safe: bool = True
) -> LookupSplit:
    """Split rows into matched and unmatched by whether their key exists in `lookup_df`."""
    flagged_df = lookup(
        df, lookup_df.select(*keys), keys, null_safe=null_safe, found="_found"
    )
    return LookupSplit(
        flagged_df.filter("_found").drop("_found"),
        flagged_df.filter("NOT _found").drop("_found"),
    )


def update_by_key(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str] | None = None,
    where: str = "true",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return `target_df` with matching rows updated from `changes_df`, using a single join.

    `changes_df` must have one row per key. `assignments` and `where` are SQL expressions over the
    target's columns and `new`, the matching change row. By default every column of `changes_df` is
    copied, including nulls. See `balanced_join` for `hot`.
    """
    value_cols = [name for name in changes_df.columns if name not in keys]
    if assignments is None:
        assignments = {name: f"new.{quoted(name)}" for name in value_cols}
    source_df = changes_df.selectExpr(
        *map(quoted, keys), f"struct({listed(value_cols or keys)}) AS new"
    )
    update_exprs = {
        name: f"if(new IS NOT NULL AND ({where}), {expr}, {quoted(name)}) AS {quoted(name)}"
        for name, expr in assignments.items()
    }
    joined_df = balanced_join(target_df, source_df, keys, "left", hot=hot)
    return joined_df.selectExpr(
        *(update_exprs.get(name, quoted(name)) for name in target_df.columns)
    )
